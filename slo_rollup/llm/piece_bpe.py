"""Byte-pair pieces of whole texts, as the sentencepiece library gives them.

Every prefix of a word has one encoding, and that encoding ends in one piece.
An automaton over the vocabulary lists the pieces that end at each character;
the one that may follow the last piece before it is the prefix's last piece.
The ids are then read backwards from the end of the word. Two pieces may stand
side by side if no merge ever joins a part of one with a part of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 200_000  # encoded words that a task remembers before it starts afresh
TEXTS = 256  # texts encoded together
_START = 1 << 24  # stands before the first piece of a word
_MARK = "▁"  # stands for a space
_WORD = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")


class PieceEncoder:
    """Encodes and decodes with a byte-pair sentencepiece model that has byte pieces.

    The model must not normalise text, must add a leading space, and no piece
    may hold a space after another character: then words are independent.
    """

    def __init__(self, model: str) -> None:
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        plain = [
            i
            for i in range(len(pieces))
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        ]
        if any(_MARK in pieces[i].lstrip(_MARK) for i in plain) or library.normalize("Å ﬁ") not in (
            "Å ﬁ",
            f"{_MARK}Å{_MARK}ﬁ",
        ):
            raise ValueError(f"{model}: words of this model can't be encoded one by one")
        self.end_id = library.eos_id()
        self._bytes = {int(pieces[i][3:5], 16): i for i in range(len(pieces)) if library.is_byte(i)}
        if len(self._bytes) != 256:
            raise ValueError(f"{model}: the model has no piece for every byte")
        self._pieces = pieces
        self._score = {pieces[i]: library.get_score(i) for i in plain}
        self._surface = [b""] * len(pieces)
        for i in plain:
            self._surface[i] = pieces[i].replace(_MARK, " ").encode()
        for value, i in self._bytes.items():
            self._surface[i] = bytes([value])
        self._automaton = ahocorasick.Automaton()
        self._beside: list[dict[int, bool]] = [{} for _ in plain]  # of each piece: which pieces may stand before it
        self._pairs = 0
        for i, beside in zip(plain, self._beside):
            self._automaton.add_word(pieces[i], (i, len(pieces[i]), beside))
        self._lengths = [len(p) for p in pieces]
        self._decimals = [str(i) for i in range(len(pieces))]
        self._letters = set().union(*(pieces[i] for i in plain))
        self._runs = re.compile("[{0}]+|[^{0}]+".format(re.escape("".join(sorted(self._letters)))))
        self._automaton.make_automaton()
        self._merges: dict[int, tuple[list, list]] = {}
        self._words: dict[str, list[int]] = {}

    def _history(self, piece: int) -> tuple[list, list]:
        """How a piece is merged from its characters: (score, leftmost part) and (score, rightmost part) before each merge."""
        if piece not in self._merges:
            parts, left, right, score = list(self._pieces[piece]), [], [], self._score
            while True:
                best, at = None, -1
                for k in range(len(parts) - 1):
                    s = score.get(parts[k] + parts[k + 1])
                    if s is not None and (best is None or s > best):
                        best, at = s, k
                left.append((best, parts[0]))
                right.append((best, parts[-1]))
                if best is None:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._merges[piece] = left, right
        return self._merges[piece]

    def _compatible(self, one: int, two: int) -> bool:
        """Whether the merges of two neighbouring pieces all stay inside them.

        The best merge comes first, of equal ones the leftmost; merges inside
        either piece are replayed in that order beside the one across the border.
        """
        self._pairs += 1
        if one == _START:  # a piece may begin a word if its own characters merge into it
            return self._history(two)[0][-1][1] == self._pieces[two]
        a, b = self._history(one)[1], self._history(two)[0]
        i = j = 0
        while True:
            across = self._score.get(a[i][1] + b[j][1])
            inside_a, inside_b = a[i][0], b[j][0]
            if across is not None and (inside_a is None or across > inside_a) and (inside_b is None or across >= inside_b):
                return False
            if inside_a is None and inside_b is None:
                return True
            if inside_b is None or (inside_a is not None and inside_a >= inside_b):
                i += 1
            else:
                j += 1

    def _encode_words(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the known ones, in order, so that a common prefix is worked out once."""
        known, whole = self._words, self._letters.issuperset
        # No piece holds an odd character, so these part a word.
        odd = {word: self._runs.findall(word) for word in words if not whole(word)}
        plain = words.difference(odd).union(*([r for r in runs if r[0] in self._letters] for runs in odd.values()))
        before_it, last = "", [_START]  # last: the piece that ends each prefix
        for word in sorted(plain.difference(known)):
            common = 0
            for x, y in zip(before_it, word):
                if x != y:
                    break
                common += 1
            last = last[: common + 1] + [-1] * (len(word) - common)
            for end, (piece, length, beside) in self._automaton.iter(word):
                if end >= common and (before := last[end + 1 - length]) >= 0:
                    fits = beside.get(before)
                    if fits is None:
                        fits = beside[before] = self._compatible(before, piece)
                    if fits:
                        last[end + 1] = piece
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at -= self._lengths[last[at]]
            ids.reverse()
            known[word] = ids
            before_it = word
        for word, runs in odd.items():
            known[word] = [i for r in runs for i in (known[r] if r[0] in self._letters else map(self._bytes.get, r.encode()))]

    def encode_batch(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each whole text, then the end id; a null text is empty."""
        split = [_WORD.findall(_MARK + text.replace(" ", _MARK)) if text else [] for text in texts]
        if len(self._words) > KEPT_WORDS:
            self._words = {}
        if self._pairs > 2 * KEPT_WORDS:
            self._pairs = 0
            for beside in self._beside:
                beside.clear()
        self._encode_words(set().union(*split).difference(self._words))
        known = self._words.__getitem__
        return [[*chain.from_iterable(map(known, words)), self.end_id] for words in split]

    def digests(self, ids: list[int]) -> tuple[str, str]:
        """SHA-256 of the decimal ids, joined by a space, and of the text that they decode to."""
        decimals = " ".join(map(self._decimals.__getitem__, ids))
        return hashlib.sha256(decimals.encode()).hexdigest(), hashlib.sha256(self.decode(ids).encode()).hexdigest()

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the leading space that encoding adds."""
        text = b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def _encoder(model: str) -> PieceEncoder:
    """One encoder per worker process; its known words serve the next task too."""
    return PieceEncoder(model)


def encoded_texts(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """One row per document: id_col, ids (array<int>, the end id last) and decoded.

    With ``digests``, n_tokens, ids_sha256 (of the decimal ids joined by a
    space) and decoded_sha256 come instead. ``model`` is a file that the caller
    can read; it is sent to every executor. A null or empty text has the end id
    only and decodes to an empty text.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids = encoder.encode_batch(part.column(1).to_pylist())
                if digests:
                    columns = [pa.array(map(len, ids), pa.int64()), *map(pa.array, zip(*map(encoder.digests, ids)))]
                else:
                    columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    rest = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    names = ["id", *(c.split()[0] for c in rest.split(", "))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = texts.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, {rest}")
    return out.withColumnRenamed("id", id_col)
