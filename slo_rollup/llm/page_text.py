"""Main text of web pages, with each host's repeated parts taken out.

A page is read as blocks of text inside regions (an article, a ``div`` of some
class, a footer). The words of all its blocks make one stream, in which marks
stand for the ends of the page and for its article. The suffixes of the streams
of a host are sorted by their first words; neighbours that share a run and come
from different pages show what the host repeats. Blocks covered by such runs are
boilerplate and go; all others stay, whole.

What a page marks as its article is never boilerplate, so it is left out of the
stream. Names of regions, such as ``nav`` or ``comments``, remove what no other
page repeats.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.llm.tables import map_texts, written
from slo_rollup.llm.tokens import mix, shingle_hashes, text_slices, word_hashes

RUN = 8  # words that suffixes are sorted by; fewer are found again by chance on a host of many pages
MARKS = 5  # marks in a row, so that a run at an end of the stream still holds three words
REPEATED = 0.5  # share of covered words from which a block is boilerplate
PART_CHARS = 10_000_000  # of the streams whose suffixes are sorted together, about

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|head|template|noscript|svg|textarea|select)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]+)""", re.I)
#: Elements that hold a region of the page.
REGIONS = {"article", "aside", "div", "footer", "form", "header", "main", "nav", "section"}
#: Elements inside a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in the names of regions that are not main text. ``has-sidebar`` or ``tag-social`` describe what is around or in a region.
FURNITURE = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)\b(?:nav|header|footer|aside|form|ads?|adverts?|advertisement|banner|sponsored|promo|menu|navigation|breadcrumbs?|sidebar"
    r"|comments?|cookies?|consent|notice|newsletter|subscribe|related|share|social|login)\b"
)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(region, text) of every block of text, in page order.

    A region is named by the elements around it that can hold one, with their
    class, id and role. Character references are decoded and white space is one space.
    """
    blocks: list[tuple[str, str]] = []
    around: list[tuple[str, str]] = []
    line: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append(("/".join(name for _, name in around), text))
        line.clear()

    at = 0
    for tag in _MARKUP.finditer(page):
        line.append(page[at : tag.start()])
        at = tag.end()
        element = (tag[3] or "").lower()
        if not element:
            if tag[1]:
                close()
            continue
        if element in INLINE:
            if element in ("br", "img"):
                line.append(" ")
            continue
        close()
        if element in REGIONS:
            if not tag[2]:
                named = " ".join(_NAMES.findall(tag[4])).lower()
                around.append((element, f"{element}.{named}" if named else element))
            elif any(element == e for e, _ in around):
                while around.pop()[0] != element:
                    pass
    line.append(page[at:])
    close()
    return blocks


def is_article(region: str) -> bool:
    """Whether the page itself names the region as its text."""
    return re.search(r"(?:^|/)(?:article|main)(?![^./])", region) is not None


def is_furniture(region: str) -> bool:
    """Whether the region, or one around it, is named as something other than main text.

    A form around the whole page is no form to fill in, and the header of an
    article holds its title.
    """
    region = re.sub(r"^form(?=[^/]*/)", "", region)
    around, article, inside = re.match(r"(.*?)((?:^|/)(?:article|main)(?![^./])|$)(.*)", region, re.S).groups()
    return FURNITURE.search(around + article + re.sub(r"/header(?![^./])", "/", inside)) is not None


def _packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit values, all first bytes before all second ones: equal bytes compress well."""
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(column: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    parts = []
    for value in column:
        packed = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(width, -1)
        full = np.zeros((packed.shape[1], 8), dtype=np.uint8)
        full[:, :width] = packed.T
        parts.append(full.view(np.int64).ravel())
    return parts


def stream_of(blocks: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The words of a page outside its article, with marks around them; number and first word of each block in it."""
    parts, numbers, starts, at = [], [], [], MARKS
    inside = False
    for k, (region, text) in enumerate(blocks):
        if is_article(region):
            if not inside:
                parts.append("\x02 " * MARKS)
                at += MARKS
            inside = True
            continue
        inside = False
        parts.append(text)
        numbers.append(k)
        starts.append(at)
        at += text.count(" ") + 1
    return " ".join(["\x01 " * MARKS, *parts, "\x03 " * MARKS]), numbers, starts


def _dealt(parts: int):
    """Deal the suffixes of all streams to ``parts`` by a hash of their host and first words.

    A run that two pages of a batch share is known to be repeated. Its places go
    to a part of the batch's own, and only the smallest and the largest page to
    that of the run. So a passage that a host has on every page fills no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page, host, stream = batch.columns
            pages, hosts = page.to_numpy(), host.to_numpy().view(np.uint64)
            keys, owners, places = [], [], []
            for row, data, offsets in text_slices(stream):
                runs, rows = shingle_hashes(*word_hashes(data, offsets), RUN)
                owner = row + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                keys.append(mix(runs ^ hosts[owner]))
                owners.append(owner)
                places.append(np.arange(len(runs)) - np.repeat(rows[:-1], np.diff(rows)))
            if not len(page):
                continue
            key, owner, place = map(np.concatenate, (keys, owners, places))
            order = np.lexsort((pages[owner], key))
            key, whole, place = key[order], pages[owner[order]], place[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            last = np.append(first[1:], len(key)) - 1
            shared = np.repeat(whole[first] != whole[last], last - first + 1)
            own = np.full(int(shared.sum()), -1 - int(pages[0]))
            yield _suffixes(own, np.zeros(len(own), dtype=np.uint64), whole[shared], place[shared])
            # A run that only one page has so far keeps all its places.
            ends = np.union1d(np.concatenate([first, last]), np.flatnonzero(~shared))
            part = (key[ends] % np.uint64(parts)).astype(np.int64)
            yield _suffixes(part, key[ends] // np.uint64(parts), whole[ends], place[ends])
        pa.default_memory_pool().release_unused()  # the worker process lives on

    return run


def _suffixes(part: np.ndarray, key: np.ndarray, pages: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per part with its runs, their pages and their places, packed."""
    order = np.argsort(part, kind="stable")
    part, key, pages, places = part[order], key[order], pages[order], places[order]
    edges = [*np.flatnonzero(np.diff(part, prepend=part[:1] - 1)).tolist(), len(part)]
    spans = list(zip(edges, edges[1:]))
    columns = [
        pa.array([int(part[a]) for a, _ in spans], pa.int64()),
        pa.array([_packed(key[a:b], 5) for a, b in spans], pa.binary()),
        pa.array([_packed(np.diff(pages[a:b], prepend=0), 8) for a, b in spans], pa.binary()),
        pa.array([_packed(places[a:b], 4) for a, b in spans], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "runs", "pages", "places"])


def _repeated(table: pa.Table) -> pa.Table:
    """The places of runs that another page of the host has too, by page, among the suffixes of one part."""
    run = np.concatenate(_unpacked(table.column("runs"), 5))
    page = np.concatenate([np.cumsum(p) for p in _unpacked(table.column("pages"), 8)])
    place = np.concatenate(_unpacked(table.column("places"), 4))
    if table.column("part")[0].as_py() >= 0:
        order = np.lexsort((page, run))
        run, page, place = run[order], page[order], place[order]
        first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        last = np.append(first[1:], len(run)) - 1
        shared = np.repeat(page[first] != page[last], last - first + 1)
        page, place = page[shared], place[shared]
    order = np.argsort(page, kind="stable")
    page, place = page[order], place[order].astype(np.int32)
    edges = [*np.flatnonzero(np.append(True, page[1:] != page[:-1])[: len(page)]).tolist(), len(page)]
    found = [place[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return pa.table({"page": page[edges[:-1]], "places": pa.array(found, pa.binary())})


def unique_blocks(page: str, places: list[bytes]) -> list[str]:
    """Texts of the blocks that stay, given where the repeated runs of the page's stream begin."""
    blocks = page_blocks(page)
    stream, numbers, starts = stream_of(blocks)
    change = np.zeros(stream.count(" ") + RUN + 2, dtype=np.int64)
    for part in places:
        at = np.frombuffer(part, dtype=np.int32)
        np.add.at(change, at, 1)
        np.add.at(change, at + RUN, -1)
    covered = np.append(0, np.cumsum(np.cumsum(change) > 0))
    gone = set()
    for k, start in zip(numbers, starts):
        words = blocks[k][1].count(" ") + 1
        if covered[start + words] - covered[start] >= REPEATED * words:
            gone.add(k)
    return [text for k, (region, text) in enumerate(blocks) if k not in gone and not is_furniture(region)]


def _streams(texts: pa.Array) -> Iterator[list[pa.Array]]:
    for start in range(0, len(texts), 256):
        streams = [stream_of(page_blocks(page or ""))[0] for page in texts.slice(start, 256).to_pylist()]
        yield [pa.array(streams, pa.string())]


def _join_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            pages = zip(rows.column(2).to_pylist(), rows.column(3).to_pylist())
            texts = pa.array(["\n".join(unique_blocks(page or "", places or [])) for page, places in pages], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), texts], names=["id", "url", "text"])
    pa.default_memory_pool().release_unused()  # the worker process lives on


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id_col, url_col, text (blocks joined by a line end) and n_chars.

    What a page marks as its article stays whole. Of all else, the blocks stay
    that no other page of the host repeats. Regions named as furniture go from
    both, unique or not. Rows that are equal are one page; a null or empty page,
    or one without main text, has an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url_col].cast("string"), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    kept = pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].cast("string").alias("html")
    named = pages.select(*kept, F.xxhash64(host).alias("host"))
    # A page is known by the hash of its row, so it is found again when the table is read once more.
    named = named.withColumn("page", F.shiftrightunsigned(F.xxhash64("id", "url", "html"), 1))
    streams = written(map_texts(named, ["page", "host"], "html", _streams, "stream string"), "streams")
    parts = 16 + (streams.agg(F.sum(F.length("stream"))).first()[0] or 0) // PART_CHARS
    dealt = streams.select("page", "host", "stream").mapInArrow(_dealt(parts), "part bigint, runs binary, pages binary, places binary")
    found = dealt.groupBy("part").applyInArrow(_repeated, "page bigint, places binary")
    found = found.groupBy("page").agg(F.collect_list("places").alias("places"))
    rows = named.join(found, "page", "left").select("id", "url", "html", "places")
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    rows = rows.mapInArrow(_join_unique, f"id {kinds[0]}, url {kinds[1]}, text string").toDF(id_col, url_col, "text")
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))
