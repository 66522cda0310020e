"""Find license notices in texts by comparing text windows with templates.

The words of a text are cut into overlapping windows, for each length class of
templates twice as long as the templates of that class, so every notice lies
whole in one window. A window and a template that share a
minimum hash are a candidate pair; the share of the template's shingles that
the window holds then decides. Minima of long windows are those of the short
windows in them, so each text is hashed once for all templates. A template must also show what sets it apart from
similar ones of other licenses, such as the version.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.llm.tokens import shingle_hashes, text_slices, word_hashes

SHINGLE = 5  # words
CONTAINED = 0.8
MISSED = 1e-7  # chance that no band, of one hash each, brings a notice together with its template
_WORDS = np.full(256, 32, dtype=np.uint8)  # letters and digits are words, marks are spaces
for _first, _last in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _WORDS[_first:_last] = np.arange(_first, _last)
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 100, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_TWO = _BSD_OPENING + (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_THREE = _BSD_TWO + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)


def _gnu(name: str, version: str, kind: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
    ]


def _creative_commons(code: str, name: str, version: str) -> list[str]:
    apart = name.replace("NonC", "Non C").replace("NoD", "No D").replace("ShareA", "Share A")
    names = dict.fromkeys((name, apart))
    stated = [f"licensed under {article} Creative Commons {n} {version}" for n in names for article in ("a", "the")]
    return [*stated, f"Licensed under CC {code} {version}"]


#: Notices by SPDX identifier: statements of a line and the openings of longer texts.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "Artistic-2.0": ["Licensed under the Artistic License 2.0", "under the terms of the Artistic License 2.0"],
    "BSD-2-Clause": [_BSD_OPENING, _BSD_TWO, "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD_THREE, "Licensed under the BSD 3-Clause License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "This work is licensed under the Creative Commons CC0 1.0 Universal",
        "Licensed under CC0 1.0 Universal",
    ],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    **{
        f"GFDL-{version}": [f"under the terms of the GNU Free Documentation License, Version {version}"]
        for version in ("1.1", "1.2", "1.3")
    },
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "Licensed under the ISC License",
        "Released under the ISC License",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "Licensed under the MIT License",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions",
    ],
    **{
        f"CC-{code}-{version}": _creative_commons(code, name, version)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for code, name in {
            "BY": "Attribution",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-SA": "Attribution-ShareAlike",
        }.items()
    },
}


class _Match(NamedTuple):
    row: int
    license: str
    contained: float
    word: int  # at which the window begins
    places: frozenset[int]  # shingles of the text that the template has too


def _best(found: list[_Match]) -> Iterator[_Match]:
    """The matches without those that lie wholly in longer matches of other licenses."""
    taken: dict[int, dict[str, set[int]]] = {}
    for m in sorted(found, key=lambda m: (-len(m.places), -m.contained)):
        row, alone = taken.setdefault(m.row, {}), m.places
        for name, places in row.items():
            if name != m.license:
                alone = alone - places
        if alone:
            row.setdefault(m.license, set()).update(m.places)
            yield m


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(_WORDS[data], offsets, lower=True), SHINGLE)


class _Class(NamedTuple):
    """Templates of nearly one length, which are sought in windows of two blocks of ``step`` shingles."""

    step: int
    names: list[str]
    templates: list[np.ndarray]
    marks: list[list[np.ndarray]]  # of each template, what similar ones of other licenses lack
    least: np.ndarray  # minimum hash of each template in each band

    def likely(self) -> np.ndarray:
        """Of each band, whether a template's minimum begins with these 16 bits: large, so made where it is used."""
        found = np.zeros((self.least.shape[1], 1 << 16), dtype=bool)
        found[np.arange(len(found)), self.least >> np.uint64(48)] = True
        return found


def _classes(notices: dict[str, list[str]]) -> list[_Class]:
    every = [(name, text.encode()) for name, texts in notices.items() for text in [*texts, f"SPDX-License-Identifier: {name}"]]
    every = [(name, np.unique(_shingles(np.frombuffer(t, dtype=np.uint8), np.array([0, len(t)]))[0])) for name, t in every if _long(t)]
    found = []
    for step in sorted({1 << (len(t) - 1).bit_length() for _, t in every}):
        names, templates = zip(*((name, t) for name, t in every if step // 2 < len(t) <= step))
        marks = []
        for name, t in zip(names, templates):
            shared = [np.isin(t, other) for license, other in every if license != name]
            marks.append([t[~s] for s in shared if 0.5 <= s.mean() < 1])
        # The least share of a window that a notice of this class can be.
        share = np.ceil(CONTAINED * (step // 2 + 1)) / (2 * step)
        bands = _FACTORS[: int(np.ceil(np.log(MISSED) / np.log(1 - share)))]
        least = np.array([[(t * f).min() for f in bands] for t in templates])
        found.append(_Class(step, list(names), list(templates), marks, least))
    return found


def _long(text: bytes) -> bool:
    """Whether the text has the words of a shingle."""
    return word_hashes(_WORDS[np.frombuffer(text, dtype=np.uint8)], np.array([0, len(text)]))[1][-1] >= SHINGLE


def _matches(classes: list[_Class], likely: list[np.ndarray], shingles: np.ndarray, rows: np.ndarray) -> Iterator[_Match]:
    """Templates that windows of the rows' shingles hold; ``likely`` is that of each class."""
    if not len(shingles) or not classes:
        return
    counts = np.diff(rows)
    places, hits = [], [[] for _ in classes]
    step, first = 1, rows
    for c in classes:
        blocks = -(-counts // c.step)
        owner = np.repeat(np.arange(len(counts)), blocks)
        begin = np.concatenate([[0], np.cumsum(blocks)])
        number = np.arange(begin[-1]) - begin[:-1][owner]
        # Where each block begins among the next smaller blocks, and among the shingles.
        places.append((first[:-1][owner] + number * (c.step // step), owner, rows[:-1][owner] + number * c.step, owner[1:] == owner[:-1]))
        step, first = c.step, begin
    for k in range(max(map(len, likely))):
        least = shingles * _FACTORS[k]
        for c, begins, (inside, _, _, inner), hit in zip(classes, likely, places, hits):
            if len(inside) < len(least):
                least = np.minimum.reduceat(least, inside)
            if k < len(begins):
                window = least.copy()
                np.minimum(window[:-1], least[1:], out=window[:-1], where=inner)
                some = np.flatnonzero(begins[k][window >> np.uint64(48)])
                at, t = np.nonzero(window[some, None] == c.least[None, :, k])
                hit.append(some[at] * len(c.names) + t)
    for c, (_, owner, starts, _), hit in zip(classes, places, hits):
        for pair in np.unique(np.concatenate(hit)).tolist():
            window, t = divmod(pair, len(c.names))
            row = int(owner[window])
            held = shingles[starts[window] : min(starts[window] + 2 * c.step, rows[row + 1])]
            share = float(np.isin(c.templates[t], held).mean())
            if share >= CONTAINED and all(np.isin(mark, held).mean() >= 0.5 for mark in c.marks[t]):
                word = int(starts[window] - rows[row])
                yield _Match(row, c.names[t], share, word, frozenset((np.flatnonzero(np.isin(held, c.templates[t])) + word).tolist()))


def scan_licenses(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and license found: id_col, license, contained (0.8 to 1) and word.

    ``contained`` is the share of the best matching notice's five-word shingles,
    and ``word`` the number, from 0, of the word at which its window begins; of
    equal matches the first counts. Case and punctuation are ignored. Tags such as
    ``SPDX-License-Identifier: Apache-2.0`` are notices too, if they have five words. Null and
    empty texts hold no notice. Rows that repeat an id are one document.
    """
    classes = _classes(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = [c.likely() for c in classes]
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                shingles, rows = _shingles(data, offsets)
                found = list(_best(list(_matches(classes, likely, shingles, rows))))
                at, name, share, word, _ = zip(*found) if found else ((), (), (), (), ())
                ids = batch.column(0).take(pa.array([row + k for k in at], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(name, pa.string()), pa.array(share, pa.float64()), pa.array(word, pa.int64())],
                    names=["id", "license", "contained", "word"],
                )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, license string, contained double, word bigint")
    best = F.max(F.struct("contained", (-F.col("word")).alias("before"))).alias("best")
    found = found.groupBy("id", "license").agg(best)
    return found.select(F.col("id").alias(id_col), "license", "best.contained", (-F.col("best.before")).alias("word"))
