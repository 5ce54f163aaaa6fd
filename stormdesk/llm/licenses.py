"""Find the licence of each file by its notices or whole text, or by the licence file of the nearest directory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import binary, slices, with_columns, with_fields
from stormdesk.llm.words import FOLDED, scan

# One-line notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option)
any later version."""
_GNU_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License version {1} as published by the Free Software Foundation."""
# Notices of several lines, as they stand at the head of source files.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *((f"{short}-{version}{'' if '.' in version else '.0'}-{end}", notice.format(name, version))
      for end, notice in (("or-later", _GNU), ("only", _GNU_ONLY))
      for short, name, version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"))),
]
# Whole licences up to this many words are also looked for inside files.
SHORT = 250
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
# Words of passages compared at a time.
COMPARED = 1 << 19
# Such a file may hold credits alone, so it says nothing when no licence is found in it.
CREDITS_FILE = r"(?i)^notice([._-].*)?$"
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][\w.+-]*\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")


def license_texts() -> list[tuple[str, str]]:
    """Whole licences with their SPDX identifiers, without titles of their own or copyright lines where they are short."""
    return [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def _hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = scan(pa.array(texts, pa.string()), FOLDED)
    return words.hashes, words.bounds


def _tags(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """The licence that each text with an SPDX tag names, by row."""
    marked = pc.fill_null(pc.match_substring(texts, "SPDX-License-Identifier:"), False)
    for row in np.flatnonzero(marked.to_numpy(zero_copy_only=False)).tolist():
        named = _TAG.search(texts[row].as_py())
        if named:
            name = named[1]
            yield row, name if name.count("(") == name.count(")") else name.strip("()")


def _cosines(hashes: np.ndarray, rare: np.ndarray, told: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The cosine of each passage `first` to `last` with a template that gives `told` to its words."""
    sizes = last - first
    passage = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(passage)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    order = place[np.lexsort((hashes[place], passage))]
    word = hashes[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (passage[1:] != passage[:-1])
    runs = np.flatnonzero(new)
    times = np.diff(np.append(runs, len(word)))
    length = np.sqrt(np.bincount(passage[runs], (rare[order[runs]] * times) ** 2, len(first)))
    return np.bincount(passage, told[place], len(first)) / np.maximum(length, 1e-9)


def _passages(hashes: np.ndarray, rare: np.ndarray, told: np.ndarray, first: np.ndarray, last: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages that reach `least`, by number, and their cosines."""
    # A repeated word makes a passage longer than this, so the first cosines are upper bounds.
    sums, squares = np.append(0, np.cumsum(told)), np.append(0, np.cumsum(rare**2))
    close = np.flatnonzero((last > first) & (sums[last] - sums[first] >= (least - 1e-6) * np.sqrt(squares[last] - squares[first])))
    held = np.cumsum(last[close] - first[close]) // COMPARED
    for some in np.split(close, np.flatnonzero(np.diff(held)) + 1):
        if len(some):
            cosines = _cosines(hashes, rare, told, first[some], last[some])
            yield some[cosines >= least], cosines[cosines >= least]


def _rarity(files: DataFrame, text: str, words: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each word over all files; at the end, that of a word in one file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(words), np.int64)
        for batch in slices(batches, text):
            found = scan(batch.column(text), FOLDED)
            row = np.repeat(np.arange(len(batch)), np.diff(found.bounds))
            at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
            known = words[at] == found.hashes
            held += np.bincount(np.unique(row[known] * len(words) + at[known]) % len(words), minlength=len(words))
            total += len(batch)
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(words) + 1), "files": np.append(held, total)})

    rows = files.select(text).mapInArrow(count, "word long, files long").groupBy("word").agg(F.sum("files")).collect()
    counts = np.zeros(len(words) + 1)
    for word, number in rows:
        counts[word] = number
    return np.log((1 + counts[-1]) / (1 + np.append(counts[:-1], 1))) + 1


def find_notices(files: DataFrame, notices: dict[str, str] | None = None, text: str = "text", least: float = 0.7) -> DataFrame:
    """Add the licence whose notice or text is most like some part of each text, and the likeness.

    Likeness is the cosine of words, weighted by rarity over all files. Every
    line is compared with every one-line notice. From every line on, as many
    words as a header or short licence has are compared with it, whatever
    comment signs or empty lines stand between. The text as a whole is
    compared with whole licences; one that is found so counts before notices
    inside it. An SPDX tag names the licence itself and counts before all.
    `notices` take the place of all templates. A best cosine below `least`,
    and a null text, give null. Ties go to the notice named first.
    """
    lines = list((notices or NOTICES).items())
    whole = [] if notices else license_texts()
    headers = [] if notices else HEADERS + [(name, told) for name, told in whole if len(_hashes([told])[0]) <= SHORT]
    templates = lines + headers + whole
    names = [name for name, _ in templates]
    told, edges = _hashes([told for _, told in templates])
    words = np.unique(told)
    rarity = _rarity(files, text, words)
    weights = np.zeros((len(templates), len(words) + 1))
    for number, (first, last) in enumerate(zip(edges, edges[1:])):
        np.add.at(weights[number], np.searchsorted(words, told[first:last]), 1)
    weights *= rarity
    weights /= np.maximum(np.sqrt((weights**2).sum(axis=1, keepdims=True)), 1e-9)
    sizes = np.diff(edges)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = scan(batch.column(text), FOLDED)
            raw, ends = binary(batch.column(text))
            breaks = np.union1d(np.flatnonzero(raw == 0x0A), ends)
            line = np.searchsorted(breaks, found.starts, "right")
            at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
            at[words[at] != found.hashes] = len(words)
            rare = rarity[at]
            starts = np.flatnonzero(np.diff(line, prepend=-1))
            stops = np.append(starts[1:], len(line))[: len(starts)]
            row = np.searchsorted(found.bounds, starts, "right") - 1
            best, which = np.zeros((2, len(batch))), np.full((2, len(batch)), -1)
            for number, weight in enumerate(weights):
                if number < len(lines):
                    kind, rows, first, last = 0, row, starts, stops
                elif number < len(lines) + len(headers):
                    kind, rows, first, last = 0, row, starts, np.minimum(starts + sizes[number], found.bounds[row + 1])
                else:
                    kind, rows, first, last = 1, np.arange(len(batch)), found.bounds[:-1], found.bounds[1:]
                for some, cosines in _passages(found.hashes, rare, rare * weight[at], first, last, least):
                    likeness = np.zeros(len(batch))
                    np.maximum.at(likeness, rows[some], cosines)
                    better = likeness > best[kind] + 1e-9
                    best[kind, better], which[kind, better] = likeness[better], number
            best, which = np.where(which[1] >= 0, best[1], best[0]), np.where(which[1] >= 0, which[1], which[0])
            licenses = [names[w] if w >= 0 else None for w in which.tolist()]
            for tagged, name in _tags(batch.column(text)):
                licenses[tagged], best[tagged] = name, 1.0
            yield with_columns(batch, {
                "license": pa.array(licenses, pa.string()),
                "likeness": pa.array(np.minimum(best, 1.0), mask=np.array([x is None for x in licenses], bool)),
            })

    fields = [T.StructField("license", T.StringType()), T.StructField("likeness", T.DoubleType())]
    return files.mapInArrow(add, with_fields(files.schema, fields))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", **options) -> DataFrame:
    """The licence of each file: its own notice, else that of the nearest directory above with a licence file.

    Returns the columns of `files` without the text, then `license`,
    `likeness` and `inherited_from`, the directory whose licence file was
    taken. Where a directory has several licence files the likeliest counts.
    A licence file that is like none known stands for terms of its own, so
    the files below it get no licence from farther up. A null path has no
    directory and inherits nothing.
    """
    found = find_notices(files, text=text, **options).drop(text, "inherited_from")
    directory = F.regexp_replace(F.col(path), r"/?[^/]*$", "")
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    rules = found.where(name.rlike(LICENSE_FILE) & (F.col("license").isNotNull() | ~name.rlike(CREDITS_FILE))).groupBy(directory.alias("_above")).agg(
        F.max(F.struct("likeness", "license")).alias("_rule")
    )
    # Directories are few against files, so each is looked up once, with all above it.
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    directories = found.select(directory.alias("_directory")).where("_directory is not null").distinct()
    nearest = directories.select("_directory", F.explode(F.array_distinct(above)).alias("_above")).join(rules, "_above").groupBy("_directory").agg(
        F.max_by(F.struct("_above", "_rule"), F.length("_above")).alias("_taken")
    )
    inherits = F.col("license").isNull() & F.col("_taken._rule.license").isNotNull()
    joined = found.withColumn("_directory", directory).join(nearest, "_directory", "left")
    kept = [c for c in found.columns if c not in ("license", "likeness")]
    return joined.select(
        *kept,
        F.coalesce("license", "_taken._rule.license").alias("license"),
        F.coalesce("likeness", "_taken._rule.likeness").alias("likeness"),
        F.when(inherits, F.col("_taken._above")).alias("inherited_from"),
    )
