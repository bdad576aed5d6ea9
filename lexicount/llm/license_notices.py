"""Find license notices in documents by conditional compression.

A notice compresses to almost nothing when the compressor already knows its
license's wording.  Around every word that notices use, such as "license", a
block of words is compressed with each template as a zstandard raw dictionary.
Templates that make the block much smaller are its candidates.  They are
confirmed by comparing them with the text word by word, across line breaks; the
one that explains most is reported, with the exact differences.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wording of common notices; digits stand for any version or year.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "under the MIT License"),
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "under the Apache License 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Released under the BSD License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC BY", "Licensed under CC BY 4.0."),
    ("CC BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC BY-ND", "Licensed under CC BY-ND 4.0."),
    ("CC BY-NC-SA", "Licensed under CC BY-NC-SA 4.0."),
    ("CC BY-NC-ND", "Licensed under CC BY-NC-ND 4.0."),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Public domain", "This work is dedicated to the public domain."),
    ("Proprietary", "All rights reserved."),
    *(
        (name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
        for name, work, kind in (("GPL", "program", "General"), ("LGPL", "library", "Lesser General"), ("LGPL", "library", "Library General"), ("AGPL", "program", "Affero General"))
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("Boost", "Distributed under the Boost Software License, Version 1.0."),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("Public domain", "This is free and unencumbered software released into the public domain."),
    *(
        (f"CC {short}", f"This work is licensed under a Creative Commons {long} 4.0 International License.")
        for short, long in (
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    ),
    ("GPL", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL", "GNU Affero General Public License Version 3, 19 November 2007"),
    *(
        (name, f"SPDX-License-Identifier: {identifier}")
        for name, identifiers in (
            ("MIT", "MIT"),
            ("Apache", "Apache-2.0"),
            ("BSD", "BSD-2-Clause BSD-3-Clause"),
            ("ISC", "ISC"),
            ("GPL", "GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later"),
            ("LGPL", "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later"),
            ("AGPL", "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later"),
            ("MPL", "MPL-2.0"),
            ("EPL", "EPL-2.0"),
            ("Boost", "BSL-1.0"),
            ("zlib", "Zlib"),
            ("Public domain", "Unlicense CC0-1.0"),
        )
        for identifier in identifiers.split()
    ),
]
_CUE = re.compile(r"licen[sc]e|all[\W_]+rights[\W_]+reserved|permission|redistribution|public[\W_]+domain|creative[\W_]+commons|\bcc[\W_]+by\b", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:[-.][^\W_]+)*")
#: The version within a word, such as "4.0" or "GPL-2.0-only".
_VERSION = re.compile(r"(?:^|-)(\d[\d.]*)(?:-only|-or-later)?$", re.IGNORECASE)
#: Share of what a template saves on its own wording that a block without differing words must reach.
_LIKELY = 0.3
#: Bytes that each missing or added word counts for when templates compete.
_DIFFERENCE = 8
_FOUND = "array<struct<license:string,version:string,begin:bigint,length:bigint,saved:double,missing:array<string>,added:array<string>>>"


def _plain(word: str) -> str:
    return "#" if word[0].isdigit() else word.lower()


def _split(text: str) -> tuple[list[tuple[int, int]], list[str], list[int]]:
    """Places and plain forms of a text's words, and which of them are cues."""
    spans = [m.span() for m in _WORD.finditer(text)]
    starts = [begin for begin, _ in spans]
    cues = {bisect_right(starts, match.start()) - 1 for match in _CUE.finditer(text)}
    return spans, [_plain(text[begin:end]) for begin, end in spans], sorted(cue for cue in cues if cue >= 0)


class NoticeFinder:
    """Compressors primed with each template, and the templates' words."""

    def __init__(self, templates: list[tuple[str, str]], differing: float):
        self.differing = differing
        self.alone = zstandard.ZstdCompressor(level=12, write_content_size=False)
        self.templates, self.cues, self.own = [], [], []
        for name, text in templates:
            _, words, cues = _split(text)
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed = zstandard.ZstdCompressor(level=12, dict_data=known, write_content_size=False)
            self.templates.append((name, words, primed))
            self.cues.append(cues)
            plain, left = self._sizes(words, primed)
            self.own.append(plain - left)

    def _sizes(self, words: list[str], primed: zstandard.ZstdCompressor) -> tuple[int, int]:
        """Compressed sizes without and with the template."""
        block = " ".join(words).encode()
        return len(self.alone.compress(block)), len(primed.compress(block))

    def _candidates(self, found: list[str], cue: int) -> Iterator[int]:
        """Templates that make a block around the word ``cue`` much smaller.

        A block is as long as the template, with room for differing words, and
        lies so that ``cue`` meets one of the template's own cues.
        """
        alone = {}
        for i, (_, words, primed) in enumerate(self.templates):
            most = int(self.differing * len(words))
            least = _LIKELY * (1 - self.differing) * self.own[i]
            for place in self.cues[i]:
                begin, end = max(cue - place - most, 0), cue - place + len(words) + most
                if (begin, end) not in alone:
                    block = " ".join(found[begin:end]).encode()
                    alone[begin, end] = block, len(self.alone.compress(block))
                block, size = alone[begin, end]
                if size - len(primed.compress(block)) >= least:
                    yield i
                    break

    def _compared(self, found: list[str], cue: int, words: list[str]):
        """The stretch around the word ``cue`` that follows the template best, and missing and added words.

        Returns its first and last word, the places of missing words in the
        template and of added ones in ``found``; None if they are too many.
        """
        most = int(self.differing * len(words))
        begin, end = max(cue - len(words) - most, 0), cue + len(words) + most + 1
        near = found[begin:end]
        # costs[i, j]: fewest differences between the template's first i words and a stretch that ends before word j.
        at, far = np.arange(len(near) + 1), 2 * len(words) + len(near)
        costs = np.empty((len(words) + 1, len(near) + 1), np.int64)
        costs[0] = np.where(at <= cue - begin, 0, far)
        same = {word: np.array([word == other for other in near]) for word in set(words)}
        for i, word in enumerate(words, 1):
            row = costs[i - 1] + 1
            row[1:] = np.minimum(row[1:], np.where(same[word], costs[i - 1, :-1], far))
            costs[i] = np.minimum.accumulate(row - at) + at
        j = cue - begin + 1 + int(np.argmin(costs[-1, cue - begin + 1 :]))
        if costs[-1, j] > most:
            return None
        i, kept, missing, added = len(words), [], [], []
        while i:
            if j and same[words[i - 1]][j - 1] and costs[i, j] == costs[i - 1, j - 1]:
                i, j = i - 1, j - 1
                kept.append(begin + j)
            elif costs[i, j] == costs[i - 1, j] + 1:
                i -= 1
                missing.append(i)
            else:
                j -= 1
                added.append(begin + j)
        if not kept or not kept[-1] <= cue <= kept[0]:
            return None
        return kept[-1], kept[0], missing[::-1], [k for k in reversed(added) if kept[-1] < k < kept[0]]

    def find(self, text: str | None) -> list[dict]:
        """All notices of a text, in order and without overlaps."""
        text = text or ""
        spans, found, cues = _split(text)
        candidates = {}
        for cue in cues:
            for i in self._candidates(found, cue):
                _, words, primed = self.templates[i]
                if (compared := self._compared(found, cue, words)) and (i, *compared[:2]) not in candidates:
                    first, last, missing, added = compared
                    plain, left = self._sizes(found[first : last + 1], primed)
                    # What the template leaves unexplained, less what it explains.
                    rank = (left - (plain - left) + _DIFFERENCE * (len(missing) + len(added)), first)
                    candidates[i, first, last] = (rank, i, first, last, missing, added, (plain - left) / plain)
        out, taken = [], []
        for _, i, first, last, missing, added, saved in sorted(candidates.values()):
            at = bisect_right(taken, (first, last))
            if (at and taken[at - 1][1] >= first) or (at < len(taken) and taken[at][0] <= last):
                continue
            taken.insert(at, (first, last))
            name, words, _ = self.templates[i]
            versions = (_VERSION.search(text[slice(*span)]) for span in spans[first : last + 1])
            version = next((match[1] for match in versions if match), None)
            begin = spans[first][0]
            out.append(
                {
                    "license": name,
                    "version": version,
                    "begin": begin,
                    "length": spans[last][1] - begin,
                    "saved": saved,
                    "missing": [words[k] for k in missing],
                    "added": [text[slice(*spans[k])] for k in added],
                }
            )
        return sorted(out, key=lambda notice: notice["begin"])


def license_notices(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    differing: float = 0.2,
) -> DataFrame:
    """One row per document with its ``notices``, an empty array where there are none.

    A notice has its license, version, place in code points, the share of its
    compressed size that the template saves, and the words missing from and
    added to the template.  Both together are at most ``differing`` of the
    template's words.  Whole texts are read; null and empty texts have no
    notices.  Rows are independent, so repeated rows and null ids pass through.
    """
    slim = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    # Only texts with a cue travel to Python.
    cue = F.col("text").rlike(f"(?i){_CUE.pattern}")
    slim = slim.withColumn("text", F.when(cue, F.col("text")))
    kind = slim.schema["id"].dataType.simpleString()
    schema = f"id {kind}, notices {_FOUND}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(templates, differing)
        for batch in batches:
            notices = [finder.find(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(notices, _arrow_type())], ["id", "notices"])

    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _arrow_type() -> pa.DataType:
    words = pa.list_(pa.string())
    return pa.list_(
        pa.struct(
            [
                ("license", pa.string()),
                ("version", pa.string()),
                ("begin", pa.int64()),
                ("length", pa.int64()),
                ("saved", pa.float64()),
                ("missing", words),
                ("added", words),
            ]
        )
    )
