"""Licence notices in texts, found by patience alignment with the notices' templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.shingles import word_hashes
from gamepulse.llm.text import pieces


def _gnu(short: str, title: str, version: str) -> dict[str, str]:
    """Statement and notice of a GNU licence; its notice may allow later versions or not."""
    named = f"{{{title}, version {version}|{title} v{version}|{title} {version}}}"
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    brief = f"{short.split('-')[0]}v{version}"
    return {short: f"This work is licensed under the {named}.|Licensed under the {{{brief}}}.|Released under the {{{brief}}}.",
            f"{short}-notice": f"{free} {{{title}}} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your "
                               f"option) any later version.|{free} {named} as published by the Free Software Foundation."}


def _creative_commons() -> dict[str, str]:
    """Statements with the long and the short names of the Creative Commons licences."""
    terms = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    versions = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
    return {f"CC-{short}-{version}": f"This work is licensed under a {{Creative Commons {title} {version}}} {scope} License.|Licensed under {{CC {short} {version}}}."
                                     f"|Distributed under the terms of the {{Creative Commons {title} {version}}} {scope} License."
            for short, title in terms.items() for version, scope in versions.items()}


_PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to {deal in the Software} without restriction, including without limitation "
               "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
               "permit persons to whom the Software is furnished to do so")
_REDISTRIBUTION = ("{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that the following "
                   "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials")
_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products derived from "
                "this software} without specific prior written permission.")
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for {any purpose with or without fee is hereby granted"

#: Common notices: the short statements, and the paragraphs that files carry. Words in braces name the
#: licence and its version; a bar parts their spellings, or else whole statements. Notices that begin
#: alike also need the words by which they differ.
TEMPLATES = {
    "MIT": "Released under the {MIT License|MIT (Expat) License|MIT/X11 License}.",
    "MIT-notice": f"{_PERMISSION}, subject to the following conditions:",
    "MIT-0": "Released under the {MIT-0 License|MIT No Attribution License}.",
    "MIT-0-notice": f"{_PERMISSION}. {{The software is provided}}",
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0|Apache License 2.0|Apache License v2.0|Apache 2.0 License}.",
    "Apache-2.0-notice": "Licensed under the {Apache License, Version 2.0|Apache License 2.0|Apache License v2.0} (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Released under the {BSD License}.|Use of this source code is governed by a {BSD-style license} that can be found in the LICENSE file.",
    "BSD-2-Clause": "Released under the {BSD 2-Clause License|2-Clause BSD License|Simplified BSD License|BSD 2-Clause \"Simplified\" License}.",
    "BSD-2-Clause-notice": f"{_REDISTRIBUTION} {{provided with the distribution. This software is provided}}",
    "BSD-3-Clause": "Released under the {BSD 3-Clause License|3-Clause BSD License|New BSD License|Modified BSD License|BSD 3-Clause \"New\" License}.",
    "BSD-3-Clause-notice": f"{_REDISTRIBUTION} provided with the distribution. 3. {_ENDORSEMENT}",
    "BSD-4-Clause-notice": f"{_REDISTRIBUTION} provided with the distribution. 3. {{All advertising materials mentioning features}} or use of this software "
                           f"must display the following acknowledgement: This product includes software developed by the organization. 4. {_ENDORSEMENT}",
    "ISC": "Released under the {ISC License}.",
    "ISC-notice": f"{_ANY_PURPOSE}, provided that}} the above copyright notice and this permission notice appear in all copies.",
    "0BSD-notice": f"{_ANY_PURPOSE}. The software is provided}}",
    "MPL-2.0": "Licensed under the {Mozilla Public License, Version 2.0|Mozilla Public License 2.0|Mozilla Public License v2.0|Mozilla Public License, v. 2.0}.",
    "MPL-2.0-notice": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not distributed "
                      "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "MPL-1.1-notice": "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may not use this file "
                      "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    "EPL-2.0-notice": "This program and the accompanying materials are made available under the terms of the "
                      "{Eclipse Public License 2.0|Eclipse Public License v2.0|Eclipse Public License v. 2.0}",
    "BSL-1.0": "Distributed under the {Boost Software License, Version 1.0}.",
    "Unlicense": "This is {free and unencumbered software} released into the public domain.",
    **_gnu("GPL-2.0", "GNU General Public License", "2"),
    **_gnu("GPL-3.0", "GNU General Public License", "3"),
    **_gnu("LGPL-2.0", "GNU Library General Public License", "2"),
    **_gnu("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    **_gnu("LGPL-3.0", "GNU Lesser General Public License", "3"),
    **_gnu("AGPL-3.0", "GNU Affero General Public License", "3"),
    **_creative_commons(),
    "CC0-1.0": "Licensed under {CC0 1.0}.",
}
#: Identifiers of the SPDX list that a line "SPDX-License-Identifier: ..." may give.
IDENTIFIERS = sorted({name.removesuffix("-notice") for name in TEMPLATES} - {"BSD"})
TEMPLATES |= {f"{name}-identifier": f"{{SPDX-License-Identifier: {name}}}" for name in IDENTIFIERS}
#: Words that turn a statement into its opposite; "t" is what remains of "isn't".
DENIALS = "not never t"
#: Share of a template's words that an occurrence must cover.
COVERAGE = 0.8
#: An occurrence may be longer than its template by this factor.
STRETCH = 1.5

#: Only letters, digits and non-ASCII bytes belong to words here; punctuation parts them.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Patience alignment of two word sequences: ascending pairs of positions with equal words.

    Equal ends are matched first. Words that occur once in both are anchors; the longest
    increasing run of them splits both sequences into gaps, which are aligned in turn. Where no
    anchor is left, nothing between the ends matches.
    """
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        once = [{}, {}]
        for seen, words, lo, hi in ((once[0], a, a0, a1), (once[1], b, b0, b1)):
            for i in range(lo, hi):
                seen[words[i]] = -1 if words[i] in seen else i
        anchors = [(i, once[1][w]) for w, i in once[0].items() if i >= 0 and once[1].get(w, -1) >= 0]
        tails: list[int] = []
        piles: list[tuple[int, int, int]] = []  # a, b, and the anchor before this one
        ends: list[int] = []
        for i, j in sorted(anchors):
            at = bisect_left(tails, j)
            piles.append((i, j, ends[at - 1] if at else -1))
            tails[at:at + 1], ends[at:at + 1] = [j], [len(piles) - 1]
        at, end = (ends[-1] if ends else -1), (a1, b1)
        while at >= 0:
            i, j, at = piles[at]
            pairs.append((i, j))
            todo.append((i + 1, end[0], j + 1, end[1]))
            end = (i, j)
        if ends:
            todo.append((a0, end[0], b0, end[1]))
    return sorted(pairs)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation, and the offsets between the texts; "licence" counts as "license"."""
    words, bounds = word_hashes(PLAIN[data], offsets)
    (british, american), _ = word_hashes(np.frombuffer(b"licence license", np.uint8), np.array([0, 15]))
    words[words == british] = american
    return words, bounds


def spellings(notice: str) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """The words of each spelling of a template, and from where to where those in braces go."""
    for statement in re.split(r"\|(?![^{}]*\})", notice):
        parts = [part.split("|") if i % 2 else [part] for i, part in enumerate(re.split("[{}]", statement))]
        for chosen in product(*parts):
            raw = [f"{part} ".encode() for part in chosen]
            words, bounds = plain_words(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
            yield words, [(int(bounds[i]), int(bounds[i + 1])) for i in range(1, len(chosen), 2) if bounds[i] < bounds[i + 1]]


def places(words: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Where the run of words stands."""
    at = np.flatnonzero(words == run[0])
    at = at[at + len(run) <= len(words)]
    for i in range(1, len(run)):
        at = at[words[at + i] == run[i]]
    return at


def align_named(words: list[int], template: list[int], named: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As align(), but the named runs of the template match as a whole; without one of them nothing does."""
    pairs, a, b = [], 0, 0
    for i, j in named:
        at = next((k for k in range(a, len(words) - (j - i) + 1) if words[k:k + j - i] == template[i:j]), None)
        if at is None:
            return []
        pairs += [(a + x, b + y) for x, y in align(words[a:at], template[b:i])] + [(at + k, i + k) for k in range(j - i)]
        a, b = at + j - i, j
    return pairs + [(a + x, b + y) for x, y in align(words[a:], template[b:])]


def occurrences(words: np.ndarray, template: np.ndarray, coverage: float, named: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """First word, end word and number of matching words of each place where a text follows the template.

    Only stretches that hold enough of the template's words can reach the coverage; each run of
    such stretches is aligned from its start, then what follows the match. The words that name the
    licence have to match with nothing between them, whatever the coverage.
    """
    need, width = int(np.ceil(coverage * len(template))), int(STRETCH * len(template))
    hits = np.flatnonzero(np.isin(words, template))
    if len(hits) < need:
        return
    starts = hits[:len(hits) - need + 1][hits[need - 1:] - hits[:len(hits) - need + 1] < width]
    for i, j in named[:1]:
        name = np.append(places(words, template[i:j]), len(words) + width)
        starts = starts[name[np.searchsorted(name, starts)] - starts < width]
    wanted, end = template.tolist(), 0
    for first in starts.tolist():
        if first < end:
            continue
        pairs = align_named(words[first:first + width].tolist(), wanted, named)
        if len(pairs) >= need and pairs[0][0] == 0:  # else a later start gives a better match
            end = first + pairs[-1][0] + 1
            yield first, end, len(pairs)


def scan_licences(docs: DataFrame, text: str = "text", templates: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """All rows and columns with `licences`: licence, coverage, first_word and end_word of each notice.

    Words are runs of letters and digits, without case. The array is in the order of the text;
    where templates share a place, the one that covers more words comes first and the others
    within it are left out. A statement with a denial that its template lacks, such as "not released
    under the MIT License", is no notice. It is empty for texts without notices and for null texts. An input
    column named `licences` is replaced. Templates are written as TEMPLATES are.
    """
    known = [(name, words, named) for name, notice in (TEMPLATES if templates is None else templates).items()
             for words, named in spellings(notice) if len(words)]
    denials, _ = word_hashes(np.frombuffer(DENIALS.encode(), np.uint8), np.array([0, len(DENIALS)]))
    docs = docs.drop("licences")
    kind = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in pieces(batch[text]):
                words, bounds = plain_words(data, offsets)
                found: list[list[tuple]] = [[] for _ in range(end - first)]
                for name, template, named in known:
                    holders = range(end - first)
                    if named:  # few texts name the licence
                        a, b = named[0]
                        holders = np.unique(np.searchsorted(bounds, places(words, template[a:b]), "right") - 1).tolist()
                    for i in holders:
                        own = words[bounds[i]:bounds[i + 1]]
                        found[i] += [(-n, -n / len(template), a, b, name) for a, b, n in occurrences(own, template, coverage, named)
                                     if np.isin(own[max(a - 1, 0):b], denials).sum() <= np.isin(template, denials).sum()]
                out = []
                for matches in found:
                    kept: list[dict] = []
                    for _, share, a, b, name in sorted(matches):
                        if all(b <= x["first_word"] or a >= x["end_word"] for x in kept):
                            kept.append({"licence": name, "coverage": -share, "first_word": a, "end_word": b})
                    out.append(sorted(kept, key=lambda x: x["first_word"]))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, kind)], names=[*part.schema.names, "licences"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(rows, f"{fields}, licences array<struct<licence: string, coverage: double, first_word: long, end_word: long>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    found = scan_licences(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").alias("n_notices"), "licences")
