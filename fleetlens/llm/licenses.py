"""Licence notices in documents, by Dice coefficient over word bigrams.

Texts are normalised like the templates: lower case, words of letters and
digits, copyright statements dropped. Compared are passages (lines, and blocks
of lines without an empty one between them) and, for notices inside longer
text, all windows of a template's length. Two sets can only reach the threshold
if they share one of the template's *anchors*, a few of its rarer bigrams, so
the rest of a text is passed over, and only templates of a size that allows the
threshold are compared. Titles such as "MIT License" count only as lines of
their own, as they are also used in talk about licences. Where several licences match the same words,
the one that explains most of them counts: versions differ in a few words only.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from fleetlens.llm.common import map_texts

THRESHOLD = 0.8

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """


def _gnu(work: str, name: str, version: str) -> str:
    return (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")


# Licence identifiers with the notices and texts that grant them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:""",
        _BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ],
    "BSD-2-Clause": [_BSD + """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
        OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,"""],
    "GPL-2.0": [_gnu("program", "GNU General Public License", "2")],
    "LGPL-2.0": [_gnu("library", "GNU Library General Public License", "2")],
    "LGPL-2.1": [_gnu("library", "GNU Lesser General Public License", "2.1")],
    "LGPL-3.0": [_gnu("program", "GNU Lesser General Public License", "3")],
    "AGPL-3.0": [_gnu("program", "GNU Affero General Public License", "3")],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "EPL-1.0": ["""This program and the accompanying materials are made available under the terms of the Eclipse Public License
        v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""],
    "EPL-2.0": ["""This program and the accompanying materials are made available under the terms of the Eclipse Public License
        2.0 which is available at http://www.eclipse.org/legal/epl-2.0"""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["""Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions:"""],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["""To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work."""],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

# Names by which short notices call a licence.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
    "EPL-1.0": ["the Eclipse Public License 1.0"], "EPL-2.0": ["the Eclipse Public License 2.0"],
    "ISC": ["the ISC License"], "BSL-1.0": ["the Boost Software License, Version 1.0"], "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"], "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0"],
}
for _short, _long, _versions in (("GPL", "General", "23"), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", "3")):
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            f"the GNU {_long} Public License, version {_v}", f"the GNU {_long} Public License v{_v}", f"version {_v} of the GNU {_long} Public License",
            f"the {_short}v{_v}", f"the GNU {_short}v{_v}", f"the GNU {_short} v{_v}", f"the {_short} version {_v}"]
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v, _kind in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"a Creative Commons {_long} {_v} {_kind} License", f"the Creative Commons {_long} {_v} License"]
for _id, _names in NAMES.items():
    TEMPLATES.setdefault(_id, []).extend(
        [f"SPDX-License-Identifier: {_id}", *(f"{start} {name}" for name in _names for start in ("under", "licensed under", "under the terms of"))])

# Short lines that name a licence, as at the top of its text or in a package description.
TITLES = {name: [f"License: {name}", *(title for n in NAMES.get(name, []) if n.startswith("the ") for title in (n[4:], n, f"License: {n[4:]}"))]
          for name in TEMPLATES}
TITLES["MIT"].append("The MIT License (MIT)")

_words = re.compile(r"[^\W_]+").findall
# A copyright statement ends with its sentence or line, or where a notice begins.
_copyright = re.compile(r"(?im)^[^\S\n]*(?:copyright|©|\(c\))[^\n]*?(?=$|\.\s|\b(?:licen[cs]|releas|distribut|available|permi|redistribut|under\b|this\b|spdx))")
# Several licences in one identifier, and words that turn a notice into its opposite.
_expression = re.compile(r"(?i)(spdx-license-identifier:[^\S\n]*)([(\w.+-]+(?:[^\S\n]+(?:or|and|with)[^\S\n]+[(\w.+)-]+)+)")
_operator = re.compile(r"(?i)\s+(?:or|and)\s+")
_NEGATIONS = {"not", "never", "isn", "aren", "cannot"}
# Words that say little about a licence.
_SMALL = set("a an and any as at be by for in is it of or that the this to under with you".split())


def bigrams(text: str) -> list[tuple[str, str]]:
    """The word pairs of a normalised text, in order."""
    words = _words(text.lower())
    return list(zip(words, words[1:]))


class Templates:
    """Licence templates indexed by their bigrams."""

    def __init__(self, templates: dict[str, list[str]], threshold: float, titles: dict[str, list[str]] | None = None):
        known = [(name, bigrams(text)) for source in (templates, titles or {}) for name, texts in source.items() for text in texts]
        self.first_title = sum(map(len, templates.values()))
        self.names, self.lengths, self.threshold = [n for n, _ in known], [len(b) for _, b in known], threshold
        self.pairs = [set(b) for _, b in known]
        # Dice >= t needs t / (2 - t) of the template's bigrams, so one of any larger rest is among them.
        reach = threshold / (2 - threshold)
        self.anchors: dict[tuple[str, str], list[int]] = {}
        for k, pairs in enumerate(self.pairs):
            rare = sorted(pairs, key=lambda p: (len(_SMALL.intersection(p)), -len(p[0] + p[1]), p))
            for pair in rare[: int((1 - reach) * len(pairs) + 1e-9) + 1]:
                self.anchors.setdefault(pair, []).append(k)

    def _windows(self, pairs: list, k: int, places: list[int]) -> Iterator[tuple[int, float, int, int, int]]:
        """Matches of template ``k`` in windows of its length around its anchors' places."""
        known, length, done = self.pairs[k], self.lengths[k], 0
        for n, place in enumerate(places):
            if place < done:
                continue
            # Anchors closer than a window share their stretch.
            last = n
            while last + 1 < len(places) and places[last + 1] - places[last] < length:
                last += 1
            low, done = max(0, place - length + 1), min(len(pairs), places[last] + length)
            seen: Counter = Counter()
            common = 0
            for j in range(low, done):
                seen[pairs[j]] += 1
                common += seen[pairs[j]] == 1 and pairs[j] in known
                if (old := j - length) >= low:
                    seen[pairs[old]] -= 1
                    if not seen[pairs[old]]:
                        del seen[pairs[old]]
                        common -= pairs[old] in known
                if old + 1 >= low and (score := 2 * common / (len(seen) + len(known))) >= self.threshold:
                    yield common, score, k, old + 1, j + 1

    def _passages(self, text: str, pairs: list, hits: list[int]) -> Iterator[tuple[int, float, int, int, int]]:
        """Matches of whole lines and blocks that hold an anchor."""
        spans, at, block = set(), 0, 0
        for line in [*text.split("\n"), ""]:
            if not line.strip():
                spans.add((block, at))
                block = at
            else:
                spans.add((at, at := at + len(_words(line))))
        for start, end in spans:
            inside = hits[bisect_left(hits, start) : bisect_left(hits, end - 1)]
            own = set(pairs[start : end - 1]) if inside else set()
            for k in {k for i in inside for k in self.anchors[pairs[i]]}:
                small, large = sorted((len(own), len(self.pairs[k])))
                if 2 * small < self.threshold * (small + large):
                    continue
                common = len(own & self.pairs[k])
                if (score := 2 * common / (len(own) + len(self.pairs[k]))) >= self.threshold:
                    yield common, score, k, start, end - 1

    def scan(self, text: str | None) -> dict[str, float]:
        """Licences found in a text with their best coefficient."""
        text = _copyright.sub("", text or "")
        text = _expression.sub(lambda m: "\n".join(m[1] + name for name in _operator.split(m[2])), text).lower()
        words = _words(text)
        if self.anchors.keys().isdisjoint(zip(words, words[1:])):
            return {}
        pairs = list(zip(words, words[1:]))
        hits = [i for i, pair in enumerate(pairs) if pair in self.anchors]
        places: dict[int, list[int]] = {}
        for i in hits:
            for k in self.anchors[pairs[i]]:
                if k < self.first_title:
                    places.setdefault(k, []).append(i)
        matches = [*self._passages(text, pairs, hits), *(m for k, at in places.items() for m in self._windows(pairs, k, at))]
        found: dict[str, float] = {}
        taken: list[str | None] = [None] * len(pairs)
        for _, score, k, start, end in sorted(matches, key=lambda m: (-m[0], -m[1], self.names[m[2]], m[3])):
            while pairs[start] not in self.pairs[k]:
                start += 1
            while pairs[end - 1] not in self.pairs[k]:
                end -= 1
            denied = start > 0 and words[start - 1] in _NEGATIONS
            name, others = "" if denied else self.names[k], set(taken[start:end]) - {None}
            if name and others <= {name}:
                found[name] = max(found.get(name, 0.0), score)
            if not others:
                taken[start:end] = [name] * (end - start)
        return found


def find_licenses(docs: DataFrame, keep: list[str], templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``row`` (the columns ``keep`` as a struct), ``licenses`` (sorted) and their ``scores`` for every document.

    Null and empty texts, and texts without a passage near a template, have
    empty lists. Where licences match the same words equally well, the first
    name counts. Notices that a word like "not" turns round are passed over.
    """
    known = Templates(templates, threshold, TITLES if templates is TEMPLATES else None)

    def compute(texts: list[str | None]) -> list:
        found = [sorted(known.scan(t).items()) for t in texts]
        return [[[name for name, _ in f] for f in found], [[score for _, score in f] for f in found]]

    return map_texts(docs, keep, {"licenses": "array<string>", "scores": "array<double>"}, compute)
