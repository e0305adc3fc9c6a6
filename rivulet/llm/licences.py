"""Licence notices in texts, by the Dice coefficient of word bigrams.

Text is normalised (lower case, words of letters and digits only, spellings unified) and
compared with licence templates as sets of word bigrams. Two sets of sizes a and b can
reach a Dice coefficient of t only if they share at least t / (2 - t) times the bigrams of
either, so most templates are ruled out by what they share with the whole text. The others
are compared with windows of words, wherever these stand in lines: a best window starts
where a stretch of shared bigrams does, and holds at most (2 - t) / t times the template's.

The templates are short notices as projects put them into files and pages, the standard
headers of source files, and the full texts in ``licence_texts``. Others can be passed along.
"""

from __future__ import annotations

import math
import re
from bisect import bisect, insort
from collections.abc import Iterator
from heapq import heappop, heappush
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
# Places of a text that are looked over together.
BLOCK = 1_024
_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation; {version}. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} "
    "for more details."
)


def _gnu(name: str, number: str, later: bool, work: str = "program") -> tuple[str, ...]:
    """The file header of a GNU licence, whole and without the warranty, and short notices."""
    version = f"either version {number} of the License, or (at your option) any later version" if later else f"version {number} of the License"
    header = _GNU_HEADER.format(work=work, name=name, version=version)
    short = f"icensed under the GNU {name}, version {number}" + (" or later." if later else ".")
    return header, header.split(f" This {work} is distributed")[0], "L" + short, "This work is l" + short


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return (f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")


# Notices and file headers by SPDX licence identifier; wordings of one licence stand together.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License.", "This project is licensed under the ISC License."),
    "GPL-3.0-only": _gnu("General Public License", "3", False),
    "GPL-3.0-or-later": _gnu("General Public License", "3", True),
    "GPL-2.0-only": _gnu("General Public License", "2", False),
    "GPL-2.0-or-later": _gnu("General Public License", "2", True),
    "LGPL-3.0-only": _gnu("Lesser General Public License", "3", False, "library"),
    "LGPL-3.0-or-later": _gnu("Lesser General Public License", "3", True, "library"),
    "LGPL-2.1-only": _gnu("Lesser General Public License", "2.1", False, "library"),
    "LGPL-2.1-or-later": _gnu("Lesser General Public License", "2.1", True, "library"),
    "AGPL-3.0-only": _gnu("Affero General Public License", "3", False),
    "AGPL-3.0-or-later": _gnu("Affero General Public License", "3", True),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license."),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


def all_templates() -> dict[str, tuple[str, ...]]:
    """``TEMPLATES`` and the full texts, which lie in files named by licence."""
    found = dict(TEMPLATES)
    for file in sorted(files("rivulet.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        found[name] = (*found.get(name, ()), file.read_text("utf-8"))
    return found


_word = re.compile(r"[^\W_]+")


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words of the normalised text."""
    words = _word.findall(text.lower().replace("licence", "license"))
    return frozenset(zip(words, words[1:]))


def dice(a: frozenset, b: frozenset) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class _Passage:
    """Where the bigrams of one text repeat, and where windows from a place on meet new ones."""

    def __init__(self, pairs: list[tuple[str, str]]):
        last_seen: dict[tuple[str, str], int] = {}
        # The place of each bigram's last repeat before it, and the least of these by block.
        self.earlier = np.empty(len(pairs), int)
        for i, pair in enumerate(pairs):
            self.earlier[i] = last_seen.get(pair, -1)
            last_seen[pair] = i
        self._least = np.minimum.reduceat(self.earlier, np.arange(0, len(pairs), BLOCK))

    def firsts(self, start: int, end: int, count: int) -> np.ndarray:
        """The first ``count`` places of [start, end) whose bigram has not occurred since ``start``."""
        stop = min(end, start + 2 * count)
        found = [start + np.flatnonzero(self.earlier[start:stop] < start)]
        total = len(found[0])
        if total < count and stop < end:
            first = stop // BLOCK
            # Repetitive texts have few blocks with anything new.
            for block in (first + np.flatnonzero(self._least[first : (end - 1) // BLOCK + 1] < start)).tolist():
                low, high = max(stop, block * BLOCK), min(end, (block + 1) * BLOCK)
                found.append(low + np.flatnonzero(self.earlier[low:high] < start))
                total += len(found[-1])
                if total >= count:
                    break
        return np.concatenate(found)[:count]


class _Search:
    """Windows of one passage that are similar to one template."""

    def __init__(self, passage: _Passage, shared: np.ndarray, size: int, similarity: float):
        self._passage, self.shared, self._size, self._similarity = passage, shared, size, similarity
        # A similar window has at most so many bigrams, and at least so many shared ones.
        self._most = int((2 - similarity) / similarity * size + 1e-9)
        self._least = max(1, math.ceil(similarity / (2 - similarity) * size - 1e-9))
        self._hits = np.flatnonzero(shared)
        # How many bigrams up to a place are new in any window of up to ``_reach`` that holds them.
        self._reach = 2 * self._most + 1
        surely_new = passage.earlier < np.arange(len(shared)) - self._reach
        self._new = np.concatenate([[0], np.cumsum(surely_new)])

    def promising(self, starts: np.ndarray) -> np.ndarray:
        """The starts from which enough shared bigrams may come before too many others."""
        last = np.searchsorted(self._hits, starts) + self._least - 1
        starts, last = starts[last < len(self._hits)], last[last < len(self._hits)]
        stop = np.minimum(self._hits[last], starts + self._reach)
        return starts[self._new[stop + 1] - self._new[starts] <= self._most]

    def window(self, start: int, end: int) -> tuple[int, int] | None:
        """(gain, last bigram) of the most similar window from ``start``, the shortest among equals.

        The gain is the number of shared bigrams less those that only one side has.
        """
        places = self._passage.firsts(start, end, self._most)
        common, held = np.cumsum(self.shared[places]), np.arange(1, len(places) + 1)
        similar = 2 * common / (held + self._size)
        at = int(similar.argmax())
        if similar[at] < self._similarity:
            return None
        return int(3 * common[at] - held[at] - self._size), int(places[at])


class LicenceMatcher:
    """Finds notices that reach a similarity with one of the templates."""

    def __init__(self, templates: dict[str, tuple[str, ...]] | None = None, similarity: float = SIMILARITY):
        templates = all_templates() if templates is None else templates
        self._templates = [(name, bigrams(t)) for name, wordings in templates.items() for t in wordings]
        self._similarity = similarity
        # A little more, so that rounding rules out no window of exactly this size.
        self._stretch = (2 - similarity) / similarity + 1e-9
        self._numbers = {pair: i for i, pair in enumerate(frozenset().union(*(t for _, t in self._templates)))}
        self._known = frozenset(self._numbers)

    def _best(self, found: frozenset) -> tuple[float, str] | None:
        fitting = [
            (dice(found, t), name) for name, t in self._templates
            if len(found) <= self._stretch * len(t) and len(t) <= self._stretch * len(found)
        ]
        best = max(fitting, key=lambda x: x[0], default=(0.0, ""))
        return best if best[0] >= self._similarity else None

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, first line, last line) of each notice, in order and without overlap.

        Of overlapping windows the one with the largest gain counts, so that a long notice
        is not taken for a short one that it contains.
        """
        low = (text or "").lower().replace("licence", "license")
        words = _word.findall(low)
        pairs = list(zip(words, words[1:]))
        known = self._known.intersection(pairs)
        near = [t for _, t in self._templates if len(t & known) * self._stretch >= len(t)]
        if not near:
            return []
        passage = _Passage(pairs)
        numbers = np.fromiter((self._numbers.get(p, -1) for p in pairs), int, len(pairs))
        searches = []
        for template in near:
            member = np.zeros(len(self._numbers) + 1, bool)
            member[[self._numbers[p] for p in template]] = True
            searches.append(_Search(passage, member[numbers], len(template), self._similarity))
        queue: list[tuple[int, int, int, int]] = []

        def offer(which: int, starts: np.ndarray, end: int) -> None:
            for start in searches[which].promising(starts[starts < end]).tolist():
                if found := searches[which].window(start, end):
                    heappush(queue, (-found[0], start, found[1], which))

        for which, search in enumerate(searches):
            hits = search.shared
            offer(which, np.flatnonzero(hits & ~np.concatenate([[False], hits[:-1]])), len(pairs))
        taken: list[tuple[int, int]] = []
        while queue:
            _, start, last, which = heappop(queue)
            place = bisect(taken, (start, len(pairs)))
            if place and start <= taken[place - 1][1] + 1:
                continue
            end = taken[place][0] - 1 if place < len(taken) else len(pairs)
            if last >= end:
                offer(which, np.array([start]), end)
                continue
            insort(taken, (start, last))
            # What follows may start within a stretch of shared bigrams that is now cut.
            for other, search in enumerate(searches):
                if last + 2 < end and search.shared[last + 1 : last + 3].all():
                    offer(other, np.array([last + 2]), end)
        places = [m.start() for m in _word.finditer(low)]
        found, line, at = [], 0, 0
        for start, last in taken:
            first_line = line + low.count("\n", at, places[start])
            line = first_line + low.count("\n", places[start], places[last + 1])
            at = places[last + 1]
            similarity, name = self._best(frozenset(pairs[start : last + 1]))
            found.append((name, similarity, first_line, line))
        return found


def with_licences(docs: DataFrame, text_col: str = "text", matcher: LicenceMatcher | None = None) -> DataFrame:
    """``docs`` with ``licences``: array of (licence, similarity, first_line, last_line).

    Lines count from 0. Null and empty texts have an empty array; an earlier column of that
    name is replaced. One pass without a shuffle.
    """
    sent = docs.sparkSession.sparkContext.broadcast(matcher or LicenceMatcher())

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [sent.value.find(None if pd.isna(t) else t) for t in texts.array]
            yield pd.DataFrame({
                name: pd.Series([[x[i] for x in row] for row in found], dtype=object)
                for i, name in enumerate(("licence", "similarity", "first_line", "last_line"))
            })

    fields = "licence array<string>, similarity array<double>, first_line array<int>, last_line array<int>"
    zipped = F.arrays_zip("__found.licence", "__found.similarity", "__found.first_line", "__found.last_line")
    return docs.withColumn("__found", F.pandas_udf(scan, fields)(F.col(text_col))).withColumn("licences", zipped).drop("__found")
