"""License notices inside documents.

A notice is recognised by conditional compression: a passage that repeats a known wording
shrinks most when zstandard may refer to that wording as its dictionary. The wordings are
ranked by how much each one saves, and the first is accepted whose words the passage
repeats, apart from differences that are returned. These never touch a name or a version,
nor add one that sets another license apart.

Short licenses are known by their whole text, long ones by their title and by the notice
that they ask for. An SPDX line is a wording of its own, whatever license it names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table

_BSD_2 = (
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_3 = (
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. "
)
_BSD_END = (
    "this software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed. in no event shall the copyright holder or contributors "
    "be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute "
    "goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict "
    "liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage"
)
_ISC = "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_END = (
    ". the software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied warranties of "
    "merchantability and fitness. in no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages "
    "whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in "
    "connection with the use or performance of this software"
)
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"

#: Whole texts of short licenses. In lower case, since capitals stand for names.
TEXTS = (
    (
        "MIT",
        _MIT.lower() + " (the \"software\"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, subject to the "
        "following conditions: the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software. "
        "the software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, "
        "fitness for a particular purpose and noninfringement. in no event shall the authors or copyright holders be liable for any claim, damages or other "
        "liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings "
        "in the software",
    ),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    ("ISC", _ISC + _ISC_NOTICE + _ISC_END),
    ("0BSD", _ISC + _ISC_END),
    (
        "Zlib",
        "this software is provided 'as-is', without any express or implied warranty. in no event will the authors be held liable for any damages arising from the "
        "use of this software. permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions: the origin of this software must not be misrepresented; you must not claim that you "
        "wrote the original software. if you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not "
        "required. altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. this notice may not "
        "be removed or altered from any source distribution",
    ),
    (
        "Unlicense",
        "this is free and unencumbered software released into the public domain. anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
        "software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ),
)

#: Usual wordings of notices, by SPDX identifier.
NOTICES = (
    *TEXTS,
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License, Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License, Version 3, 19 November 2007"),
    ("ISC", "Licensed under the ISC License"),
    ("GPL-3.0", "Licensed under the GPLv3"),
    ("GPL-2.0", "Licensed under the GPLv2"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or any later version"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _MIT),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or any later version"),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)

#: A line that names its license by identifiers.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*{0}\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*{0}\)*)*)".format(r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"), re.IGNORECASE)
#: Capitalised words that notices often leave out.
OPTIONAL = {"version", "v", "international", "free", "software", "foundation"}
WORD = re.compile(r"[^\W_]+")
FOUND = "doc_id long, license string, start long, n_chars long, saved double, similarity double, differences array<string>"


class Notice(NamedTuple):
    """A notice found at ``start``; ``differences`` lists words it lacks (-) or adds (+)."""

    license: str
    start: int
    n_chars: int
    saved: float
    similarity: float
    differences: list[str]


def _word(match: re.Match) -> str:
    """The word to compare; v3 is version 3."""
    word = match[0].lower()
    return word[1:] if word[0] == "v" and word[1:].isdigit() else word


class Wording:
    """One known wording, with itself as the compressor's dictionary."""

    def __init__(self, name: str, text: str):
        self.name = name
        words = WORD.findall(text)
        self.words = [w.lower() for w in words]
        self.counts = Counter(self.words)
        #: Names and versions; a passage without them is another notice.
        self.key = {w.lower() for w in words[1:] if w != w.lower() or w.isdigit()} - OPTIONAL
        self.versioned = any(w.isdigit() for w in self.key)
        if self.versioned:
            self.key.discard("license")
        #: Names of other wordings, which tell that a passage means one of those.
        self.others: set[str] = set()
        known = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)

    def possible(self, words: Counter[str], least: float) -> bool:
        """Whether a passage of these ``words`` can match, in whatever order they come."""
        return self.key <= words.keys() and (self.counts & words).total() * (2 - least) >= least * len(self.words) - 1e-9

    def match(self, words: list[re.Match], saved: float, least: float) -> Notice | None:
        """The notice within ``words``, if it keeps this wording."""
        own = [_word(w) for w in words]
        runs = [m for m in SequenceMatcher(None, self.words, own, autojunk=False).get_matching_blocks() if m.size]
        if not runs:
            return None
        first, last = runs[0].b, runs[-1].b + runs[-1].size
        there = {i for m in runs for i in range(m.a, m.a + m.size)}
        same = {i for m in runs for i in range(m.b, m.b + m.size)}
        lacks = [w for i, w in enumerate(self.words) if i not in there]
        adds = [own[i] for i in range(first, last) if i not in same]
        similarity = 2 * len(there) / (len(self.words) + last - first)
        if similarity < least or not self.key.isdisjoint(lacks) or (self.versioned and any(w.isdigit() for w in adds)):
            return None
        if not self.others.isdisjoint(adds) or "not" in own[max(0, first - 2) : first]:
            return None
        start = words[first].start()
        return Notice(self.name, start, words[last - 1].end() - start, saved, similarity, [f"-{w}" for w in lacks] + [f"+{w}" for w in adds])


@lru_cache(4)
def _wordings(notices: tuple[tuple[str, str], ...]) -> list[Wording]:
    known = [Wording(*n) for n in notices]
    names = {w for k in known for w in k.key if not w.isdigit()}
    for wording in known:
        if wording.key:  # whole texts may name anyone
            wording.others = names.difference(wording.words)
    return known


def _words_around(text: str, done: int, at: int, most: int) -> tuple[list[re.Match], list[re.Match]]:
    """Up to ``most`` words of the text from ``done`` to ``at``, and as many from there on."""
    reach, before = 40 * most, []
    while len(before) < most:
        start = max(done, at - reach)
        before = list(WORD.finditer(text, start, at))[-most:]
        if start == done:
            break
        reach *= 4
    return before, list(islice(WORD.finditer(text, at), most))


@lru_cache(4)
def cue(notices: tuple[tuple[str, str], ...] = NOTICES) -> str:
    """Pattern for where a passage may hold a notice, valid in Java and Python.

    It is the word license or, for wordings without it, some of their longest pairs of words.
    """
    pairs = set()
    for wording in _wordings(notices):
        if not any(re.match("licen[sc]e", w) for w in wording.words):
            own = {f"{a}[\\W_]+{b}" for a, b in zip(wording.words[::2], wording.words[1::2], strict=False)} or set(wording.words)
            pairs.update(sorted(own, key=lambda p: (-len(p), p))[: max(3, len(wording.words) // 30)])
    return rf"(?i)\b(?:{'|'.join(['licen[sc]e', *sorted(pairs)])})"


def _spdx(text: str, at: int) -> Wording | None:
    """The SPDX line whose word license is ``at``, as a wording."""
    line = SPDX.match(text, max(0, at - len("SPDX-")))
    if not line:
        return None
    name = line[1]
    while name.count(")") > name.count("("):
        name = name[:-1]
    return Wording(name, line[0])


def notices_in(text: str, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.8) -> list[Notice]:
    """All notices of a text, in order and without overlaps.

    Around each cue as many words are read as the longest wording has on either side. Of two
    wordings that save the same share, the one that saves more bytes comes first: some texts
    contain others.
    """
    wordings = _wordings(notices)
    longest = max((len(w.words) for w in wordings), default=0)
    plain = zstandard.ZstdCompressor(level=3)
    found: list[Notice] = []
    done = 0
    for hit in re.finditer(cue(notices), text):
        if hit.start() < done:
            continue
        before, after = _words_around(text, done, hit.start(), longest)
        ranked = []
        spdx = _spdx(text, hit.start())
        for wording in [spdx] if spdx else wordings:
            size = len(wording.words)
            passage = before[-size:] + after[:size]
            own = [_word(m) for m in passage]
            if not wording.possible(Counter(own), least):
                continue
            data = " ".join(own).encode()
            saved = len(plain.compress(data)) - len(wording.compressor.compress(data))
            share = saved / len(" ".join(wording.words))
            ranked.append((saved * share, size, share, wording, passage))
        for _, size, saved, wording, passage in sorted(ranked, key=lambda r: (-r[0], -r[1])):
            notice = wording.match(passage, saved, least) if saved > 0 else None
            if notice:
                if notice.start + notice.n_chars == passage[-1].end():
                    # The cue stood before the notice, whose end may lie beyond the passage.
                    whole = list(islice(WORD.finditer(text, notice.start), size + size // 4))
                    notice = max(notice, wording.match(whole, saved, least) or notice, key=lambda n: n.similarity)
                found.append(notice)
                done = notice.start + notice.n_chars
                break
    return found


def licensed(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """One row per license notice of ``documents`` (doc_id, text).

    Columns: doc_id, license, start and n_chars in the text, saved (share of the wording that
    compression with it saves), similarity and differences. Texts without a cue, null and
    empty ones have none; Spark drops them before any Python runs.
    """
    notices = tuple(map(tuple, notices))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = FOUND.replace(",", "").split()[::2]
        for batch in batches:
            rows = [(i, *n) for i, text in zip(batch["doc_id"], batch["text"], strict=True) for n in notices_in(text, notices, least)]
            yield pd.DataFrame(rows, columns=names)

    return documents.select("doc_id", "text").where(F.col("text").rlike(cue(notices))).mapInPandas(scan, FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return licensed(table(spark, folder, "documents"))
