"""Licence notices in texts, by the Dice coefficient of word bigrams against licence templates.

A notice is any run of whole sentences or lines. Two sets of a and b bigrams share at most the smaller
of them, so a coefficient of t needs a and b within a factor of (2 - t) / t, and a text with at least
t / (2 - t) of the template's bigrams. These bounds rule out nearly all templates and passages before any sets are compared.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapclear.llm.tables import table
from tapclear.llm.text import BLANKS, PUNCTUATION, Words, find_words, runs

_GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software "
        "Foundation; either version {2} of the License, or (at your option) any later version.")
_ONLY = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} version {2} as published by the Free Software Foundation."
_WARRANTY = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
             "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
              "software without specific prior written permission.")
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GNU_LICENSES = (("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Library General Public License", ("2",)),
                 ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", ("3",)))
_CC_KINDS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
             ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_CC_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
#: Licences whose full text is in the folder ``licenses``.
FULL_TEXTS = ("Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, versions in _GNU_LICENSES:
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            yield label, f"This work is licensed under the GNU {name}, version {version}."
            yield label, f"Licensed under the {label.removesuffix('.0')} license."
            for kind in ("program", "library") if short == "LGPL" else ("program",):
                for notice in (_GNU, _ONLY):
                    yield label, notice.format(kind, name, version)
                    yield label, (notice + _WARRANTY).format(kind, name, version)


def _cc_notices() -> Iterator[tuple[str, str]]:
    for short, name in _CC_KINDS:
        for version, area in _CC_VERSIONS:
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License."
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."


#: What section 13 of the Affero licence says instead of that of the General Public License.
_REMOTE_INTERACTION = """  13. Remote Network Interaction; Use with the GNU General Public License.

  Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software.  This Corresponding Source shall include the Corresponding Source for
any work covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.

  Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed under
version 3 of the GNU General Public License into a single combined work, and to convey the resulting work.  The terms of this License will
continue to apply to the part which is the covered work, but the work with which it is combined will remain governed by version 3 of the
GNU General Public License.

"""


def _full_text(name: str) -> str:
    return pkgutil.get_data("tapclear.llm", f"licenses/{name}.txt").decode()


def _gnu_terms() -> Iterator[tuple[str, str]]:
    """The terms of version 3 without preamble and appendix, and those of the Affero licence, which differ in name and section 13."""
    text = _full_text("GPL-3.0")
    terms = text[text.index("TERMS AND CONDITIONS") : text.index("END OF TERMS AND CONDITIONS")]
    before, rest = terms.split("  13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("  14. Revised Versions of this License.") :]
    affero = lambda part: re.sub(r"GNU(\s+)General", r"GNU\1Affero General", part)
    yield "GPL-3.0", terms
    yield "AGPL-3.0", affero(before) + _REMOTE_INTERACTION + affero(after)


#: Licence identifier and notice or full text, one for each usual wording.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", _BSD), ("BSD-2-Clause", _BSD + _BSD_DISCLAIMER), ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", _BSD + _BSD_NAMES), ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_DISCLAIMER), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."), ("ISC", "Licensed under the ISC License."),
    ("0BSD", _ISC + "."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
                "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."), ("CC0-1.0", "This work is licensed under a Creative Commons Zero v1.0 Universal License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
                  "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    *_gnu_notices(), *_cc_notices(), *_gnu_terms(),
    *((name, _full_text(name)) for name in FULL_TEXTS),
)
SIMILARITY = 0.8

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True
NOTICES = "notices array<struct<license string, similarity double, first_word int, last_word int>>"


def _bigrams(words: Words) -> np.ndarray:
    """A hash for each word and its follower; the last word of a text has none (0)."""
    hashes = words.hashes()
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[:-1] = hashes[:-1] * np.uint64(3) + (hashes[1:] ^ (hashes[1:] >> np.uint64(29)))
    last = words.first[1:][words.counts > 0] - 1
    pairs[last] = 0
    return pairs


def _ends(words: Words) -> np.ndarray:
    """For each word, whether a sentence or a line ends behind it."""
    after = np.append(words.data, [10, 10])
    feeds = np.searchsorted(np.flatnonzero(words.data == 10), np.append(words.starts, len(words.data)))
    ends = (np.diff(feeds) > 0) | (_STOPS[after[words.ends]] & BLANKS[after[words.ends + 1]])
    ends[words.first[1:][words.counts > 0] - 1] = True
    return ends


def _passages(pairs: np.ndarray, before: np.ndarray, ends: np.ndarray, own: np.ndarray, similarity: float) -> Iterator[tuple[float, int, int]]:
    """For each sentence that a similar passage begins with, the best one: its similarity, first and last word.

    ``before`` holds where each bigram last occurred, so that a passage's distinct ones are those that last occurred before it.
    """
    stops = np.flatnonzero(ends) + 1
    begins = np.concatenate([[0], stops[:-1]])
    most = int(len(own) * (2 - similarity) / similarity)
    shared = np.isin(pairs, own)
    hits = np.concatenate([[0], np.cumsum(shared)])
    for k in np.flatnonzero(hits[stops] > hits[begins]):
        begin, length = begins[k], 2 * most + 64
        while True:
            new = before[begin : begin + length] < begin
            size = np.concatenate([[0], np.cumsum(new)])
            if size[-1] > most or begin + length >= len(pairs):
                break
            length *= 2
        at = stops[k : np.searchsorted(stops, begin + len(new), "right")] - 1 - begin
        at = at[size[at] <= most]
        if len(at):
            both = np.concatenate([[0], np.cumsum(new & shared[begin : begin + length])])[at]
            alike = 2 * both / (size[at] + len(own))
            best = int(np.argmax(alike))
            if alike[best] >= similarity:
                yield float(alike[best]), int(begin), int(begin + at[best])


def find_notices(pairs: np.ndarray, ends: np.ndarray, templates: list[tuple[str, np.ndarray]], similarity: float) -> list[dict]:
    """The best notice for each licence in one text, given the bigrams behind its words and where sentences end.

    A passage belongs to the licence it is most similar to; others that overlap it don't count.
    """
    order = np.argsort(pairs, kind="stable")
    again = pairs[order[1:]] == pairs[order[:-1]]
    before = np.full(len(pairs), -1)
    before[order[1:][again]] = order[:-1][again]
    found = sorted((-alike, first, last, name) for name, own in templates for alike, first, last in _passages(pairs, before, ends, own, similarity))
    taken: list[tuple[int, int]] = []
    best: dict[str, dict] = {}
    for alike, first, last, name in found:
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            best.setdefault(name, {"license": name, "similarity": -alike, "first_word": first, "last_word": last})
    return sorted(best.values(), key=lambda n: n["first_word"])


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``notices`` of each row of ``docs`` (``doc_id``, ``text``); null and empty texts have none.

    Words are letters, digits and non-ASCII characters, with A-Z as a-z. A licence found more than once is listed with its most similar
    passage, the first of equals; a passage is listed for one licence only. Templates of a single word never match.
    """
    known = []
    for name, text in templates:
        for _, data, offsets in runs(pa.array([text])):
            own = np.unique(_bigrams(find_words(data, offsets, PUNCTUATION))[:-1])
            if len(own):
                known.append((name, own))
    every, where = np.unique(np.concatenate([k for _, k in known]), return_inverse=True)
    # The templates that hold bigram i are holders[holds[i]:holds[i + 1]].
    holders = np.repeat(np.arange(len(known)), [len(k) for _, k in known])[np.argsort(where, kind="stable")]
    holds = np.concatenate([[0], np.cumsum(np.bincount(where))])
    least = np.array([len(k) for _, k in known]) * similarity / (2 - similarity)
    kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in runs(batch.column("text")):
                words = find_words(data, offsets, PUNCTUATION)
                pairs = _bigrams(words)
                ends = _ends(words) if len(pairs) else pairs
                at = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
                hit = np.flatnonzero(every[at] == pairs)
                owner, bigram = np.divmod(np.unique(words.owners()[hit] * len(every) + at[hit]), len(every))
                n = holds[bigram + 1] - holds[bigram]
                template = holders[np.repeat(holds[bigram] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                shared = np.bincount(np.repeat(owner, n) * len(known) + template, minlength=len(words.counts) * len(known)).reshape(-1, len(known))
                found: list[list[dict]] = [[] for _ in words.counts]
                possible = shared >= least
                for d in np.flatnonzero(possible.any(1)):
                    a, b = words.first[d], words.first[d + 1]
                    found[d] = find_notices(pairs[a:b], ends[a:b], [known[t] for t in np.flatnonzero(possible[d])], similarity)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(rows.start, rows.stop - rows.start), "notices": pa.array(found, kind)})

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, {NOTICES}")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(table(spark, base_dir, "documents"))
