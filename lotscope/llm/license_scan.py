"""License notices in texts.

Templates are cut into runs of three words, of which winnowing keeps some as
fingerprints in an inverted index.  A document's runs found there propose
places; a banded alignment of the words then measures how much of the template
stands there, and from which word to which.  Words that tell one license from
another, such as names and version numbers, must match in any case.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Passages that several license texts share.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction")
_MIT_RIGHTS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so")
_MIT_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met")
_BSD_TWO_CLAUSES = _BSD_OPENING + (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_THREE_CLAUSES = _BSD_TWO_CLAUSES + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
_BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    """Short notice, file headers and title of a GNU license."""
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    return (f"licensed under the GNU {name}, version {version}",
            f"{terms} as published by the Free Software Foundation, either version {version} of the License",
            f"{terms} version {version} as published by the Free Software Foundation",
            f"GNU {name} Version {version}, {date}")


def _creative_commons(code: str, name: str, version: str) -> tuple[str, ...]:
    """Short notices and title of a Creative Commons license."""
    return (f"Licensed under CC {code} {version}", f"licensed under a Creative Commons {name} {version} International License",
            f"{name} {version} International Creative Commons")


#: Usual notices of common licenses, by SPDX identifier: whole texts of short licenses, headers and titles of long ones.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        _MIT_GRANT,
        f"{_MIT_GRANT}{_MIT_RIGHTS}, subject to the following conditions: The above copyright notice and this permission notice "
        f"shall be included in all copies or substantial portions of the Software.{_MIT_WARRANTY}",
    ),
    "MIT-0": (_MIT_GRANT + _MIT_RIGHTS + "." + _MIT_WARRANTY,),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    # The opening alone could be either BSD license; the one with more conditions is named.
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", _BSD_OPENING, _BSD_THREE_CLAUSES, _BSD_THREE_CLAUSES + _BSD_WARRANTY),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", _BSD_TWO_CLAUSES, _BSD_TWO_CLAUSES + _BSD_WARRANTY),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, Version 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "ISC": (
        "Licensed under the ISC License",
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.{_ISC_WARRANTY}",
    ),
    "0BSD": (f"{_ISC_GRANT}.{_ISC_WARRANTY}",),
    "CC0-1.0": (
        "Licensed under CC0 1.0",
        "CC0 1.0 Universal",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
} | {f"CC-{code}-{version}": _creative_commons(code, name, version) for version in ("4.0", "3.0") for code, name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))}
#: Words that make another license of a name; a notice has all that its template has, and no others.
QUALIFIERS = frozenset(b"affero lesser sa nc nd sharealike noncommercial noderivatives noderivs".split())
#: Names that a notice has if its template has them, as it has the template's numbers.
NAMES = QUALIFIERS | frozenset(b"mit isc bsd apache gnu mozilla cc0".split())
FOUND_TYPE = "array<struct<license: string, coverage: double, start_word: long, end_word: long>>"
#: Words in a run, and runs in a winnowing window.
RUN, WINNOW = 3, 2
#: Lower-cases A-Z and turns ASCII characters that are neither letter nor digit into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))

Run = tuple[bytes, bytes, bytes]


def notice_words(text: str) -> list[bytes]:
    """Words of a text, lower-cased and without ASCII punctuation."""
    return text.encode().translate(_WORDS).split()


def winnow(words: Sequence[bytes]) -> dict[int, Run]:
    """The run with the smallest checksum in every window of runs, by position."""
    runs = list(zip(words, words[1:], words[2:]))
    order = [zlib.crc32(b" ".join(run)) for run in runs]
    picked = {min(range(i, min(i + WINNOW, len(runs))), key=order.__getitem__) for i in range(max(1, len(runs) - WINNOW + 1)) if runs}
    return {i: runs[i] for i in sorted(picked)}


def align(template: Sequence[bytes], words: Sequence[bytes], shift: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order, within ``band`` words of the diagonal ``shift``.

    Returns their number, and the first and last text position they take; of
    equally long alignments, the one that takes the fewest text words.
    """
    Cell = tuple[int, int, int]  # matches, minus first position, last position
    none: Cell = (0, -len(words), -1)
    above: dict[int, Cell] = {}
    for i, word in enumerate(template):
        row: dict[int, Cell] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            best = max(above.get(j, none), row.get(j - 1, none))
            if words[j] == word:
                count, first, _ = above.get(j - 1, none)
                best = max(best, (count + 1, first if count else -j, j))
            row[j] = best
        above = row
    # A smaller last position is as good as a larger first one.
    count, first, last = max(above.values(), key=lambda c: (c[0], c[1] - c[2]), default=none)
    return count, -first, last


def same_license(template: Sequence[bytes], found: Sequence[bytes]) -> bool:
    """Whether the words found have the template's names, numbers and qualifiers."""
    wanted, there = set(template), set(found)
    return {w for w in wanted if w in NAMES or w.isdigit()} <= there and there & QUALIFIERS <= wanted


def find_notices(text: str, templates: Sequence[tuple[str, list[bytes]]], index: Mapping[Run, list[tuple[int, int]]],
                 min_coverage: float, band: int) -> list[tuple[str, float, int, int]]:
    """Notices of one text: license, coverage, first and last word."""
    words = notice_words(text)
    places = {(number, at - offset) for at, run in enumerate(zip(words, words[1:], words[2:])) if run in index
              for number, offset in index[run]}
    found = []
    for number, shift in sorted(places):
        license_id, template = templates[number]
        near = set(words[max(0, shift - band):max(0, shift + len(template) + band)])
        if sum(map(near.__contains__, template)) < min_coverage * len(template):
            continue  # too few of the template's words for any alignment
        count, first, last = align(template, words, shift, band)
        coverage = count / max(len(template), last - first + 1)
        if coverage >= min_coverage and same_license(template, words[first:last + 1]):
            found.append((-count, -coverage, first, last, license_id))
    kept: list[tuple[str, float, int, int]] = []
    taken: set[int] = set()
    for _, coverage, first, last, license_id in sorted(found):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            kept.append((license_id, -coverage, first, last))
    return sorted(kept, key=lambda n: n[2:])


def license_notices(text: Column, notices: Mapping[str, Sequence[str]] = NOTICES, min_coverage: float = 0.8, band: int = 4) -> Column:
    """Array column with the license notices in whole texts.

    ``coverage`` is the share of the template's words (or of the stretch of
    text, if that is longer) that match in order.  Positions count words
    without punctuation from 0.  Where notices overlap, the one with the
    most matching words, then the best-covered, then the first by position and
    name is reported.  Null
    and empty texts have none, and templates under three words find nothing.
    """
    templates = [(name, notice_words(t)) for name, texts in notices.items() for t in texts]
    index: dict[Run, list[tuple[int, int]]] = defaultdict(list)
    for number, (_, words) in enumerate(templates):
        for offset, run in winnow(words).items():
            index[run].append((number, offset))
    lookup = dict(index)

    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        names = ("license", "coverage", "start_word", "end_word")
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start_word", pa.int64()), ("end_word", pa.int64())]))
        return pa.array([[dict(zip(names, n)) for n in find_notices(t.as_py() or "", templates, lookup, min_coverage, band)]
                         for t in texts], kind)

    return scan.asNondeterministic()(text)
