"""Signatures of licenses in running text.

A license has a label, a pattern for its name and, where it has one, its SPDX
identifier.  Patterns are over lower-case words with one space between them,
punctuation left out, so "Apache License, Version 2.0" reads ``apache license
version 2 0``.  :func:`signatures` makes several ordered signatures of each.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

#: Phrases that are always reported under their own label: label, phrase.
BASE_PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: label | name | SPDX identifier in words.  More specific names come first.
LICENSES = """
agpl-3.0 | gnu affero general public licen[cs]e(?: v3| version 3(?: 0)?)? | agpl 3 0
agpl-1.0 | affero general public licen[cs]e(?: v1| version 1(?: 0)?) | agpl 1 0
lgpl-3.0 | (?:gnu )?lesser general public licen[cs]e (?:v3|version 3)(?: 0)? | lgpl 3 0
lgpl-2.1 | (?:gnu )?lesser general public licen[cs]e (?:v2|version 2)(?: 1)? | lgpl 2 1
lgpl-2.0 | (?:gnu )?library general public licen[cs]e(?: (?:v2|version 2))? | lgpl 2 0
lgpl | (?:gnu )?lesser general public licen[cs]e | lgpl
gpl-3.0 | (?:gnu )?general public licen[cs]e (?:v3|version 3)(?: 0)? | gpl 3 0
gpl-2.0 | (?:gnu )?general public licen[cs]e (?:v2|version 2)(?: 0)? | gpl 2 0
gpl-1.0 | (?:gnu )?general public licen[cs]e (?:v1|version 1)(?: 0)? | gpl 1 0
gfdl | gnu free documentation licen[cs]e(?: version 1(?: [123])?)? | gfdl
apache-2.0 | apache(?: software)? licen[cs]e (?:v2|version 2|2)(?: 0)? | apache 2 0
apache-1.1 | apache(?: software)? licen[cs]e (?:version )?1 1 | apache 1 1
apache-1.0 | apache(?: software)? licen[cs]e (?:version )?1 0 | apache 1 0
mit-0 | mit no attribution(?: licen[cs]e)? | mit 0
mit | (?:mit|expat|x11) licen[cs]e | mit
bsd-0-clause | (?:0 clause|zero clause) bsd(?: licen[cs]e)? | 0bsd
bsd-2-clause | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[cs]e | bsd 2 clause
bsd-3-clause | (?:bsd 3 clause|3 clause bsd|modified bsd|new bsd|revised bsd) licen[cs]e | bsd 3 clause
bsd-4-clause | (?:bsd 4 clause|4 clause bsd|original bsd) licen[cs]e | bsd 4 clause
bsd | bsd(?: style)? licen[cs]e |
mpl-2.0 | mozilla public licen[cs]e (?:v2|version 2|2)(?: 0)? | mpl 2 0
mpl-1.1 | mozilla public licen[cs]e (?:version )?1 1 | mpl 1 1
mpl | mozilla public licen[cs]e | mpl 1 0
epl-2.0 | eclipse public licen[cs]e (?:v2|version 2|2)(?: 0)? | epl 2 0
epl-1.0 | eclipse public licen[cs]e(?: (?:v1|version 1|1)(?: 0)?)? | epl 1 0
edl-1.0 | eclipse distribution licen[cs]e(?: (?:v1|version 1|1)(?: 0)?)? |
eupl-1.2 | european union public licen[cs]e(?: (?:v1|version 1|1)(?: 2)?)? | eupl 1 2
cddl-1.1 | common development and distribution licen[cs]e (?:version )?1 1 | cddl 1 1
cddl-1.0 | common development and distribution licen[cs]e(?: (?:version )?1 0)? | cddl 1 0
cpl-1.0 | common public licen[cs]e(?: (?:version )?1 0)? | cpl 1 0
cpal-1.0 | common public attribution licen[cs]e(?: (?:version )?1 0)? | cpal 1 0
cecill-2.1 | cecill(?: free software)? licen[cs]e(?: agreement)?(?: (?:v2|version 2)(?: 1)?)? | cecill 2 1
cecill-b | cecill b(?: licen[cs]e)? | cecill b
cecill-c | cecill c(?: licen[cs]e)? | cecill c
artistic-2.0 | artistic licen[cs]e (?:version )?2(?: 0)? | artistic 2 0
artistic-1.0 | artistic licen[cs]e(?: (?:version )?1(?: 0)?)? | artistic 1 0
afl-3.0 | academic free licen[cs]e(?: (?:v3|version 3)(?: 0)?)? | afl 3 0
osl-3.0 | open software licen[cs]e(?: (?:v3|version 3)(?: 0)?)? | osl 3 0
isc | isc licen[cs]e | isc
zlib | zlib(?: libpng)? licen[cs]e | zlib
libpng | libpng licen[cs]e(?: version 2)? | libpng 2 0
boost-1.0 | boost software licen[cs]e(?: version 1 0)? | bsl 1 0
busl-1.1 | business source licen[cs]e(?: (?:version )?1 1)? | busl 1 1
sspl-1.0 | server side public licen[cs]e(?: (?:v1|version 1))? | sspl 1 0
elastic-2.0 | elastic licen[cs]e(?: (?:version )?2(?: 0)?)? | elastic 2 0
unlicense | (?:the )?unlicense | unlicense
wtfpl | do what the fuck you want to public licen[cs]e | wtfpl
ncsa | university of illinois ncsa open source licen[cs]e | ncsa
ms-pl | microsoft public licen[cs]e | ms pl
ms-rl | microsoft reciprocal licen[cs]e | ms rl
apsl-2.0 | apple public source licen[cs]e(?: (?:version )?2(?: 0)?)? | apsl 2 0
ibm-1.0 | ibm public licen[cs]e(?: (?:version )?1 0)? | ipl 1 0
intel | intel open source licen[cs]e | intel
nasa-1.3 | nasa open source agreement(?: 1 3)? | nasa 1 3
nokia | nokia open source licen[cs]e | nokia
python-2.0 | (?:python software foundation|psf) licen[cs]e(?: version 2)? | python 2 0
php-3.01 | php licen[cs]e(?: version 3 01)? | php 3 01
postgresql | postgresql licen[cs]e | postgresql
qpl-1.0 | q public licen[cs]e(?: version 1 0)? | qpl 1 0
ruby | ruby licen[cs]e | ruby
sleepycat | sleepycat licen[cs]e | sleepycat
sun-spl | sun public licen[cs]e(?: (?:version )?1 0)? | spl 1 0
tcl | tcl(?: tk)? licen[cs]e | tcl
unicode | unicode licen[cs]e(?: agreement)? | unicode 3 0
upl-1.0 | universal permissive licen[cs]e(?: (?:version )?1 0)? | upl 1 0
vim | vim licen[cs]e | vim
w3c | w3c(?: software)?(?: notice and)? licen[cs]e | w3c
zpl-2.1 | zope public licen[cs]e(?: (?:version )?2 1)? | zpl 2 1
ofl-1.1 | sil open font licen[cs]e(?: (?:version )?1 1)? | ofl 1 1
lppl-1.3c | latex project public licen[cs]e(?: (?:version )?1 3c?)? | lppl 1 3c
odbl-1.0 | open (?:data commons open )?database licen[cs]e(?: v?1 0)? | odbl 1 0
odc-by-1.0 | open data commons attribution licen[cs]e(?: v?1 0)? | odc by 1 0
pddl-1.0 | public domain dedication and licen[cs]e(?: v?1 0)? | pddl 1 0
ogl-uk-3.0 | open government licen[cs]e(?: v3(?: 0)?)? | ogl uk 3 0
cc0-1.0 | (?:cc0|creative commons zero)(?: (?:v1|1)(?: 0)?)?(?: universal)? | cc0 1 0
cc-by-nc-nd | (?:cc|creative commons) (?:by nc nd|attribution noncommercial noderiv(?:ative)?s?)(?: [1-4] [05])? | cc by nc nd 4 0
cc-by-nc-sa | (?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike)(?: [1-4] [05])? | cc by nc sa 4 0
cc-by-nc | (?:cc|creative commons) (?:by nc|attribution noncommercial)(?: [1-4] [05])? | cc by nc 4 0
cc-by-nd | (?:cc|creative commons) (?:by nd|attribution noderiv(?:ative)?s?)(?: [1-4] [05])? | cc by nd 4 0
cc-by-sa | (?:cc|creative commons) (?:by sa|attribution sharealike)(?: [1-4] [05])? | cc by sa 4 0
cc-by | (?:cc|creative commons) (?:by|attribution)(?: [1-4] [05])? | cc by 4 0
"""

#: Sentences of the license texts themselves and other statements: label, pattern.
STATEMENTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "this software is provided as is without any express or implied warranty"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("boost-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "(?:is|are|released|dedicated|placed) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "all rights reserved"),
    ("copyleft", "copyleft all wrongs reserved"),
)

#: No signature matches more words than this.
LONGEST = 32

GRANT = "(?:licen[cs]ed|released|distributed|published|available|provided|covered)(?: to you)?(?: under| by)(?: the)?(?: terms of)?(?: the)?"
LATER = "(?: or(?: at your option)?(?: any)? later(?: version)?)?"


@dataclass(frozen=True)
class Signature:
    """``pattern`` is tried where ``keyword`` occurs.  Of overlapping matches, one that lies
    within another of a smaller ``priority`` is dropped."""

    priority: int
    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


def _keyword(pattern: str) -> str:
    """The longest piece of a word that every match of ``pattern`` contains; empty where all words have alternatives."""
    required = pattern
    while (inner := re.sub(r"\([^()]*\)\??", " ", required)) != required:
        required = inner
    return max(re.findall(r"[a-z0-9]+", re.sub(r"\[[^\]]*\]", " ", required)), key=len, default="")


def signatures() -> list[Signature]:
    """All signatures, the most telling first: identifiers, grants, license texts, mere names."""
    rows = [_fields(line) for line in LICENSES.strip().splitlines()]
    identifiers = [(label, f"spdx license identifier {spdx}(?: only| or later)?", 1.0) for label, _, spdx in rows if spdx]
    grants = [(label, f"{GRANT} {name}{LATER}", 0.95) for label, name, _ in rows]
    texts = [(label, pattern, 0.9) for label, pattern in STATEMENTS]
    names = [(label, f"{name}{LATER}", 0.6) for label, name, _ in rows]
    found = [Signature(0, label, phrase.split()[0], phrase, 0.5, True) for label, phrase in BASE_PHRASES]
    for i, (label, pattern, confidence) in enumerate(identifiers + grants + texts + names, 1):
        found.append(Signature(i, label, _keyword(pattern), pattern, confidence))
    return found


def _required(pattern: str) -> list[list[str]]:
    """Pieces of text that every match of ``pattern`` contains; if it consists of
    alternatives only, the pieces of each combination of these."""
    fixed = re.sub(r"\[[^\]]*\]|\w\?", "~", pattern)
    while (inner := re.sub(r"\((?:[^()]|\([^()]*\))*\)\?", "~", fixed)) != fixed:
        fixed = inner
    parts = re.split(r"\(\?:([^()]*)\)", fixed)
    pieces = lambda texts: [piece.strip() for text in texts for piece in text.split("~") if piece.strip()]
    return [outside] if (outside := pieces(parts[::2])) else [pieces(["".join(way)]) for way in product(*(p.split("|") for p in parts))]


def gate() -> list[str]:
    """Words, pieces of words and phrases of which every match of a signature contains one."""
    found: list[str] = []
    for pieces in sorted((way for s in signatures() for way in _required(s.pattern)), key=lambda way: len(max(way, key=len))):
        if not any(opening in piece for opening in found for piece in pieces):
            found.append(max(pieces, key=len))
    return found


def _fields(line: str) -> list[str]:
    """Label, name and identifier of a line whose name has alternatives."""
    label, _, rest = line.partition(" | ")
    name, _, spdx = rest.rpartition(" |")
    return [label.strip(), name.strip(), spdx.strip()]
