"""License scanner configuration: spelling normalisations, sentence patterns and license matching rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

# License families in order of precedence, for texts that declare several licenses.
FAMILIES = (
    "restricted",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
    "unknown",
    "reserved",
)
# Placeholder ID for sentences that match no known pattern.
OTHER_SENTENCE = "_"


class Rule(NamedTuple):
    """A license, its family, and a regex that detects it in a space-separated sequence of sentence IDs."""

    license: str
    family: str
    sequence: str


class Rulebook(NamedTuple):
    """Scanner rules. ``sentences`` are regexes over lowercase, single-spaced words normalised with ``spellings``.

    A sentence is only matched if it contains one of the ``cues`` keywords before spelling normalisation.
    """

    cues: Sequence[str]
    spellings: Mapping[str, str]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "software",
    "domain",
    "warrant",
    "advertising",
    "under",
)

_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "(?:released|distributed|published|provided|offered|made available|available) under(?= )": "licensed under",
    "under the terms (?:and conditions )?of(?= )": "under",
    r"([al]?gpl)v?(?=\d)": "$1 ",
    r"(?:version |ver |v ?)(?=\d)": "",
    "(?:gnu )?affero (?:general public license|gpl)|gnu agpl": "agpl",
    "(?:gnu )?(?:lesser|library) (?:general public license|gpl)|gnu lgpl": "lgpl",
    "(?:gnu )?general public license|gnu gpl": "gpl",
    "creative commons attribution": "cc by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:ative works|atives|s)": "nd",
}

# Phrases that distinguish a license declaration from a mere mention of its name.
_GRANT = "(?:(?<!not )(?<!never )(?<!n t )(?:licensed|modify it) under|spdx license identifier|(?<=^ )license)"
_GRANT_PREFIX = f"{_GRANT} (?:the |an? )?"
_PUBLISHER = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"

_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("2.0", "2.1", "3.0"), "GPL": ("2.0", "3.0")}
_CC_TERM_FAMILIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _version_pattern(version: str) -> str:
    return version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")


def _gnu_license_patterns() -> dict[str, tuple[str, str]]:
    patterns = {}
    for license_name, versions in _GNU_VERSIONS.items():
        family = "weak-copyleft" if license_name == "LGPL" else "copyleft"
        for version in versions:
            pattern = f"{license_name.lower()}(?: license)?{_PUBLISHER} {_version_pattern(version)}"
            patterns[f"{license_name}-{version}-or-later"] = family, pattern + _OR_LATER
            patterns[f"{license_name}-{version}-only"] = (
                family,
                f"{pattern}(?!{_OR_LATER})",
            )
    return patterns


# Licenses that a single sentence can declare by name: SPDX ID -> (family, regex for the normalised name).
_NAMED_LICENSES = {
    **{
        f"CC-{terms}-{version}": (
            family,
            f"cc {terms.lower().replace('-', ' ')}(?: license)? {_version_pattern(version)}",
        )
        for terms, family in _CC_TERM_FAMILIES.items()
        for version in ("2.0", "3.0", "4.0")
    },
    **_gnu_license_patterns(),
    "MPL-2.0": (
        "weak-copyleft",
        f"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
    ),
    "EPL-2.0": (
        "weak-copyleft",
        f"(?:eclipse public license|epl) {_version_pattern('2.0')}",
    ),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)? {_version_pattern('2.0')}",
    ),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSL-1.0": (
        "permissive",
        f"(?:boost software license|bsl) {_version_pattern('1.0')}",
    ),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "CC0-1.0": ("public-domain", "(?:creative commons )?cc0|creative commons zero"),
    "Unlicense": ("public-domain", "unlicense"),
}

# Patterns for the opening words of sentences in standard license texts.
_SENTENCE_PATTERNS = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice (?:.{1,40} )?shall be included in all copies",
    "MitAsIs": "the software is provided as is without warranty of any kind",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "IscNotice": "provided that the above copyright notice and this permission notice appear in all copies",
    "IscAsIs": "the software is provided as is and the authors? disclaims? all warranties",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "MplNotice": r"this source code form is subject to the terms of the mozilla public license 2\.0",
    "ApacheNotice": r"licenses this file to you under the apache license 2\.0",
    "Unencumbered": "this is free and unencumbered software",
    "PublicDomain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "Reserved": "all rights reserved",
    # Match only the grant's trailing word "license", so this ID sorts after that of a named license.
    "SomeLicense": "(?<=(?<!not|never|n t) licensed under .{1,60})(?<! the )(?<! this )license",
}

_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising (?:_ ){0,2}BsdEndorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary (?:_ )?BsdEndorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    Rule("MIT", "permissive", "MitGrant MitNotice"),
    Rule("MIT-0", "permissive", "MitGrant MitAsIs"),
    Rule("ISC", "permissive", "IscGrant IscNotice"),
    Rule("0BSD", "permissive", "IscGrant IscAsIs"),
    Rule("Zlib", "permissive", "ZlibGrant ZlibOrigin"),
    Rule("MPL-2.0", "weak-copyleft", "MplNotice"),
    Rule("Apache-2.0", "permissive", "ApacheNotice"),
    Rule("Unlicense", "public-domain", "Unencumbered PublicDomain"),
    *(
        Rule(name, family, f"Named:{name}(?: SomeLicense)?")
        for name, (family, _) in _NAMED_LICENSES.items()
    ),
    Rule("LicenseRef-Public-Domain", "public-domain", "PublicDomain"),
    Rule(
        "LicenseRef-Unknown",
        "unknown",
        "SomeLicense|MitGrant|IscGrant|BsdGrant|ZlibGrant",
    ),
    Rule("LicenseRef-All-Rights-Reserved", "reserved", "Reserved"),
)

DEFAULT_RULEBOOK = Rulebook(
    _KEYWORDS,
    _SPELLINGS,
    {
        **{
            f"Named:{name}": f"{_GRANT_PREFIX}(?:{pattern})"
            for name, (_, pattern) in _NAMED_LICENSES.items()
        },
        **_SENTENCE_PATTERNS,
    },
    _RULES,
)
