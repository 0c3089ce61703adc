"""Sentence patterns for common licences and their notices, and the rules that identify a licence from them.

Patterns are matched against normalised sentences: lowercased, with "licence" spelled "license", and with single spaces
replacing all punctuation except plus signs and dots in version numbers. Licences are named by SPDX identifier.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class LicenseCatalogue(NamedTuple):
    """Patterns and rules used for licence detection.

    Only sentences matching the `cues` regex (case-insensitive) are treated as legal text. `sentences` maps identifiers
    to patterns, and the first match wins. `rules` pairs each licence with a sequence of identifiers that must appear
    consecutively, where a trailing "?" marks one as optional. Earlier rules consume their sentences first.
    """

    cues: str
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, Sequence[str]]]


_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|modify it)"
)
_NOTICE_PREFIX_PATTERN = (
    f"(?:(?<!not |not be |n t |never |no longer )\\b{_GRANT_VERB_PATTERN} under (?:the terms of )?(?:the |an? )?"
    "|spdx license identifier |^license )"
)
_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"

_GNU_NAMES = {
    "AGPL": "affero general public license|agpl",
    "LGPL": "(?:lesser|library) general public license|lgpl",
    "GPL": "general public license|gpl",
}
_GNU_VERSIONS = {"AGPL": ["3.0"], "LGPL": ["2.0", "2.1", "3.0"], "GPL": ["2.0", "3.0"]}

_CC_TERMS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.{minor}){'?' if minor == '0' else ''}(?![\d.])"


def _build_gnu_patterns() -> dict[str, str]:
    notices = {}
    for family, names in _GNU_NAMES.items():
        for version in _GNU_VERSIONS[family]:
            notice = rf"{_NOTICE_PREFIX_PATTERN}(?:gnu )?(?:{names})(?: ?v?| \D{{0,80}}version ){_build_version_pattern(version)}"
            notices[f"{family}-{version}-or-later"] = (
                rf"{notice}(?:\+|.{{0,20}} or .{{0,25}}later)"
            )
            notices[f"{family}-{version}-only"] = notice
    return notices


def _build_cc_patterns() -> dict[str, str]:
    def build_terms_pattern(variant: str) -> str:
        return " ".join(
            f"(?:{term.lower()}|{_CC_TERMS[term]})" for term in variant.split("-")
        )

    return {
        f"CC-{variant}-{version}": f"{_NOTICE_PREFIX_PATTERN}(?:cc|creative commons) {build_terms_pattern(variant)} (?:license )?{_build_version_pattern(version)}"
        for variant in _CC_VARIANTS
        for version in _CC_VERSIONS
    }


# Sentences that identify a licence on their own, keyed by SPDX identifier.
_NOTICE_PATTERNS = {
    "Apache-2.0": f"{_NOTICE_PREFIX_PATTERN}apache (?:software )?(?:license )?{_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
    "MIT": rf"{_NOTICE_PREFIX_PATTERN}mit\b(?! 0)",
    "ISC": rf"{_NOTICE_PREFIX_PATTERN}isc\b",
    "BSD-3-Clause": f"{_NOTICE_PREFIX_PATTERN}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD-2-Clause": f"{_NOTICE_PREFIX_PATTERN}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "MPL-2.0": f"(?:{_NOTICE_PREFIX_PATTERN}|subject to the terms of the )(?:mozilla public license|mpl) {_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
    "CC0-1.0": f"{_NOTICE_PREFIX_PATTERN}(?:cc0|creative commons (?:cc0|zero))",
    "Unlicense": f"{_NOTICE_PREFIX_PATTERN}unlicense|free and unencumbered software released into the public domain",
    **_build_gnu_patterns(),
    **_build_cc_patterns(),
}

# Clauses from the full licence texts, plus boilerplate that only accompanies a licence.
_CLAUSE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without"
    " fee is hereby granted provided that",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "no_warranty": "is provided .{0,60}as is|on an as is basis|without any warranty",
    "no_liability": "in no event shall .{0,80}be liable",
    "license_terms": "except in compliance with the license|license for (?:the specific language|more details)",
    "license_copy": "(?:may obtain|should have received) a copy of the .{0,40}license",
    "rights_reserved": "all rights reserved",
    "copyright": r"^(?:copyright|©) (?:c |© )?\d{4}",
}

_BSD_CLAUSES = ["bsd_grant", "bsd_source", "bsd_binary"]
_FULL_TEXT_RULES = [
    (
        "BSD-4-Clause",
        [*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement", "no_warranty"],
    ),
    ("BSD-3-Clause", [*_BSD_CLAUSES, "bsd_endorsement", "no_warranty"]),
    ("BSD-2-Clause", [*_BSD_CLAUSES, "no_warranty"]),
    ("MIT", ["mit_grant", "mit_condition", "no_warranty?"]),
    ("ISC", ["isc_grant", "no_warranty?"]),
]

# "All rights reserved" immediately before a licence is part of its header, not a separate licence.
_HEADER_CLAUSES = ["rights_reserved?", "copyright?"]

COMMON_LICENSES = LicenseCatalogue(
    cues=rf"licen[cs]|copyright|©|rights\s+reserved|permission|redistribut|warrant|liable|endorse|acknowledg"
    rf"|public\s+domain|{_GRANT_VERB_PATTERN}\s+under",
    sentences=_NOTICE_PATTERNS | _CLAUSE_PATTERNS,
    rules=[
        *((name, [*_HEADER_CLAUSES, *clauses]) for name, clauses in _FULL_TEXT_RULES),
        *((name, [*_HEADER_CLAUSES, name]) for name in _NOTICE_PATTERNS),
        ("LicenseRef-All-Rights-Reserved", ["rights_reserved"]),
    ],
)
