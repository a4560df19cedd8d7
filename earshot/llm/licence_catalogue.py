"""Sentence patterns for common licences and notices, and rules that map sentence sequences to licences."""

from itertools import product

# Prefilter: a sentence is matched only if its lower-case text contains one of these keywords.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "redistribut",
    "warrant",
    "acknowledg",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_LICENSED_UNDER_PATTERN = r"(?:licensed|released|distributed|published|available|provided|it) under (?:the terms of )?(?:the |an? )?"
_FSF_CLAUSE_PATTERN = "(?:as published by the free software foundation )?(?:either )?"

# (pattern, replacement) pairs that normalise spelling variants before sentence matching.
SPELLING_REPLACEMENTS = (
    ("licenc", "licens"),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"gplv?(?=\d)", "gpl "),
    (r"(\d)\.0\b", "$1"),
    ("(?:gnu )?affero general public license(?: agpl)?|gnu agpl", "agpl"),
    ("(?:gnu )?(?:lesser|library) general public license(?: lgpl)?|gnu lgpl", "lgpl"),
    ("(?:gnu )?general public license(?: gpl)?|gnu gpl", "gpl"),
    ("creative commons (?:attribution|cc by|by)", "cc by"),
    ("creative commons (?:zero|cc0)", "cc0"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative works|atives|s)", "nd"),
)

_VERSION_PATTERNS = {"$1": r"(\d\.\d)\b", "$1.0": r"(\d)\b"}
_SCOPE_PATTERNS = {"or-later": r" [a-z ]{0,50}later\b", "only": ""}
_GNU_LICENCES = ("AGPL", "LGPL", "GPL")
_CC_LICENCES = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
_LICENCE_NAME_PATTERNS = {
    "MIT": "mit",
    "ISC": "isc",
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "MPL-2.0": "(?:mozilla public license|mpl) 2",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSL-1.0": "(?:boost software license|bsl 1)",
    "CC0-1.0": "cc0",
    "Unlicense": "unlicense",
}
_NOTICE_PATTERN = rf"\b(?:{_LICENSED_UNDER_PATTERN}|subject to the terms of the |spdx license identifier |^license )"

# Known sentences as (identifier, pattern on the normalised sentence); earlier ones take precedence.
SENTENCE_PATTERNS = (
    ("DENIAL", rf"\b(?:not|never|no longer) (?:be |been )?{_LICENSED_UNDER_PATTERN}.*"),
    *(
        (
            f"NOTICE:{name}-{version}-{scope}",
            f"{_NOTICE_PATTERN}{name.lower()} {_FSF_CLAUSE_PATTERN}{version_pattern}{scope_pattern}",
        )
        for name, (version, version_pattern), (scope, scope_pattern) in product(
            _GNU_LICENCES, _VERSION_PATTERNS.items(), _SCOPE_PATTERNS.items()
        )
    ),
    *(
        (
            f"NOTICE:CC-{terms}-{version}",
            f"{_NOTICE_PATTERN}cc {terms.lower().replace('-', ' ')} {version_pattern}",
        )
        for terms, (version, version_pattern) in product(
            _CC_LICENCES, _VERSION_PATTERNS.items()
        )
    ),
    *(
        (f"NOTICE:{name}", rf"{_NOTICE_PATTERN}{pattern}\b")
        for name, pattern in _LICENCE_NAME_PATTERNS.items()
    ),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_KEEP_NOTICE",
        "copyright notice and this permission notice (?:[a-z ]{0,40})shall be included in all copies",
    ),
    (
        "ISC_GRANT",
        "to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    ),
    (
        "ISC_KEEP_NOTICE",
        "copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD_GRANT",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_NO_ENDORSEMENT",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "UNLICENSE_GRANT",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "DEDICATION",
        r"\b(?:is|are|hereby) (?:released into|dedicated to|placed in|in) the public domain",
    ),
    (
        "AS_IS",
        r"software is provided [a-z0-9 ]{0,80}\bas is\b|distributed on an as is basis",
    ),
    (
        "NO_WARRANTY",
        "distributed in the hope that it will be useful but without any warranty",
    ),
    ("NO_LIABILITY", r"in no event shall [a-z0-9 ]{0,80}be liable"),
    ("COMPLIANCE", "you may not use this file except in compliance with the license"),
    (
        "SEE_LICENCE",
        r"(?:obtain|received) a copy of the (?:license|[al]?gpl)|see the (?:license|[al]?gpl) for",
    ),
    ("RESERVED", "all rights reserved"),
    ("COPYRIGHT", r"\bcopyright (?:c |\d{4})"),
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licences as (SPDX name, pattern on the sequence of identifiers). A rule consumes the sentences it
# matches, so more specific rules come first.
RULES = (
    (
        "BSD-4-Clause",
        "<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_ADVERTISING>(?:<TEXT>)?<BSD_NO_ENDORSEMENT>",
    ),
    ("BSD-3-Clause", "<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_NO_ENDORSEMENT>"),
    ("BSD-2-Clause", "<BSD_GRANT><BSD_SOURCE><BSD_BINARY><AS_IS>"),
    ("MIT", "<MIT_GRANT><MIT_KEEP_NOTICE><AS_IS>"),
    ("MIT-0", "<MIT_GRANT><AS_IS>"),
    ("ISC", "<ISC_GRANT><ISC_KEEP_NOTICE><AS_IS>"),
    ("0BSD", "<ISC_GRANT><AS_IS>"),
    ("Unlicense", "<UNLICENSE_GRANT>"),
    ("$1", "<NOTICE:([^>]+)>"),
    ("LicenseRef-Public-Domain", "<DEDICATION>"),
    (ALL_RIGHTS_RESERVED, "<RESERVED>"),
)

# Identifiers that flag a document for review if no rule consumes them.
UNMATCHED_PATTERN = "<(?:UNKNOWN|DENIAL|MIT_|ISC_|BSD_)"

# Licence categories as (kind, pattern on the licence name), from most to least restrictive.
KINDS = (
    ("proprietary", ALL_RIGHTS_RESERVED),
    ("non_commercial", "-NC"),
    ("no_derivatives", "-ND"),
    ("copyleft", "GPL|MPL|-SA"),
    ("permissive", "MIT|ISC|BSD|BSL|Apache|CC-BY"),
    ("public_domain", "CC0|Unlicense|Public-Domain"),
)
