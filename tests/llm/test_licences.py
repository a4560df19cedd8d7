"""Tests for licence detection on synthetic documents containing standard notices and on the documents table."""

import textwrap

from earshot.llm.licences import scan_licences
from earshot.llm.queries import declared_licences
from earshot.sources.tables import read_table
from tests.llm.corpora import collect_by_id, documents, random_words

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice, this list of conditions."
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions."
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal
in it, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation; either version {} of the License, or (at your
option) any later version. See the GNU General Public License for more details."""


def format_as_comment(*sentences):
    return textwrap.indent(textwrap.fill(" ".join(sentences), 50), " * ")


CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive", False),
    (
        "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
        False,
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
        False,
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial", False),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
        False,
    ),
    (
        "This is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
        False,
    ),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
        False,
    ),
    (
        "Code released under GPLv2\nIcons released under CC0",
        ["CC0-1.0", "GPL-2.0-only"],
        "copyleft",
        False,
    ),
    (
        "This map is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
        False,
    ),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "proprietary", False),
    (
        format_as_comment(GNU.format("General", 2)),
        ["GPL-2.0-or-later"],
        "copyleft",
        False,
    ),
    (
        format_as_comment(GNU.format("Lesser General", 2.1)),
        ["LGPL-2.1-or-later"],
        "copyleft",
        False,
    ),
    (
        format_as_comment("Copyright (c) 2020 Example. All rights reserved.", MIT),
        ["MIT"],
        "permissive",
        False,
    ),
    (
        format_as_comment(
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            AS_IS,
        ),
        ["BSD-3-Clause"],
        "permissive",
        False,
    ),
    (
        format_as_comment(BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, AS_IS),
        ["BSD-2-Clause"],
        "permissive",
        False,
    ),
    (
        format_as_comment(BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, AS_IS),
        [],
        "none",
        True,
    ),
    (
        format_as_comment(
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            "3. Use it on Sundays only.",
            AS_IS,
        ),
        [],
        "none",
        True,
    ),
    ("This is not licensed under the MIT License.", [], "none", True),
    ("Licensed under the Example Community Licence.", [], "none", True),
    ("She studied human rights at MIT and rode an Apache 2 times.", [], "none", False),
]


def test_identifies_licences_and_respects_clause_order(spark):
    filler = " ".join(random_words(0, 30)) + "."
    docs = documents(
        spark,
        [
            (doc_id, f"{filler}\n{case[0]}\n{filler}")
            for doc_id, case in enumerate(CASES)
        ],
    )
    actual = collect_by_id(scan_licences(docs), "licences", "kind", "needs_review")
    assert actual == {doc_id: case[1:] for doc_id, case in enumerate(CASES)}


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    long_sentence = " ".join(random_words(1, 100_000))
    many_sentences = ". ".join(random_words(2, 50_000))
    rows = [(1, None), (2, ""), (None, notice), (3, f"{long_sentence} {notice}")]
    rows += [(4, f"{many_sentences}. {notice}")] * 2
    actual = sorted(
        (row.doc_id or 0, row.sentences)
        for row in scan_licences(documents(spark, rows)).collect()
    )
    assert actual == [
        (0, ["NOTICE:MIT"]),
        (1, []),
        (2, []),
        (3, ["NOTICE:MIT"]),
        *[(4, ["NOTICE:MIT"])] * 2,
    ]
    assert scan_licences(documents(spark, [])).collect() == []


def test_declared_licences_match_substring_search(spark, data_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0-only": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = collect_by_id(read_table(spark, data_dir, "documents"), "text")
    expected = {
        i: [name for name, notice in notices.items() if notice in (text or "")]
        for i, text in texts.items()
    }
    assert collect_by_id(declared_licences(spark, data_dir), "licences") == expected
    assert {name for names in expected.values() for name in names} == set(notices)
