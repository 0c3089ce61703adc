"""Licenses are detected by matching ordered sequences of sentences. Copyright holders here are fictional."""

import pytest

from scoreloom.llm.license_rules import LicenseCatalogue
from scoreloom.llm.licenses import scan_licenses
from scoreloom.llm.queries import document_licenses
from tests.llm.corpus import documents, generate_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

BSD_HEADER = """/*
 * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
NONSTANDARD_CLAUSE = " * 3. Redistribution on a Tuesday needs written permission.\n"
DISCLAIMER = ' *\n * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".\n */'

MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""

CASES = {
    "two clauses": (
        BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + DISCLAIMER,
        ["BSD-2-Clause"],
    ),
    "three clauses": (
        BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE + DISCLAIMER,
        ["BSD-3-Clause"],
    ),
    "clauses out of order": (
        BSD_HEADER + BINARY_CLAUSE + SOURCE_CLAUSE + DISCLAIMER,
        [ALL_RIGHTS_RESERVED],
    ),
    "an added clause": (
        BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + NONSTANDARD_CLAUSE + DISCLAIMER,
        [ALL_RIGHTS_RESERVED],
    ),
    "wrapped in comments": (MIT.replace("\n", "\r\n"), ["MIT"]),
    "a grant without its condition": (MIT.partition("#\n")[0], []),
    "or later": (GPL, ["GPL-3.0-or-later"]),
    "a minor version": (
        "Distributed under the GNU Lesser General Public Licence, version 2.1.",
        ["LGPL-2.1-only"],
    ),
    "an abbreviation": (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Enjoy.",
        ["MPL-2.0"],
    ),
    "a tag": ("// SPDX-License-Identifier: AGPL-3.0-or-later", ["AGPL-3.0-or-later"]),
    "spelled out": (
        "Available under a Creative Commons Attribution-ShareAlike 4.0 licence",
        ["CC-BY-SA-4.0"],
    ),
    "denied": ("This is not licensed under the MIT License.", []),
    "only mentioned": ("We compared the MIT License with a driving licence.", []),
    "two, one of them twice": (
        "Released under CC BY-NC 4.0\nLicensed under the Apache License, Version 2.0. Released under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "Apache-2.0"],
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(CASES.values())])
    ).collect()
    return dict(zip(CASES, sorted(rows), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_rules_match_sequences_of_sentences(scanned, case):
    assert scanned[case].licenses == CASES[case][1]


def test_reports_sentence_ids_and_primary_license(scanned):
    expected_ids = [
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "unknown",
        "no_warranty",
    ]
    assert scanned["an added clause"].sentence_ids == expected_ids
    assert scanned["two, one of them twice"].license == "Apache-2.0"


def test_earlier_catalogue_rule_takes_precedence(spark):
    sentences = {"read": "you may read", "copy": "you may copy"}
    catalogue = LicenseCatalogue(
        "may", sentences, [("Full", ["read", "copy"]), ("Reading", ["read"])]
    )
    docs_df = documents(
        spark,
        [
            (1, "You may read it. Have fun! YOU MAY COPY it."),
            (2, "You may copy. You may read."),
        ],
    )
    assert collect_by_key(scan_licenses(docs_df, catalogue), "doc_id", "licenses") == {
        1: ["Full"],
        2: ["Reading"],
    }


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (None, generate_text(0, 200_000) + "\n" * 50_000 + notice),
    ]
    expected = [
        (doc_id, "MIT", ["MIT"], ["MIT"]) if text else (doc_id, None, [], [])
        for doc_id, text in rows
    ]
    assert_same_rows(scan_licenses(documents(spark, rows)).collect(), expected)
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_query_detects_all_notices_without_shuffle(spark, sample_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    texts = collect_by_key(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    result_df = document_licenses(spark, sample_dir)
    expected = {
        doc_id: {name for notice, name in notices.items() if notice in text}
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: set(row.licenses) for row in result_df.collect()} == expected
    assert "Exchange" not in get_query_plan(result_df)
