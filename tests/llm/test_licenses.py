"""Test that licenses are identified by sentence order, regardless of text formatting."""

from __future__ import annotations

import pytest

from emberline.llm.license_rules import Rule, Rulebook
from emberline.llm.licenses import document_licenses, scan_licenses
from tests.llm.support import (
    assert_extra_columns_preserved,
    column_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

# The notices below are synthetic test data based on the standard wording of public licenses.
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = "3. Neither the name of Example Inc. nor others may be used to endorse or promote products derived from\n"
ENDORSEMENT_CLAUSE += "   this software."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software:\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be\nincluded in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {}General Public License as published by the Free Software Foundation, either version {} of
the License, or (at your option) any later version."""

DECLARATIONS = [
    (BSD, ["BSD-2-Clause"]),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"]),
    (
        "\n".join(f" * {line}" for line in (BSD + ENDORSEMENT_CLAUSE).splitlines()),
        ["BSD-3-Clause"],
    ),
    (
        BSD.replace("2. ", "2. You must buy the author a cake.\n3. "),
        ["LicenseRef-Unknown"],
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"]),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"]),
    (MIT_NOTICE + MIT_GRANT, ["LicenseRef-Unknown"]),
    (GNU.format("", "3"), ["GPL-3.0-or-later"]),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
    ("Distributed under GPLv2.", ["GPL-2.0-only"]),
    ("// SPDX-License-Identifier: AGPL-3.0-or-later", ["AGPL-3.0-or-later"]),
    ("License: MIT", ["MIT"]),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"]),
    (
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        ["CC-BY-NC-SA-4.0"],
    ),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        ["MPL-2.0"],
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
    ),
    ("Licensed under the Imaginary Garden License.", ["LicenseRef-Unknown"]),
    ("This is not licensed under the MIT License.", []),
    ("They compared the MIT License with the Apache License, Version 2.0.", []),
    ("Filler words. " * 100_000 + "Released under the MIT License.", ["MIT"]),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(DECLARATIONS)]
    )
    return dict(scan_licenses(docs_df).select("doc_id", "licenses").collect())


@pytest.mark.parametrize("number", range(len(DECLARATIONS)))
def test_detects_declared_licenses(scanned, number):
    assert scanned[number] == DECLARATIONS[number][1]


def test_selects_most_restrictive_grant_and_preserves_edge_case_rows(spark):
    reserved_and_mit = (
        "Copyright Example\nAll rights reserved\nReleased under the MIT License"
    )
    rows = [
        (1, reserved_and_mit),
        (1, reserved_and_mit),
        (2, f"{reserved_and_mit}. Pictures licensed under CC BY-NC 4.0."),
        (None, None),
    ]
    result = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "License", "rules", "sequence", "lowered"
        )
    ).toArrow()
    assert_extra_columns_preserved(result)
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [(1, "MIT", "permissive", [all_rights_reserved, "MIT"])] * 2 + [
        (None, None, "none", [])
    ]
    expected.append(
        (2, "CC-BY-NC-4.0", "restricted", [all_rights_reserved, "MIT", "CC-BY-NC-4.0"])
    )
    assert_same_rows(
        result.select(["doc_id", "license", "family", "licenses"]), expected
    )


def test_supports_custom_rulebook(spark):
    sentences = {"Share": "you may share this", "Credit": "you must credit us"}
    rulebook = Rulebook(
        ["you"],
        {"can(?= )": "may"},
        sentences,
        [Rule("House", "permissive", "Share Credit")],
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, "You can share this. You must credit us."),
            (2, "You must credit us. You may share this."),
        ],
    )
    assert_same_rows(
        scan_licenses(docs_df, rulebook).select("doc_id", "license"),
        [(1, "House"), (2, None)],
    )


def test_scans_sample_corpus_without_shuffle_or_python_udf(spark, tables):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    text_by_id = column_by_id(tables, "documents", "text")
    result_df = document_licenses(spark, tables)
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
    expected = [
        (
            doc_id,
            [
                license_by_notice[notice]
                for notice in license_by_notice
                if notice in text
            ],
        )
        for doc_id, text in text_by_id.items()
    ]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).toArrow().num_rows == 0
