"""Test that licence detection ignores formatting but requires matching wording."""

import textwrap

from matinee.llm.known_licences import RESERVED_ID, LICENCE_TEXTS
from matinee.llm.licences import identify_licences
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, create_df

CATALOGUE_SCHEMA = "licence string, category string, text string"


def test_identifies_known_licence_texts_and_notices(spark):
    mit_text = LICENCE_TEXTS["MIT"]
    filler_text = generate_text(50, 1)
    mit_variant = (
        mit_text.replace("license", "licence").replace(" and ", " & ").replace('"', "”")
    )
    apache_header = textwrap.indent(
        LICENCE_TEXTS["Apache-2.0"].replace("http", "https"), " * ", lambda _: True
    )
    # The copyright holders are fictitious.
    cases = [
        *((text, licence, "text") for licence, text in LICENCE_TEXTS.items()),
        (
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2020 Nobody\r\n{mit_text}",
            "MIT",
            "text",
        ),
        (textwrap.fill(mit_variant.upper(), 31), "MIT", "text"),
        (
            f"© Nobody. All rights reserved.\n{LICENCE_TEXTS['BSD-3-Clause']}",
            "BSD-3-Clause",
            "text",
        ),
        (
            LICENCE_TEXTS["BSD-2-Clause"].replace("1.", "*").replace("2.", "b)"),
            "BSD-2-Clause",
            "text",
        ),
        (
            f"/* Copyright Nobody Ltd.\n{apache_header} */\n{filler_text}",
            "Apache-2.0",
            "paragraph",
        ),
        (
            f"{generate_text(200_000, 2)}\nReleased under the MIT Licence!",
            "MIT",
            "line",
        ),
        (f"{filler_text}\nAll rights reserved.", RESERVED_ID, "line"),
        (
            f"All rights reserved.\n// SPDX-License-Identifier: ISC\n{filler_text}",
            "ISC",
            "line",
        ),
        (
            "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "line",
        ),
        (mit_text.replace("free of charge", "for a fee"), None, None),
        ("This work is not released under the MIT License.", None, None),
        *((text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result = identify_licences(
        documents(spark, [(doc_id, case[0]) for doc_id, case in indexed_cases])
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in indexed_cases]
    assert_same_rows(result.select("doc_id", "licence", "scope"), expected)


def test_custom_catalogue_with_tied_matches(spark):
    catalogue_rows = [
        ("B", "own", "Use freely."),
        ("A", "own", "use FREELY"),
        ("C", None, None),
    ]
    catalogue = create_df(spark, CATALOGUE_SCHEMA, catalogue_rows)
    result = identify_licences(
        documents(spark, [(1, "Use\nfreely"), (2, "")]), catalogue
    )
    assert_same_rows(
        result, [(1, "A", "own", "text", ["A", "B"]), (2, None, "unknown", None, [])]
    )
    assert identify_licences(documents(spark, []), catalogue).isEmpty()
