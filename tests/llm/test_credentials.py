"""Test secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.llm.credentials import find_secrets, redact_secrets
from matinee.llm.queries import document_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_table
from tests.support import assert_same_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123abcd" * 4
OPAQUE = "MadeUp0/" * 5
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def strong_findings(text):
    findings = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in findings]


def test_strong_findings_match_reference_regex_search(
    spark, medium_data, tmp_path, no_python
):
    fragments = [
        ACCESS,
        HEX,
        "AKIA",
        "Token",
        "api_KEY",
        "secret",
        "abc",
        *"==: \"'\n😀é",
        "\n\n",
    ]
    rng = random.Random(0)
    texts = [
        *read_sample_table(medium_data, "documents")["text"].to_pylist(),
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
        *[
            *EDGE_CASE_TEXTS,
            "token=secret = abcdefghij",
            f"é {HEX} {ACCESS} " * 5000,
            "a" * 500_000,
        ],
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    result = document_secrets(spark, tmp_path).orderBy("doc_id").collect()
    for row, expected in zip(result, map(strong_findings, texts), strict=True):
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in RULES
        ] == expected
        for kind in RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    table = pa.table({"doc_id": [1], "text": [f'😀 Token = "{HEX}"']})
    pq.write_table(table, tmp_path / "documents.parquet")
    row = document_secrets(spark, tmp_path).first()
    assert row.spans == "assign:2:43,hex:11:43"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_weak_candidates_require_complementary_match_in_scope(spark):
    cases = {
        OPAQUE: [],
        f"{ACCESS} and {OPAQUE}": [("access", ACCESS, True), ("opaque", OPAQUE, True)],
        f"{ACCESS}{' ' * 300}{OPAQUE}": [
            ("access", ACCESS, True),
            ("opaque", OPAQUE, True),
        ],
        f"{ACCESS}{' ' * 301}{OPAQUE}": [("access", ACCESS, False)],
        f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS, False)],
        f"{HEX} {OPAQUE}": [("hex", HEX, False)],
        "user: robin at https://example.org": [],
        "password: abcd": [],
        "user: robin\npassword: abcd": [
            ("user", "robin", True),
            ("short", "abcd", True),
        ],
        "😀 db://robin:pw!@db.example.org:5432/x": [
            ("userinfo", "pw!", True),
            ("endpoint", "db.example.org:5432", True),
        ],
    }
    result = (
        find_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    for row, (text, expected) in zip(result, cases.items(), strict=True):
        assert [
            (s.kind, text[s.start : s.end], s.linked) for s in row.spans
        ] == expected


def test_redaction_changes_only_secret_spans(spark):
    cases = [
        *((i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(10, f'﻿😀 token = "{HEX}" {ACCESS}﻿é', '﻿😀 token = "#" #﻿é')] * 2,
        (10, f"same id {HEX}", "same id #"),
        (None, f"{ACCESS}{HEX}", "#"),
        (11, f"token=x{HEX}x{HEX}x!", "token=#!"),
        (12, f"é {HEX}" * 20_000, "é #" * 20_000),
    ]
    docs = documents(
        spark, [(doc_id, text, -1) for doc_id, text, _ in cases], ", n_chars bigint"
    )
    result = redact_secrets(docs, placeholder="#")
    assert result.dtypes == docs.dtypes
    expected = [
        (doc_id, redacted, -1 if redacted == original else len(redacted))
        for doc_id, original, redacted in cases
    ]
    assert_same_rows(result.select("doc_id", "text", "n_chars"), expected)
