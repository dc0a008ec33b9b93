"""Tests for secret detection. All credentials in this file are fake."""

import random
import re

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    with_clashing_columns,
)
from tripmill.llm.credentials import find_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "MadeUpForTheTest/0123456789+NotARealKey0"


def brute_force_standalone_secrets(text):
    """Find standalone secrets by brute force and return ``(kind, start, end)`` tuples sorted by start offset."""
    text = text or ""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_findings(spark, texts, **options):
    """Return a list of ``(kind, matched_text)`` findings for each input text."""
    findings = [[] for _ in texts]
    for row in (
        find_secrets(create_docs_from_texts(spark, texts), **options)
        .orderBy("start", "kind")
        .collect()
    ):
        findings[row.doc_id].append((row.kind, texts[row.doc_id][row.start : row.end]))
    return findings


def test_standalone_secrets_match_brute_force_with_code_point_offsets(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "abc",
        "12345678",
        "AKIA",
        "ABCDEF",
    ]
    fragments += [
        "0123456789abcdef",
        "😀",
        "é",
        " ",
        "\n",
        "\n\n",
        "secret=",
        "toKen=ab",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    texts += [
        f"{generate_text(1, 100_000)} {ACCESS_ID}",
        "f" * 200_000,
        "secret=12345678 " * 3000,
    ]
    rows = (
        find_secrets(with_clashing_columns(create_docs_from_texts(spark, texts)))
        .filter("NOT weak")
        .collect()
    )
    expected = [
        (doc_id, *finding)
        for doc_id, text in enumerate(texts)
        for finding in brute_force_standalone_secrets(text)
    ]
    assert {kind for _, kind, _, _ in expected} == {"assign", "access", "hex"}
    assert sorted((row.doc_id, row.kind, row.start, row.end) for row in rows) == sorted(
        expected
    )


def test_ignores_weak_matches_in_isolation_or_without_a_secret(spark):
    texts = [
        SECRET_KEY,
        "pwd=hunter2",
        "see https://example.com/a",
        "user=alice host=db.example.com",
        f"pwd=hunter2 {SECRET_KEY}",
    ]
    assert collect_findings(spark, texts) == [[]] * len(texts)


def test_reports_weak_matches_near_a_complementary_match(spark):
    texts = [
        f"{ACCESS_ID}\n{SECRET_KEY}",
        "host=db.example.com:5432 user=alice password=tiny!",
        "postgres://alice:hunter2@db.example.com/app",
        "token=0123456789 for endpoint=https://api.example.com",
    ]
    assert collect_findings(spark, texts) == [
        [("access", ACCESS_ID), ("key", SECRET_KEY)],
        [
            ("endpoint", "host=db.example.com:5432"),
            ("account", "user=alice"),
            ("passphrase", "password=tiny!"),
        ],
        [
            ("endpoint", "://alice:hunter2@db.example.com/app"),
            ("url_password", ":hunter2@"),
        ],
        [("assign", "token=0123456789"), ("endpoint", "://api.example.com")],
    ]


def test_links_matches_only_within_max_distance_and_same_scope(spark):
    gaps = [" " * 30, "\n", " " * 31, "\n\n", "\n[other]\n", "\n---\n"]
    texts = [
        f"{'.' * offset}user=alice{gap}pwd=hunter2"
        for offset in range(0, 70, 7)
        for gap in gaps
    ]
    assert (
        list(map(len, collect_findings(spark, texts, reach=30)))
        == [2, 2, 0, 0, 0, 0] * 10
    )


def test_duplicate_rows_are_scanned_once(spark):
    rows = [(1, ACCESS_ID), (1, ACCESS_ID), (1, None), (None, ACCESS_ID)]
    assert [
        (row.doc_id, row.start, row.end)
        for row in find_secrets(create_docs_from_rows(spark, rows)).collect()
    ] == [(1, 0, 20)]


def test_empty_input_returns_no_findings(spark):
    assert collect_findings(spark, []) == []
