"""Test secret detection against reference regexes, and linking of credential parts. All credentials are synthetic."""

import random
import re

from clickloom.llm.credentials import BASE_KINDS, find_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    with_clashing_columns,
)

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "MadeUp0Zz/" * 4
TEXT_FRAGMENTS = [
    *"\"' :=\n😀x.",
    "\n\n",
    "[s]\n",
    "Password",
    "TOKEN",
    "api_key",
    "apikey",
    "=abcde",
]
TEXT_FRAGMENTS += ["AKIA", "B7" * 4, "c0" * 6]
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(2_000)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"é {ACCESS} {'ab' * 15} " * 5_000,
        "f" * 300_000,
        "\n\n" * 20_000 + ACCESS,
    ]
    rows = [
        *assign_doc_ids(texts),
        (0, ACCESS),
        (0, ACCESS),
        (None, ACCESS),
        (None, f" {ACCESS}"),
    ]
    results = find_secrets(
        with_clashing_columns(make_docs_df(spark, rows), "secrets", "scope")
    ).collect()
    assert_rows_preserved(results, rows)
    for row in results:
        matches = [
            (kind, m)
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for m in re.finditer(pattern, row.text or "")
            if len(m[group]) >= min_length
        ]
        expected = sorted(
            ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
        )
        assert [span[:3] for span in row.secrets if span.kind in BASE_KINDS] == expected
        assert row.secrets or row.redacted_text == row.text


def test_weak_matches_require_complementary_match_in_scope(spark):
    expected_spans = {
        OPAQUE: [],
        "user=alice host=db.example": [],
        f"{ACCESS}\n{OPAQUE}": [("access", True), ("opaque", True)],
        f"{ACCESS}\n\n{OPAQUE}": [("access", False)],
        f"{ACCESS}\n[other]\n{OPAQUE}": [("access", False)],
        f"{ACCESS}{' ' * 256}{OPAQUE}": [("access", True), ("opaque", True)],
        f"{ACCESS}{' ' * 257}{OPAQUE}": [("access", False)],
        "login: bob\npwd: x!9\nmysql://db.example/shop": [
            ("login", True),
            ("passphrase", True),
            ("endpoint", True),
        ],
        "user=bob password=madeup99": [("login", True), ("assign", True)],
        f"url=https://files.example/{OPAQUE}": [],
    }
    results = find_secrets(
        make_docs_df(spark, [(1, text) for text in expected_spans])
    ).collect()
    assert {
        row.text: [(span.kind, span.linked) for span in row.secrets] for row in results
    } == expected_spans


def test_redacts_connection_strings_and_known_secret_formats(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    expected_redactions = {
        "postgres://bob:made-up!@db.example:5432/shop": "postgres://[URL_LOGIN]:[URL_PASSWORD]@[URL_HOST]/shop",
        "é redis://:made:up@cache.example": "é redis://:[URL_PASSWORD]@[URL_HOST]",
        "Authorization: Bearer made.up.99 https://api.example": "[AUTHORIZATION] [ENDPOINT]",
        f"use {private_key} here": "use [PRIVATE_KEY] here",
        repr(private_key): "'[PRIVATE_KEY]'",
        "see ghp_" + "MadeUp00" * 3: "see [ISSUED_TOKEN]",
        "eyJMadeUp00.eyJMadeUp00." + "MadeUp_0" * 2: "[WEB_TOKEN]",
    }
    negative_texts = [
        "postgres://bob:${PASSWORD}@db.example mysql://bob:<password>@db.example ftp://bob:****@db.example",
        "ssh://git@code.example:22/repo https://maps.example:8080/@1,2 http://shop.example:80?to=a@b.example",
        "Authorization: Bearer made.up.99",
        "-----BEGIN PRIVATE KEY----- opens a key, and ghp_is_the_start_of_a_token_too",
        "://:" * 20_000 + "@" * 20_000 + ".eyJ" * 20_000 + "://" + ":" * 20_000,
    ]
    results = find_secrets(
        make_docs_df(spark, assign_doc_ids([*expected_redactions, *negative_texts]))
    ).collect()
    assert {
        row.text: row.redacted_text for row in results if row.secrets
    } == expected_redactions


def test_redacts_overlapping_spans_once(spark):
    (row,) = find_secrets(
        make_docs_df(
            spark, [(1, f'\ufeff😀 token = "{"ab" * 20}" and {ACCESS}\ufeff.')]
        )
    ).collect()
    assert row.redacted_text == '\ufeff😀 [ASSIGN]" and [ACCESS]\ufeff.'


def test_empty_input(spark):
    assert find_secrets(make_docs_df(spark, [])).collect() == []
