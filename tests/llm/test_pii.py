"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest

from clickloom.llm.pii import BASE_KINDS, find_pii
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    assign_doc_ids,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"a@._%+-() 09😀\n",
    "b.c",
    "@d.e",
    "1.2.",
    "255",
    "256",
    "007.",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "00",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda s: max(map(int, s.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda s: 12 <= len(extract_digits(s)) <= 19 and passes_luhn(extract_digits(s)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda s: 9 <= len(extract_digits(s)) <= 15,
    ),
}


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(2_000)
    ] + ["a@b.c_d@e.f", *EDGE_CASE_TEXTS]
    rows = [*assign_doc_ids(texts), (0, texts[0]), (None, "x@y.z")]
    results = find_pii(
        with_clashing_columns(make_docs_df(spark, rows), "pii", "redacted_text")
    ).collect()
    assert_rows_preserved(results, rows)
    for row in results:
        matches = [
            (kind, m)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for m in re.finditer(pattern, row.text or "")
            if is_valid(m[0])
        ]
        expected = sorted(
            ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
        )
        assert [span[:3] for span in row.pii if span.kind in BASE_KINDS] == expected
        assert row.pii or row.redacted_text == row.text
    assert {span.kind for row in results for span in row.pii} >= set(BASE_KINDS)


def test_additional_pii_kinds_are_validated_by_checksum_and_context(spark):
    expected_redactions = {
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay [IBAN] now",
        "Pay GB83 WEST 1234 5698 7654 32 now": None,
        "😀 SSN: 219-09-9999.": "😀 SSN: [SSN].",
        "Part 219-09-9999.": None,
        "SSN 666-09-9999": None,
        "routing 123456780": "routing [ROUTING]",
        "routing 123456781": None,
        "Call (555) 010-9999": "Call [LOCAL_PHONE]",
        "Call about order 555-010-9999": None,
        "Call +1 (555) 010-9999 or x@10.0.0.1.example!": "Call [PHONE] or [EMAIL]!",
    }
    results = find_pii(
        make_docs_df(spark, assign_doc_ids(expected_redactions))
    ).collect()
    assert {
        row.text: row.redacted_text if row.pii else None for row in results
    } == expected_redactions


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    results = find_pii(
        make_docs_df(
            spark,
            assign_doc_ids(["server 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]),
        )
    ).collect()
    assert [span.score for row in sorted(results) for span in row.pii] == pytest.approx(
        [0.95, 0.6, 0.3]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "x@y" + ".z" * 200_000,
        "é x@y.z " * 20_000,
    ]
    results = sorted(find_pii(make_docs_df(spark, assign_doc_ids(texts))).collect())
    assert [len(row.pii) for row in results] == [0, 0, 0, 1, 20_000]
    assert results[-1].redacted_text == "é [EMAIL] " * 20_000


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert find_pii(make_docs_df(spark, [])).collect() == []
    find_pii(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")).explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
