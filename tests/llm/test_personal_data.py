"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import random

from docforge.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm import plain
from tests.llm.corpora import LONG_TEXT, corpus
from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    "😀é write to a.b+c@mail.example.com. or x@y.z_w@v.u or no@dot",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 9.9.9 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 1, 4111  1111 1111 1111",
    "+1 (202) 555-0100. +12 34, +4111111111111111 +1.202.55.50.100 ++49 30 5550100-",
    None,
    "",
]


def collect_spans(spark, docs, config: BootstrapConfig = BootstrapConfig()) -> list:
    return find_personal_data(corpus(spark, docs), config).collect()


def get_bootstrapped_spans(rows) -> set[tuple]:
    return {
        (row.text[s.start : s.end], s.kind, s.iteration)
        for row in rows
        for s in row.spans
        if s.iteration
    }


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"0114@@..-- +(a_é😀", "25", "1.2.", "4111111111111111", "a.b", "555 "]
    docs = list(
        enumerate(
            EDGE_CASE_TEXTS
            + ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
        )
    )
    docs += [docs[0], (0, EDGE_CASE_TEXTS[1])]
    rows = collect_spans(spark, docs)
    assert len(rows) == len(docs)
    for row in rows:
        rule_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if not span.iteration
        ]
        assert sorted(rule_spans) == sorted(plain.find_pii_spans(row.text))
        bootstrapped_spans = [span for span in row.spans if span.iteration]
        assert all(
            span.end <= start or end <= span.start
            for span in bootstrapped_spans
            for _, start, end in rule_spans
        )
    assert {span.kind for row in rows for span in row.spans} >= set(plain.PII_PATTERNS)


def test_detects_pii_at_end_of_very_long_texts(spark):
    prefixes = ["7" * 500_000, "a" * 500_000, "1 " * 200_000, "a-" * 200_000, LONG_TEXT]
    for row in collect_spans(
        spark,
        [
            (doc_id, f"{prefix} me@example.com")
            for doc_id, prefix in enumerate(prefixes)
        ],
    ):
        assert [row.text[span.start : span.end] for span in row.spans] == [
            "me@example.com"
        ]


def test_bootstrapped_patterns_find_unseen_identifiers_iteratively(spark):
    local_numbers = [f"555/01{number:02}" for number in range(40)]
    texts = [
        *(f"please ring +1 202 555 01{number:02}" for number in range(40)),
        *(f"please ring +1 303 555 01{number:02} soon" for number in range(100)),
        *(f"please ring +1 404 555 01{number:02} today" for number in range(100)),
        *(f"please ring {number}." for number in local_numbers),
        *(f"my extension: {number}" for number in local_numbers),
        "my extension: x-77120",
        "x-77120",
        *(f"order {number:06} has shipped" for number in range(30)),
        "order +1 202 555 0100 has shipped",
        "please ring covid-19",
        *(["about covid-19"] * 9),
    ]
    first_iteration_spans = {(number, "phone_like", 1) for number in local_numbers}
    rows = collect_spans(spark, enumerate(texts), BootstrapConfig(min_confidence=0.7))
    assert get_bootstrapped_spans(rows) == first_iteration_spans | {
        ("x-77120", "phone_like", 2)
    }
    assert all(row.spans for row in rows if "x-77120" in row.text)
    assert (
        get_bootstrapped_spans(
            collect_spans(spark, enumerate(texts), BootstrapConfig(iterations=1))
        )
        == first_iteration_spans
    )


def test_bootstrap_uses_cues_for_kinds_without_rules_and_ignores_duplicates(spark):
    texts = [
        'API_KEY = "made-up-0001"',
        "the token is free",
        *(["see 10.0.0.1"] * 50),
        "see figure-12",
    ]
    assert get_bootstrapped_spans(collect_spans(spark, enumerate(texts))) == {
        ("made-up-0001", "secret", 1)
    }


def test_redact_replaces_all_spans_and_preserves_other_text(spark):
    expected = {
        "😀é me@example.com, then 10.0.0.1": "😀é [EMAIL], then [IP]",
        "+1 202 555 0100 has the token made-up-0001.": "[PHONE] has the token [SECRET].",
        "inside me@10.0.0.1 and across +1 202 555 0100a@b.c!": "inside [EMAIL] and across [PHONE]!",
        f"{LONG_TEXT} me@example.com": f"{LONG_TEXT} [EMAIL]",
        "100% clean": "100% clean",
        "": "",
        None: "",
    }
    docs = [*enumerate(expected), *enumerate(expected)]
    assert to_multiset(redact(find_personal_data(corpus(spark, docs)))) == to_multiset(
        [(n, expected[text]) for n, text in docs]
    )


def test_empty_input_has_no_spans(spark):
    result_df = find_personal_data(corpus(spark, []))
    assert result_df.collect() == redact(result_df).collect() == []
