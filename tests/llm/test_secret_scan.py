"""Tests for secret scanning. All credentials are synthetic test data generated from seeded random numbers."""

import math
import random
import re
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, random_sentence
from ticketloom.llm.secret_features import (
    DICTIONARY,
    character_features,
    keyword_proximity,
)
from ticketloom.llm.secret_scan import SecretModel, fit_secret_model, scan_secrets

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def finding(seed):
    """Generate a synthetic finding. Each kind of false positive differs from a secret in one feature group."""
    rng = random.Random(seed)
    value = (
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 40))
        )
        + "7"
    )
    prefix = 'token = "'
    path = "app/settings.py"
    kind = seed % 8
    if kind == 0:
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=400))
    elif kind == 1:
        value = "".join(sorted(value))
    elif kind == 2:
        value = "".join(word.title() for word in rng.sample(DICTIONARY, 5))
    elif kind == 3:
        prefix = 'checksum = "'
    elif kind == 4:
        path = "tests/fixtures/login.py"
    return (
        value,
        f"{random_sentence(seed, 9)} {prefix}",
        f'" {random_sentence(-seed, 9)}',
        path,
        kind > 4,
    )


@pytest.fixture
def candidates(spark):
    def scan(text):
        findings = scan_secrets(
            documents(spark, [(1, text)]).coalesce(1), SecretModel(None, DICTIONARY)
        ).collect()
        assert all(text[row.start : row.end] == row.value for row in findings)
        return [row.value for row in findings]

    return scan


def reference_candidate_spans(text):
    """Match each candidate pattern separately and yield spans, resolving overlaps by earliest start, then longest match."""
    tokens = [
        match
        for match in re.finditer(r"([\w+/-]{16,}={0,2})", text, re.A)
        if re.search(r"\d|[a-z][A-Z]", match[1])
    ]
    assignments = re.finditer(
        r"""(?i)(?:key|password|secret|token)s?["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{6,})""",
        text,
        re.A,
    )
    spans = [
        match.span(1)
        for match in [
            *tokens,
            *assignments,
            *re.finditer(r"://[^\s:/@]*:([^\s/@]{3,})@", text, re.A),
        ]
    ]
    prev_end = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= prev_end:
            yield start, end
            prev_end = end


def test_candidates_and_context_match_reference(spark, sample_rows):
    texts = [
        " é😀 ".join(f"{row[1][-9 * gap :]}{row[0]}" for row in map(finding, range(24)))
        for gap in (1, 3, 9)
    ]
    rows = [*sample_rows, *enumerate(texts, -3), *make_edge_case_rows()]
    expected = [
        (
            doc_id,
            start,
            end,
            text[start:end],
            text[max(start - 48, 0) : start],
            text[end : end + 48],
        )
        for doc_id, text in rows
        for start, end in reference_candidate_spans(text or "")
    ]
    result = scan_secrets(documents(spark, rows), SecretModel(None, ()))
    assert len(expected) >= 72
    assert_rows_equal(
        result.select("doc_id", "start", "end", "value", "before", "after"), expected
    )


@settings(deadline=None)
@given(st.lists(st.text("abcfgAZ019 _é", max_size=12), min_size=1))
def test_character_features_match_reference(values):
    for value, actual in zip(
        values, np.transpose(character_features(pa.array(values))), strict=True
    ):
        value_bytes = [bytes([byte]) for byte in value.encode()]
        char_classes = [
            0 if byte.islower() else 1 if byte.isupper() else 2 if byte.isdigit() else 3
            for byte in value_bytes
        ]
        n_bytes, n_pairs = max(len(value_bytes), 1), max(len(value_bytes) - 1, 1)
        expected = [
            -sum(
                count / n_bytes * math.log2(count / n_bytes)
                for count in Counter(value_bytes).values()
            ),
            sum(byte in b"abcfA019" for byte in value_bytes) / n_bytes,
            *(char_classes.count(char_class) / n_bytes for char_class in range(4)),
            *(
                sum({*bigram} == {*pair} for bigram in pairwise(char_classes)) / n_pairs
                for pair in combinations(range(4), 2)
            ),
            *(
                sum(ord(b) - ord(a) == step for a, b in pairwise(value_bytes)) / n_pairs
                for step in (0, 1)
            ),
        ]
        assert actual == pytest.approx(expected)


def test_keyword_proximity_splits_identifiers_into_words():
    texts = pa.array(["", "myApiKey = ", "KEY_of the_id", "é", "keys"])
    assert keyword_proximity(texts, (["key"],))[0].tolist() == [0, 1 / 3, 1, 0, 0]
    assert keyword_proximity(texts, (["key"],), from_end=True)[0].tolist() == [
        0,
        1,
        1 / 4,
        0,
        0,
    ]


def test_detects_key_like_tokens_assigned_values_and_url_passwords(candidates):
    assert (
        candidates(
            "Donaudampfschifffahrt and INTERNATIONALISATION are words, a1b2 is short."
        )
        == []
    )
    assert candidates("(0123456789abcdef01) QUJDREVGR0hJSktMTQ==.") == [
        "0123456789abcdef01",
        "QUJDREVGR0hJSktMTQ==",
    ]
    assert candidates("DB_PASSWORD: 'made!up' at ftp://ann:not-real@example.org") == [
        "made!up",
        "not-real",
    ]
    assert candidates('"api_key" = "made.up.0123456789abcdef"') == [
        "made.up.0123456789abcdef"
    ]
    assert candidates("SERVICE2_ACCESS_KEY=made-up") == [
        "SERVICE2_ACCESS_KEY",
        "made-up",
    ]
    assert (
        candidates("key" + " " * 200_000 + "." + "://a:" * 100_000 + "x" * 500_000)
        == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "'password' => 'made-up'",
        "password=>made-up",
        'password := "made-up"',
        "password = `made-up`",
        "password\t=\tmade-up",
        'settings["password"] = "made-up"',
        "redis://:made-up@example.org",
    ],
)
def test_detects_short_values_in_each_assignment_syntax(candidates, text):
    assert candidates(text) == ["made-up"]


def test_forest_rejects_each_kind_of_false_positive(spark):
    labelled = [finding(seed) for seed in range(1200)] + [
        (None, None, None, None, False),
        ("x", "", "", "", None),
    ]
    model = fit_secret_model(
        spark.createDataFrame(labelled, FINDINGS_SCHEMA), max_findings=1000
    )
    held_out = {seed: finding(seed) for seed in range(2000, 2320)}
    rows = [
        (seed, before + value + after, path)
        for seed, (value, before, after, path, _) in held_out.items()
    ]
    findings_df = scan_secrets(documents(spark, rows + make_edge_case_rows()), model)
    findings = findings_df.orderBy("doc_id").collect()
    assert [(row.value, row.start) for row in findings] == [
        (example[0], len(example[1])) for example in held_out.values()
    ]
    for kind in range(8):
        assert sum(row.is_secret == (kind > 4) for row in findings[kind::8]) >= 38
    assert fit_secret_model(findings_df).forest is not None


@pytest.mark.parametrize("labelled", [[], [finding(0)]])
def test_reports_all_candidates_when_training_data_lacks_a_class(spark, labelled):
    model = fit_secret_model(spark.createDataFrame(labelled, FINDINGS_SCHEMA))
    long_doc = (None, "😀" * 300_000 + " pwd=made-up")
    result = scan_secrets(
        documents(spark, [long_doc, long_doc, *make_edge_case_rows()]), model
    )
    assert_rows_equal(
        result.select("doc_id", "path", "start", "end", "is_secret"),
        [(None, None, 300_005, 300_012, True)] * 2,
    )
    assert scan_secrets(documents(spark, []), model).isEmpty()
