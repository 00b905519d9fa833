import hashlib
import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmill.llm.queries import document_secrets
from shopmill.llm.secret_scan import (
    SecretRules,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
)

# All credentials in this file are fake test values.
RANDOM_KEY = "q7Zp2LmX9vB4kR8sW1nY6tHc3JdF5gA0"
ACCESS_KEY = "AKIA" + "A" * 16

find = SecretRules().find


@given(st.text("abcdef01", max_size=80), st.integers(1, 24))
def test_incremental_entropy_matches_brute_force(text, window):
    char_counts = [Counter(text[i : i + window]) for i in range(len(text) - window + 1)]
    expected = [
        -sum(n / window * math.log2(n / window) for n in c.values())
        for c in char_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 API_key" = "abcdef"', [("assign", 2, 20)]),
        ("token=short", []),
        ("token: token :abcdefg", []),
        ("ſecret=abcdefg", []),
        ("passwd\t=abcdefg", []),
        (f"x{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 1, 21)]),
        ("a" * 23 + " " + "b" * 24, [("hex", 24, 48)]),
        ("secret=" + "a" * 24, [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_detects_known_secret_patterns(text, expected):
    assert find(text) == expected


def test_locates_random_key_inside_low_entropy_string():
    [(kind, start, end)] = find("z" * 100 + RANDOM_KEY + "z" * 100)
    assert kind == "entropy_mixed" and 90 < start <= 100 and 132 <= end < 142


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", string.ascii_letters + string.digits]
)
def test_detects_full_span_of_random_keys_with_high_recall(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert (
        sum([span[1:] for span in find(f"a {key} b")] == [(2, 34)] for key in keys)
        >= 294
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/v2/quick-brown-fox_jumping",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        RANDOM_KEY + "EXAMPLE",
    ],
)
def test_allow_list_suppresses_high_entropy_false_positives(harmless):
    assert SecretRules(allow_list=()).find(harmless) and not find(harmless)


def test_redaction_changes_only_secrets_and_n_chars(spark):
    docs_df = make_documents(
        spark, [f"é token={RANDOM_KEY} and {RANDOM_KEY}!", *EDGE_CASE_TEXTS]
    )
    expected = collect_by_id(docs_df)
    expected[0] |= {"text": "é [SECRET] and [SECRET]!", "n_chars": 24}
    assert collect_by_id(redact_secrets(docs_df)) == expected


def test_returns_one_result_per_input_row(spark):
    docs_df = make_documents_from_rows(
        spark, [(None, ACCESS_KEY), (1, None), (1, None)]
    )
    assert sorted(len(row.secrets) for row in find_secrets(docs_df).collect()) == [
        0,
        0,
        1,
    ]
    assert find_secrets(docs_df.limit(0)).isEmpty()


def test_query_reports_pattern_and_entropy_matches_at_end_of_long_text(spark, tmp_path):
    text = "é " * 500_000 + f"{ACCESS_KEY} {RANDOM_KEY}"
    make_documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_span = "access:1000000:1000020"
    digest = hashlib.sha256(pattern_span.encode()).hexdigest()
    spans = f"{pattern_span},entropy_mixed:1000021:1000053"
    assert tuple(document_secrets(spark, str(tmp_path)).first()) == (
        0,
        0,
        1,
        0,
        digest,
        spans,
    )
