import random
import re

import pytest

from shopmill.llm.license_scan import (
    NOTICES,
    Notice,
    _NoticeScanner,
    find_license_notices,
)
from shopmill.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
)

LICENSE_PHRASES = {
    ("under", "the", "mit", "license"): "mit",
    ("apache", "license", "version", "2"): "apache-2",
    ("cc", "by", "nc"): "cc-by-nc",
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "🙂 x (Apache  License,\nVersion 2.0)",
            [("apache-2", 0, "Apache  License,\nVersion 2")],
        ),
        (
            "the Apahe Licence, Version 2.",
            [("apache-2", 2, "Apahe Licence, Version 2")],
        ),
        ("Al rightsreserved", [("all-rights-reserved", 2, "Al rightsreserved")]),
        ("GNU General Public Licence version 3", [("gpl-3", 1, None)]),
        ("Released under the ISC License", [("isc", 0, "under the ISC License")]),
        ("Apache License, Version 1.1", []),
        ("all fights preserve", []),
        ("acc by nc", []),
    ],
)
def test_scan_returns_labels_edit_distances_and_spans(text, expected):
    _, matches = _NoticeScanner(NOTICES).scan(text)
    spans = [
        (label, edits, text[start:end]) for label, _, edits, _, start, end in matches
    ]
    assert spans == [(label, edits, span or text) for label, edits, span in expected]


def test_seed_filter_has_no_false_negatives_within_max_edit_distance():
    rng = random.Random(0)
    notice = Notice("x", "redistribution and use in source forms", 4)
    scanner = _NoticeScanner([notice])
    for _ in range(500):
        chars = list(notice.phrase)
        num_edits = rng.randint(0, 4)
        for _ in range(num_edits):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", "q", "é"])
        _, matches = scanner.scan(f"some words {''.join(chars)} and more")
        assert len(matches) == 1 and matches[0][2] <= num_edits


def test_returns_one_result_per_input_row(spark):
    docs_df = make_documents_from_rows(
        spark, [(None, "CC BY-SA"), (1, None), (1, None)]
    )
    assert sorted(
        len(row.notices) for row in find_license_notices(docs_df).collect()
    ) == [0, 0, 1]
    assert find_license_notices(docs_df.limit(0)).isEmpty()


def test_query_exact_phrase_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "UNDER the",
        "MIT license",
        "cc",
        "by-nc",
        "Apache_License",
        "version 2",
        "é",
        "x",
    ]
    separators = [" ", " ", ".\n", "", " "]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(60))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "word " * 200_000 + "CC BY-NC"]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    actual = collect_by_id(document_licenses(spark, str(tmp_path)))
    for row, text in zip((actual[i] for i in range(len(texts))), texts, strict=True):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_pos = {
            i: label
            for i in range(len(words))
            for phrase, label in LICENSE_PHRASES.items()
            if tuple(words[i : i + len(phrase)]) == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_pos))
        assert row["first_word"] == min(labels_by_pos, default=None)
        assert row["last_word"] == max(labels_by_pos, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_pos.values())))
        assert (
            set(labels_by_pos.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
