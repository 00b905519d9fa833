import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from shopmill.llm import language
from shopmill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from shopmill.llm.queries import document_languages
from shopmill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
)

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk ø hv en et",
    "no": "sk ø hv en kj",
    "sv": "sk ä hv en et",
    "es": "ra lo mi ción",
    "pt": "ra lo mi ção",
    "xx": "жу ща ры",
}


def random_sentence(rng, lang, num_words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


def make_labelled_rows(seed, num_rows):
    rng, langs = random.Random(seed), list(SYLLABLES)
    return [
        (i, random_sentence(rng, langs[i % 6]), langs[i % 6]) for i in range(num_rows)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, "da"), (1, "12", "da"), (2, "unlabelled", None)]
    return fit_language_model(
        make_documents_from_rows(spark, make_labelled_rows(0, 180) + edge_cases)
    )


def test_trains_one_vs_one_classifiers_within_each_family(model):
    assert model.families.labels == ["germanic", "other", "romance"]
    classifier_counts = {
        family: len(clf.weights) for family, clf in model.languages.items()
    }
    assert classifier_counts == {"germanic": 3, "romance": 1, "other": 0}


def test_distinguishes_similar_languages_in_unseen_texts(spark, model):
    rows = make_labelled_rows(1, 120)
    actual = collect_by_id(
        identify_languages(
            make_documents_from_rows(spark, [row[:2] for row in rows]), model
        )
    )
    assert [actual[i]["lang_pred"] for i, _, _ in rows] == [lang for _, _, lang in rows]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = random_sentence(rng, "sv", 2000) + " " + random_sentence(rng, "pt", 50_000)
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "pt"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = collect_by_id(
        identify_languages(make_documents(spark, EDGE_CASE_TEXTS), model)
    )
    for i, text in enumerate(EDGE_CASE_TEXTS):
        assert (actual[i]["lang_pred"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= actual[i]["score"] <= 1


def test_filter_keeps_identified_rows_unchanged(spark, model):
    valid_rows = make_labelled_rows(3, 6)
    filtered_df = filter_by_language_score(
        make_documents_from_rows(spark, [*valid_rows, (7, None), (8, "42")]), model
    )
    assert collect_by_id(filtered_df) == collect_by_id(
        make_documents_from_rows(spark, valid_rows)
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = make_documents(spark, ["some words", "42"])
    model = fit_language_model(docs_df)
    assert {row.lang_pred for row in identify_languages(docs_df, model).collect()} == {
        "und"
    }
    assert list(collect_by_id(filter_by_language_score(docs_df, model))) == [0]


def test_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [(i, "common words", "en") for i in range(3000)] + [(-1, "selten", "de")]
    sample = language._sample_training_rows(
        make_documents_from_rows(spark, rows), 20
    ).collect()
    assert len(sample) <= 20 and {row.lang for row in sample} == {"en", "de"}


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = read_table(spark, data_dir, "documents")
    labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out_ids = [i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    masked_lang = when(col("doc_id").isin(held_out_ids), "zz").otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = collect_by_id(document_languages(spark, str(tmp_path)))
    assert {i for i, row in actual.items() if row["held_out"]} == set(held_out_ids)
    assert sum(actual[i]["lang_pred"] == labels[i] for i in held_out_ids) >= 0.98 * len(
        held_out_ids
    )
