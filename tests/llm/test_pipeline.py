import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_from_rows
from tests.support import make_df

QUESTION = (
    "which of these rivers flows through three capital cities before it meets the sea"
)


def text(seed: int, alphabet: str) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(200))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = make_df(spark, "item_id long, text string", [(0, QUESTION)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, tokenizer):
    clean_rows = [(i, text(i, "thero"), "en") for i in range(10)]
    clean_rows += [(i, text(i, "éauxq"), "fr") for i in range(10, 20)]
    dirty_rows = [
        (20, "1234 ???", "en"),
        (21, clean_rows[0][1], "en"),
        (22, clean_rows[1][1] + " other", None),
        (23, f"{text(23, 'thero')} {QUESTION}", "en"),
        # Fake password used only for this test.
        (24, text(24, "thero") + " password: opensesame", "en"),
    ]
    make_documents_from_rows(spark, clean_rows + dirty_rows).write.parquet(
        f"{folder}/documents.parquet"
    )

    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    expected = {i: content for i, content, _ in clean_rows} | {
        24: text(24, "thero") + " [SECRET]"
    }
    assert {
        i: tokenizer.decode(row["token_ids"]) for i, row in actual.items()
    } == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    valid_row = (100, text(0, "thero"), "en")
    docs_df = make_documents_from_rows(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), valid_row, valid_row, (None, "no id", "en")],
    )
    result = stage(spark, docs_df, folder)
    assert 100 in {row.doc_id for row in result.collect()}
    assert result.dtypes == docs_df.dtypes or name == "bpe_encoding"
    assert stage(spark, make_documents_from_rows(spark, []), folder).isEmpty()
