"""From raw documents to training tokens, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, and all return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shopmill.llm.bpe import Vocabulary, encode_documents
from shopmill.llm.contamination import drop_contaminated
from shopmill.llm.language import fit_language_model, filter_by_language_score
from shopmill.llm.near_duplicates import drop_near_duplicates
from shopmill.llm.secret_scan import redact_secrets
from shopmill.session import build_session
from shopmill.sources.tables import read_table
from shopmill.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single labelled language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row per id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per document. Null text has no tokens."""
    encoded_df = encode_documents(docs, Vocabulary.load())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
