"""Queries that run the corpus operators on a data directory and return one row per record."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    forall,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shopmill.llm import bpe, chat
from shopmill.llm.contamination import find_benchmark_leaks
from shopmill.llm.language import fit_language_model, identify_languages
from shopmill.llm.license_scan import find_license_notices
from shopmill.llm.near_duplicates import find_near_duplicates
from shopmill.llm.secret_scan import SECRET_PATTERNS, find_secrets
from shopmill.llm.sharding import assign_shards
from shopmill.llm.substrings import remove_repeated_passages
from shopmill.llm.tasks import per_row, to_utf8_bytes
from shopmill.llm.top_k import top_k_inner_products
from shopmill.sources.tables import read_table, read_tables

# License phrases whose exact matches are counted and located in the license report.
COUNTED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, quantizing vectors to 1/64."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite)
    vectors = vectors.select("vec_id", quantized.alias("vector"))
    return top_k_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(to_utf8_bytes("doc_id")) % 5 == 0
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated passages of at least 35 words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pattern-matched secrets per document and list all pattern and entropy findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        entries = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and the edit similarity of its best-matching notice."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    exact_matches = F.filter(
        "notices", lambda n: (n.edits == 0) & n.phrase.isin(*COUNTED_PHRASES)
    )
    scores = transform("notices", lambda n: 1 - n.edits / length(n.phrase))
    spans = transform("notices", lambda n: concat_ws(":", n.label, n.start, n.end))
    return find_license_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    digest_udf = per_row(
        lambda ids: hashlib.sha256(ids.astype("<u4")).hexdigest(), "string"
    )
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        digest_udf("token_ids").alias("ids_sha256"),
        sha2(bpe.decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all conversations into prefix trees and return digests of the decoded content."""
    vocabulary = bpe.Vocabulary.load()
    trees = chat.format_conversations(
        read_table(spark, data_dir, "conversations"), vocabulary
    )
    return chat.audit_conversations(trees, vocabulary)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the item with the highest coverage."""
    scanned = find_benchmark_leaks(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    max_coverage = array_max("leaks.coverage")
    top_leak = get(
        "leaks", (array_position("leaks.coverage", max_coverage) - 1).cast("int")
    )
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
        coalesce(array_size(top_leak["tiles"]), lit(0)).alias("n_tiles"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% word-bigram similarity and mark the one to keep in each group."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=2, threshold=0.8)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    documents = read_table(spark, data_dir, "documents")
    with_checksum = documents.select(
        "doc_id", "text", crc32(to_utf8_bytes("text")).alias("text_crc32")
    )
    return assign_shards(with_checksum, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
