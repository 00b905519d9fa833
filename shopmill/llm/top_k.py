"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-K query calculation in distributed networks" (PODC 2004). The
dimensions are split round-robin into ``lists`` slices, each contributing one partial score.

1. Each block of vectors selects the top k candidates from each list. The k-th highest score among
   all candidates is the cutoff, a lower bound on the scores in the result.
2. The cutoffs are materialized, joined to the queries (by broadcast if small enough) and replicated
   with them to every block. A vector can only reach the cutoff if one of its partial scores is at
   least ``cutoff / lists``, so all other vectors are pruned.
3. The remaining candidates are scored in full, and those that reach the cutoff are ranked.

Partial scores may be negative, so phase 1 candidates are scored in full instead of treating unseen
entries as zero. All lists of a block are processed in one task, which avoids a shuffle between
phases 2 and 3.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shopmill.operators.skew import lookup_join, repartition_by_keys
from shopmill.sources.workspace import materialize

_QUERIES_PER_BATCH = 128
_INT64_MAX = 2**63 - 1

_Entries = tuple[np.ndarray, np.ndarray]


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    lists: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. A query never matches its own id,
    and ties go to the smaller id. Rows with a null id, vector or component are dropped. Duplicate
    ids are resolved by keeping the smallest vector. Shorter vectors are zero-padded, and partial
    scores are clipped so that their sum fits in 64 bits. An empty input gives an empty result.

    Both inputs are split into blocks of about ``block_rows`` rows and each pair of blocks is
    processed separately, so neither input has to fit on one machine.
    """
    queries, vectors = materialize(_prepare_vectors(queries)), materialize(
        _prepare_vectors(vectors)
    )
    blocks = [max(1, math.ceil(df.count() / block_rows)) for df in (queries, vectors)]
    search = partial(_search, vectors=vectors, blocks=blocks, k=k, lists=lists)

    unbounded_queries = queries.withColumn("cutoff", lit(-_INT64_MAX))
    candidates = search(unbounded_queries, partial(_select_top_per_list, k=k))
    cutoffs = candidates.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("cutoff")
    )
    bounded_queries = lookup_join(
        queries, materialize(cutoffs), ["vec_id"], "left"
    ).withColumn("cutoff", coalesce("cutoff", lit(-_INT64_MAX)))
    return search(bounded_queries, _select_above_uniform_threshold)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    by_id = df.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(col("vector").cast("array<long>")).alias("vector"))


def _select_top_per_list(partials: np.ndarray, cutoffs: np.ndarray, k: int) -> _Entries:
    """Phase 1: select the top ``k + 1`` entries per list, allowing for one self-match."""
    top_start = max(partials.shape[2] - k - 1, 0)
    top_indices = np.argpartition(partials, top_start, axis=2)[:, :, top_start:]
    mask = np.zeros(partials.shape[1:], bool)
    np.put_along_axis(mask, np.concatenate(top_indices, axis=1), True, axis=1)
    return np.nonzero(mask)


def _select_above_uniform_threshold(
    partials: np.ndarray, cutoffs: np.ndarray
) -> _Entries:
    """Phase 2: select entries with a partial score of at least ``cutoff // lists`` in any list."""
    return np.nonzero((partials >= (cutoffs // len(partials))[:, None]).any(axis=0))


def _search(
    queries: DataFrame,
    choose: Callable[[np.ndarray, np.ndarray], _Entries],
    vectors: DataFrame,
    blocks: list[int],
    k: int,
    lists: int,
) -> DataFrame:
    """Select candidates from each block pair with ``choose`` and rank them by full score."""
    block_cols = ["query_block", "vector_block"]

    def group_by_block_pair(df: DataFrame, side: int):
        other_side = 1 - side
        replicated = df.select(
            "*",
            pmod(xxhash64("vec_id"), lit(blocks[side]))
            .cast("int")
            .alias(block_cols[side]),
            explode(sequence(lit(0), lit(blocks[other_side] - 1))).alias(
                block_cols[other_side]
            ),
        )
        return repartition_by_keys(replicated, block_cols).groupBy(*block_cols)

    def search_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        vec_ids = vector_block["vec_id"].to_numpy()
        for batch, partials in _score_lists(query_block, vector_block, lists):
            query_ids = batch["vec_id"].to_numpy()
            cutoffs = batch["cutoff"].to_numpy()
            query_idx, vector_idx = choose(partials, cutoffs)
            scores = partials[:, query_idx, vector_idx].sum(axis=0)
            entries = np.stack([query_ids[query_idx], vec_ids[vector_idx], scores])
            eligible = (scores >= cutoffs[query_idx]) & (entries[0] != entries[1])
            results.append(_top_k_per_query(entries[:, eligible], k))
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    block_pairs = group_by_block_pair(queries, 0).cogroup(
        group_by_block_pair(vectors, 1)
    )
    scored = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _score_lists(
    query_block: pa.Table, vector_block: pa.Table, lists: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each query batch with its exact partial scores, indexed by (list, query, vector)."""
    if not query_block.num_rows or not vector_block.num_rows:
        return
    left, right = _to_matrix(query_block["vector"]), _to_matrix(vector_block["vector"])
    width = min(left.shape[1], right.shape[1])
    bound = width * math.prod(
        np.abs(side.astype(float)).max(initial=0) for side in (left, right)
    )
    # Prefer doubles for speed; they are exact as long as every sum fits in 53 bits.
    exact_dtype = float if bound < 2**53 else object
    left, right = (
        [side[:, offset:width:lists].astype(exact_dtype) for offset in range(lists)]
        for side in (left, right)
    )
    limit = _INT64_MAX // lists
    for start in range(0, query_block.num_rows, _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        partials = np.stack(
            [a[batch_slice] @ b.T for a, b in zip(left, right, strict=True)]
        )
        yield query_block[batch_slice], partials.clip(-limit, limit).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` entries per query. Each column is one (query id, vector id, score)."""
    sorted_entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
    rank = np.arange(sorted_entries.shape[1]) - np.searchsorted(
        sorted_entries[0], sorted_entries[0]
    )
    return sorted_entries[:, rank < k]
