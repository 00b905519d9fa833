"""Near-duplicate detection using a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each
tree node samples about ``1 / threshold`` MinHash tokens and splits its documents by their values, so
that similar pairs tend to stay together while others are separated. Independent trees increase
recall.

Only the connected components (groups) are needed, which avoids enumerating all pairs in large
clusters of duplicates. In each pass:

1. Documents descend a few levels, and each is compared with its node's first member (minimum id).
2. Members of a node's largest group are *insiders*, and the rest are *outsiders*. If few outsiders
   remain, each is compared with the whole node, one slice at a time. Otherwise the node is split
   further in the next pass.

Pairs are prefiltered on parity bitmaps, with no false negatives, then verified on the full sets.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopmill.llm.hashing import mix_bits
from shopmill.llm.linking import propagate_min_ids
from shopmill.llm.shingles import MINWISE_TOKENS, Shingling, fold_bitmap
from shopmill.llm.tasks import (
    repartition_if_small,
    map_groups,
    map_rows,
    per_row,
    to_utf8_bytes,
)
from shopmill.operators.skew import lookup_join, repartition_by_keys
from shopmill.sources.workspace import materialize

_LEVELS_PER_PASS = 4
_SETS_AT_ONCE = 2048


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept``
    (whether the two ids are equal) for every row. There are no false positives, and a pair exactly
    at the threshold is found with probability ``recall``. ``leaf_size`` is the maximum number of
    outsiders for which a node is compared exhaustively.

    Text that is null or has no words never matches. Rows with a null id never match and are kept.
    Rows with duplicate ids each get a result, and a match with any of them applies to that id.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), to_utf8_bytes("text").alias("text")
    )
    sketch_udf = per_row(
        shingling.sketch, "size long, digest binary, tokens binary, parity binary"
    )
    sketches = materialize(
        repartition_if_small(texts)
        .select("id", sketch_udf("text").alias("sketch"))
        .select("id", "sketch.*")
    )
    # Deduplicate identical shingle sets so that each enters the trees once, under its minimum id.
    sets = materialize(
        sketches.filter("id IS NOT NULL AND size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"), *(first(c).alias(c) for c in ("tokens", "parity"))
        )
    )
    groups = _ChosenPathJoin(sets, texts, shingling, recall, leaf_size).run()

    groups_by_digest = _with_group_id(sets.select("digest", "id"), groups).drop("id")
    labelled = lookup_join(
        sketches.select("id", "size", "digest"), groups_by_digest, ["digest"], "left"
    )
    component_id = when(col("id").isNotNull(), coalesce("group", "id"))
    return labelled.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps with the given options, unchanged.

    Rows that share a kept id are deduplicated to the one whose text sorts first.
    """
    kept_ids = (
        find_near_duplicates(documents, **options).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = (
        rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def trees_for_recall(recall: float, threshold: float, depth: int) -> int:
    """Return the number of trees of ``depth`` levels needed to reach ``recall`` at the threshold."""
    n_matches = np.arange(MINWISE_TOKENS + 1)
    combinations = np.array([float(math.comb(MINWISE_TOKENS, n)) for n in n_matches])
    match_probs = (
        combinations
        * threshold**n_matches
        * (1 - threshold) ** (MINWISE_TOKENS - n_matches)
    )
    extra_branch_prob, n_branches = math.modf(1 / threshold)
    miss_probs = np.zeros(len(n_matches))
    for _ in range(depth):
        branch_miss = 1 - n_matches / MINWISE_TOKENS * (1 - miss_probs)
        miss_probs = branch_miss**n_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss
        )
    if match_probs[0] >= 1 - recall:
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )
    return next(
        n_trees
        for n_trees in count(1)
        if match_probs @ miss_probs**n_trees <= 1 - recall
    )


class _ChosenPathJoin:
    def __init__(
        self,
        sets: DataFrame,
        texts: DataFrame,
        shingling: Shingling,
        recall: float,
        leaf_size: int,
    ):
        self._sets = sets
        self._texts = texts
        self._shingling = shingling
        self._recall, self._leaf_size = recall, leaf_size
        self._threshold = float(shingling.threshold)
        self._bitmaps = sets.select("id", "size", "parity")

    def run(self) -> DataFrame:
        """Return an edge from each set (``high``) to its group's minimum id (``low``), without self-loops."""
        groups = self._sets.select(
            col("id").alias("high"), col("id").alias("low")
        ).limit(0)
        active_sets = self._sets
        leaves = []
        prev_n_trees = 0
        for depth in count(_LEVELS_PER_PASS, _LEVELS_PER_PASS):
            # Pairs are more likely to be separated at greater depth, so add trees for the active sets.
            n_trees = trees_for_recall(self._recall, self._threshold, depth)
            roots = array(*map(xxhash64, map(lit, range(prev_n_trees, n_trees)))).cast(
                "array<long>"
            )
            members = self._descend(active_sets, roots, depth)
            if prev_n_trees:
                members = members.union(
                    self._descend(active_sets, col("nodes"), _LEVELS_PER_PASS)
                )
            prev_n_trees = n_trees

            other_members = materialize(_exclude_first_members(members))
            groups = self._join_groups(groups, self._near_their_first(other_members))
            multi_group = materialize(
                _filter_multi_group_nodes(
                    _with_group_id(other_members.drop("first"), groups)
                )
            )
            leaves.append(multi_group.filter(col("outsiders") <= self._leaf_size))
            oversized = multi_group.filter(col("outsiders") > self._leaf_size)
            if oversized.isEmpty():
                return self._join_groups(
                    groups, self._exhaust(reduce(DataFrame.union, leaves))
                )
            nodes = oversized.groupBy("id").agg(collect_set("node").alias("nodes"))
            active_sets = self._sets.join(nodes, "id")

    def _descend(self, sets: DataFrame, nodes: Column, levels: int) -> DataFrame:
        """Return (``node``, ``id``) for each node that a set reaches ``levels`` below the given nodes."""
        expand_paths = partial(
            _expand_paths, levels=levels, branching=1 / self._threshold
        )
        frontier = repartition_if_small(
            sets.select("id", "tokens", nodes.alias("nodes"))
        )
        return frontier.mapInArrow(expand_paths, "node long, id long")

    def _near_their_first(self, members: DataFrame) -> DataFrame:
        """Pair each set with the first member of each of its nodes and apply the bitmap filter."""
        pairs = members.select(col("id").alias("high"), col("first").alias("low"))
        predicate = partial(_passes_bitmap_filter, shingling=self._shingling)
        return _pairs_passing(pairs.distinct(), self._bitmaps, predicate, probe=pairs)

    def _exhaust(self, leaves: DataFrame) -> DataFrame:
        """Return all cross-group pairs within each leaf that pass the bitmap filter."""
        n_slices = ceil(col("insiders") / self._leaf_size)
        is_insider = col("inside")
        hashed_slice = array(pmod(xxhash64("id"), n_slices))
        slice_ids = when(is_insider, hashed_slice).otherwise(
            sequence(lit(0), n_slices - 1)
        )
        tiles = leaves.join(self._bitmaps, "id").select(
            "node",
            explode(slice_ids).alias("slice"),
            "id",
            "group",
            "inside",
            "size",
            "parity",
        )
        compare = partial(_compare_tile, shingling=self._shingling)
        return map_groups(
            tiles, ["node", "slice"], compare, "high long, low long"
        ).distinct()

    def _join_groups(self, groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs on their full shingle sets and merge the matches into the groups."""
        candidates = materialize(candidates)
        if candidates.isEmpty():
            return groups
        candidate_ids = candidates.select(
            explode(array("high", "low")).alias("id")
        ).distinct()
        texts = materialize(self._texts.join(candidate_ids, "id", "left_semi"))
        links = _pairs_passing(
            candidates, texts, self._shingling.are_alike, probe=candidates
        )
        return propagate_min_ids(groups.union(links))


def _exclude_first_members(members: DataFrame) -> DataFrame:
    """Drop each node's minimum-id member and attach its id to the rest as ``first``, for comparison."""
    id_ranges = members.groupBy("node").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_nodes = materialize(id_ranges.filter("first < last").drop("last"))
    return lookup_join(members, shared_nodes, ["node"]).filter("id > first")


def _with_group_id(df: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = df.join(groups.toDF("id", "group"), "id", "left")
    return labelled.withColumn("group", coalesce("group", "id"))


def _filter_multi_group_nodes(members: DataFrame) -> DataFrame:
    """Return the members of multi-group nodes, with per-node ``insiders`` and ``outsiders`` counts."""
    node_stats = (
        members.groupBy("node", "group")
        .count()
        .groupBy("node")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            F.max("count").alias("insiders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    multi_group = lookup_join(members, node_stats.filter("outsiders > 0"), ["node"])
    return multi_group.withColumn("inside", col("group") == col("largest")).drop(
        "largest"
    )


def _pairs_passing(
    pairs: DataFrame, by_id: DataFrame, test: Callable[..., bool], probe: DataFrame
) -> DataFrame:
    """Filter pairs by the predicate ``test``, which receives the ``by_id`` columns of both sides."""
    arg_columns = []
    for side in ("low", "high"):
        side_columns = [f"{side}_{name}" for name in by_id.columns[1:]]
        pairs = lookup_join(pairs, by_id.toDF(side, *side_columns), [side], probe=probe)
        arg_columns += side_columns
    # Either id may be heavily skewed, so repartition by both to spread the expensive predicate.
    return map_rows(
        repartition_by_keys(pairs.select("high", "low", *arg_columns), ["high", "low"]),
        lambda rows: (row[:2] for row in rows if test(*row[2:])),
        "high long, low long",
    )


def _expand_paths(
    batches: Iterator[pa.RecordBatch], levels: int, branching: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _SETS_AT_ONCE):
            ids, sketches, start_nodes = batch.slice(offset, _SETS_AT_ONCE).columns
            tokens = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
                len(ids), -1
            )
            rows = np.arange(len(ids)).repeat(
                pc.list_value_length(start_nodes).to_numpy()
            )
            nodes = start_nodes.flatten().to_numpy().view(np.uint64)
            # A node id is the hash of its path and also seeds the node's random choices.
            for _ in range(levels):
                n_branches = (branching + (nodes >> 40) / 2**24).astype(int)
                parents, branch = np.nonzero(
                    np.arange(n_branches.max(initial=0)) < n_branches[:, None]
                )
                rows = rows[parents]
                draws = mix_bits(nodes[parents] + branch.astype(np.uint64))
                nodes = mix_bits(draws ^ tokens[rows, draws % MINWISE_TOKENS])
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "id": ids.to_numpy()[rows]}
            )


def _passes_bitmap_filter(
    size: int, parity: bytes, other_size: int, other_parity: bytes, shingling: Shingling
) -> bool:
    width = min(len(parity), len(other_parity))
    bitmap = fold_bitmap(parity, width)
    other_bitmap = fold_bitmap(other_parity, width)
    return shingling.may_be_alike(size, bitmap, other_size, other_bitmap)


def _compare_tile(
    tile: tuple, members: list[tuple], shingling: Shingling
) -> Iterator[tuple]:
    """Compare a node's outsiders with a slice of its insiders and, in slice 0, with one another."""
    *columns, parities = zip(
        *sorted(members, key=lambda member: member[3]), strict=True
    )
    ids, groups, is_insider, sizes = map(np.array, columns)
    numerator, denominator = shingling.threshold.as_integer_ratio()
    window_ends = sizes.searchsorted(sizes * denominator // numerator, "right")
    width = offset = 0
    for i in np.flatnonzero(window_ends > np.arange(1, len(ids) + 1)):
        window = slice(i + 1, window_ends[i])
        is_candidate = (
            groups[window] != groups[i]
            if tile[1] == 0
            else is_insider[window] != is_insider[i]
        )
        if not len(candidates := np.flatnonzero(is_candidate) + i + 1):
            continue
        if len(parities[i]) != width:
            width, offset = len(parities[i]), i
            bitmaps = np.stack(
                [fold_bitmap(parity, width) for parity in parities[offset:]]
            )
        passes_filter = shingling.may_be_alike(
            sizes[i],
            bitmaps[i - offset],
            sizes[candidates],
            bitmaps[candidates - offset],
        )
        for other_id in ids[candidates[passes_filter]].tolist():
            yield max(int(ids[i]), other_id), min(int(ids[i]), other_id)
