"""Format conversations as prefix trees to deduplicate shared leading turns.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. Each
task therefore builds its trees in one streaming pass, and a system prompt shared by a third of all
conversations spans many range partitions instead of causing skew.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shopmill.llm.bpe import Encoder, Vocabulary
from shopmill.llm.spans import Span, merge_spans
from shopmill.llm.tasks import map_rows, per_row, sanitize_text
from shopmill.operators.ordered import ordered_window, preceding_sum
from shopmill.operators.skew import lookup_join
from shopmill.sources.workspace import materialize

TRAINED_ROLE = "assistant"

# Each turn is formatted as <turn>role<text>content</turn>.
_OPEN = "<turn>"
_SAYS = "<text>"
_CLOSE = "</turn>\n"
_TURN_PATTERN = re.compile(f"{_OPEN}(.*?){_SAYS}(.*?){_CLOSE}", re.DOTALL)

_TREE_SCHEMA = (
    "tree_id long, token_ids array<int>, position_ids array<int>, loss_mask array<tinyint>, "
    "nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, last_node: int>>, offset long"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    max_whole_bytes: int = 2**20,
) -> DataFrame:
    """Pack (``conv_id``, ``turn``, ``role``, ``text``) rows into one row per prefix tree.

    * ``token_ids`` contains each distinct turn of the tree once, in depth-first order.
    * ``position_ids`` contains each token's position within its conversations.
    * ``loss_mask`` is 1 for assistant content tokens and 0 otherwise, including all markup.
    * ``nodes`` has one entry per turn. A token attends to the earlier tokens of its own node and
      to the spans in the node's ``ancestors``.
    * ``conversations`` lists each ``conv_id`` and its ``last_node``. The first ``conv_id`` is used
      as the ``tree_id``.

    A tree is emitted before it exceeds ``max_tokens`` or ``max_conversations``, and a conversation
    over ``max_tokens`` gets its own tree. A conversation over ``max_whole_bytes`` is never
    aggregated into one row: it is split at turn boundaries into chunks of about ``max_tokens``,
    built in parallel. A chunk's positions are relative to its ``offset``, the token count of all
    preceding chunks, which are also its ancestors. For all other trees, ``offset`` is null.

    Rows are ordered by ``turn`` (nulls last), then role and text, and duplicates are kept. A null
    role or text is treated as an empty string. Rows with a null ``conv_id`` are dropped.
    """
    message = struct(
        sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    ).alias("said")
    entries_df = turns_df.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long").alias("conv_id"),
        struct(isnull("turn").alias("unnumbered"), "turn", message).alias("entry"),
    )
    template = _ChatTemplate(vocabulary)
    oversized_ids_df = materialize(
        _find_oversized_conversations(entries_df, max_whole_bytes)
    )
    if oversized_ids_df.isEmpty():
        return _pack_into_trees(entries_df, template, max_tokens, max_conversations)
    regular_df = lookup_join(entries_df, oversized_ids_df, ["conv_id"], "left_anti")
    oversized_df = lookup_join(entries_df, oversized_ids_df, ["conv_id"], "left_semi")
    trees_df = _pack_into_trees(regular_df, template, max_tokens, max_conversations)
    return trees_df.union(_split_into_chunks(oversized_df, template, max_tokens))


def read_conversations(trees_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the prefix trees to reconstruct the model input for each conversation.

    Returns ``conv_id``, the ``formatted`` text, its unescaped ``turns`` (role and text) and
    ``loss_text``, the unescaped text of the tokens whose loss mask is 1. A chunked conversation
    produces one row per chunk, with that chunk's ``offset``.
    """

    def decode_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for token_ids, loss_mask, nodes, conversations, offset in rows:
            for conversation in conversations:
                last_node = nodes[conversation["last_node"]]
                spans = [*last_node["ancestors"], last_node]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted = vocabulary.decode(token_ids[indices])
                turns = [
                    tuple(map(_unescape, turn))
                    for turn in _TURN_PATTERN.findall(formatted)
                ]
                loss_text = vocabulary.decode(
                    token_ids[indices][loss_mask[indices] == 1]
                )
                yield conversation["conv_id"], formatted, turns, _unescape(
                    loss_text
                ), offset

    return map_rows(
        trees_df.select("token_ids", "loss_mask", "nodes", "conversations", "offset"),
        decode_trees,
        "conv_id long, formatted string, turns array<struct<role: string, text: string>>, "
        "loss_text string, offset long",
    )


def audit_conversations(trees_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute sizes and checksums of the decoded conversations for validation against the source.

    A checksum must be computed sequentially, so all chunks of a conversation are streamed through
    a single task in small batches.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    transcript = array_join(lines, "")
    chunk_struct = struct("offset", transcript.alias("transcript"), "loss_text")
    audit_df = materialize(
        read_conversations(trees_df, vocabulary).select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(transcript, 256).alias("turns_sha256"),
            length("loss_text").cast("long").alias("loss_chars"),
            sha2("loss_text", 256).alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
            when(isnotnull("offset"), chunk_struct).alias("piece"),
        )
    )
    chunks_df = (
        audit_df.filter("piece IS NOT NULL")
        .select("conv_id", "piece.*", "n_turns", "formatted_chars")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "offset")
    )
    unchunked_df = audit_df.filter("piece IS NULL").drop("piece")
    return unchunked_df.union(map_rows(chunks_df, _audit_chunks, _AUDIT_SCHEMA))


def _audit_chunks(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, chunks in groupby(pieces, lambda chunk: chunk[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, _, transcript, loss_text, chunk_turns, chunk_chars in chunks:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += chunk_turns
            loss_chars += len(loss_text)
            formatted_chars += chunk_chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


class _Turn(NamedTuple):
    said: dict[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


class _ChatTemplate:
    """Renders turns, backslash-escaping delimiters, special tokens and literal backslashes."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = Encoder(vocabulary)
        control_strings = ["\\", _OPEN, _SAYS, _CLOSE.strip(), *vocabulary.specials]
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        )
        self._control_start = re.compile("|".join(patterns))

    def render(self, message: dict[str, str]) -> _Turn:
        role, text = (
            self._control_start.sub(r"\g<0>\\", message[key])
            for key in ("role", "text")
        )
        # Encode the parts separately so that no token crosses a loss mask boundary.
        parts = [
            self._encoder.encode(part) for part in (_OPEN + role + _SAYS, text, _CLOSE)
        ]
        mask = np.array([False, message["role"] == TRAINED_ROLE, False], np.int8)
        return _Turn(
            message, np.concatenate(parts), mask.repeat([len(part) for part in parts])
        )


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class _PrefixTree:
    """A prefix tree that only supports insertion along its most recently added path."""

    def __init__(self):
        self.size = 0
        self.conversations: list[tuple[int, int]] = []
        self._turns: list[_Turn] = []
        self._nodes: list[tuple[int, int, list[Span]]] = []
        self._path: list[int] = []

    def shared_turns(self, conversation: list[dict[str, str]]) -> list[_Turn]:
        """Return the longest prefix of turns shared with the most recently added conversation."""
        prefix = []
        for node, message in zip(self._path, conversation, strict=False):
            if self._turns[node].said != message:
                break
            prefix.append(self._turns[node])
        return prefix

    def add(self, conv_id: int, depth: int, new_turns: list[_Turn]) -> None:
        """Add a conversation that branches from the most recent path after ``depth`` turns."""
        del self._path[depth:]
        for turn in new_turns:
            ancestors = []
            if self._path:
                start, end, parent_ancestors = self._nodes[self._path[-1]]
                ancestors = merge_spans([*parent_ancestors, (start, end)])
            self._path.append(len(self._nodes))
            self._nodes.append((self.size, self.size + len(turn.token_ids), ancestors))
            self._turns.append(turn)
            self.size += len(turn.token_ids)
        self.conversations.append((conv_id, self._path[-1]))

    def row(self, offset: int | None = None) -> tuple:
        position_ids = [
            np.arange(end - start, dtype=np.int32) + sum(b - a for a, b in ancestors)
            for start, end, ancestors in self._nodes
        ]
        return (
            self.conversations[0][0],
            np.concatenate([turn.token_ids for turn in self._turns]),
            np.concatenate(position_ids),
            np.concatenate([turn.loss_mask for turn in self._turns]),
            self._nodes,
            self.conversations,
            offset,
        )


def _find_oversized_conversations(entries_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``conv_id`` of each conversation larger than ``max_bytes``, including markup."""
    role_bytes, text_bytes = (
        octet_length(f"entry.said.{name}") for name in ("role", "text")
    )
    total_bytes = F.sum(role_bytes + text_bytes + len(_OPEN + _SAYS + _CLOSE))
    sizes_df = entries_df.groupBy("conv_id").agg(total_bytes.alias("bytes"))
    return sizes_df.filter(col("bytes") > max_bytes).select("conv_id")


def _collect_sorted_turns() -> Column:
    return array_sort(collect_list("entry"))["said"].alias("turns")


def _pack_into_trees(
    entries_df: DataFrame,
    template: _ChatTemplate,
    max_tokens: int,
    max_conversations: int,
) -> DataFrame:
    depth_first_df = (
        entries_df.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .withColumn("path", transform("turns", lambda turn: xxhash64(turn)))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    build_trees = partial(
        _build_trees,
        template=template,
        max_tokens=max_tokens,
        max_conversations=max_conversations,
    )
    return map_rows(depth_first_df.drop("path"), build_trees, _TREE_SCHEMA)


def _split_into_chunks(
    entries_df: DataFrame, template: _ChatTemplate, max_tokens: int
) -> DataFrame:
    """Return one row per chunk, grouping turns by start offset into ``max_tokens``-wide buckets."""
    count_tokens = per_row(
        lambda message: len(template.render(message).token_ids), "long"
    )
    token_counts_df = materialize(
        entries_df.withColumn("tokens", count_tokens("entry.said"))
    )
    window_exprs = {"start": preceding_sum(col("tokens"))}
    chunks_df = (
        ordered_window(token_counts_df, ["conv_id"], ["entry"], window_exprs)
        .groupBy("conv_id", floor(col("start") / max_tokens))
        .agg(_collect_sorted_turns(), F.min("start").alias("offset"))
    )

    def build_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns, offset in rows:
            tree = _PrefixTree()
            tree.add(conv_id, 0, [template.render(message) for message in turns])
            yield tree.row(offset)

    return map_rows(
        chunks_df.select("conv_id", "turns", "offset"), build_chunks, _TREE_SCHEMA
    )


def _build_trees(
    conversations: Iterator[tuple],
    template: _ChatTemplate,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[tuple]:
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        prefix = tree.shared_turns(turns)
        new_turns = [template.render(message) for message in turns[len(prefix) :]]
        new_size = tree.size + sum(len(turn.token_ids) for turn in new_turns)
        if (
            prefix
            and new_size <= max_tokens
            and len(tree.conversations) < max_conversations
        ):
            tree.add(conv_id, len(prefix), new_turns)
            continue
        if tree.conversations:
            yield tree.row()
        tree = _PrefixTree()
        tree.add(conv_id, 0, prefix + new_turns)
    if tree.conversations:
        yield tree.row()
