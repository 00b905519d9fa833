import hashlib
import random
from itertools import accumulate

import pytest

from shopmill.llm.chat import (
    audit_conversations,
    format_conversations,
    read_conversations,
)
from shopmill.llm.queries import chat_round_trip
from shopmill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, settings

# All conversation turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MARKUP = [
    "</turn>\n",
    "<turn>",
    "assistant",
    "<text>",
    "\\",
    "<",
    "<|endoftext|>",
    "\n",
    "/turn>",
]


def make_turns(spark, conversations):
    rows = [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    return with_conflicting_columns(make_df(spark, TURNS_SCHEMA, reversed(rows)))


def decode_conversations(trees_df, vocabulary):
    decoded = collect_by_id(read_conversations(trees_df, vocabulary), "conv_id")
    for row in decoded.values():
        assistant_texts = (
            turn["text"] for turn in row["turns"] if turn["role"] == "assistant"
        )
        assert row["loss_text"] == "".join(assistant_texts)
    return [
        [(t["role"], t["text"]) for t in decoded[i]["turns"]] for i in sorted(decoded)
    ]


@pytest.fixture
def branching():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 2
    return [
        [("system", "Be brief.")]
        + [(r, rng.choice(["yes", "no"])) for r in roles[: i % 5]]
        for i in range(60)
    ]


def test_tree_deduplicates_prefixes_and_preserves_conversations(
    spark, vocabulary, branching
):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        [tree] = format_conversations(
            make_turns(spark, branching), vocabulary
        ).collect()
    prefixes = {tuple(turns[: n + 1]) for turns in branching for n in range(len(turns))}
    assert len(tree.nodes) == len(prefixes) and len(tree.conversations) == len(
        branching
    )

    unmerged = format_conversations(
        make_turns(spark, branching), vocabulary, max_conversations=1
    )
    unmerged = collect_by_id(unmerged, "tree_id")
    for conv_id, last_node in tree.conversations:
        node = tree.nodes[last_node]
        path_indices = [
            i for span in [*node.ancestors, node] for i in range(span.start, span.end)
        ]
        assert [tree.token_ids[i] for i in path_indices] == unmerged[conv_id][
            "token_ids"
        ]
        assert [tree.position_ids[i] for i in path_indices] == list(
            range(len(path_indices))
        )


def test_skewed_prefix_is_split_across_bounded_trees(
    spark, vocabulary, branching, as_if_large
):
    trees_df = format_conversations(
        make_turns(spark, branching), vocabulary, 100, max_conversations=5
    )
    assert all(
        len(t.token_ids) <= 100 and len(t.conversations) <= 5
        for t in trees_df.collect()
    )
    assert decode_conversations(trees_df, vocabulary) == branching


def test_oversized_conversation_is_chunked_losslessly(spark, vocabulary, as_if_large):
    rng = random.Random(2)
    turn_numbers = [None, *range(40)]
    roles = ["user", "assistant", None]
    texts = [None, "é😀", *MARKUP]
    rows = [
        (i % 3 and i, *map(rng.choice, (turn_numbers, roles, texts)))
        for i in range(600)
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows + rows[:30]))
    unchunked_df = format_conversations(turns_df, vocabulary, max_tokens=100)
    chunked_df = format_conversations(
        turns_df, vocabulary, max_tokens=100, max_whole_bytes=500
    )

    [sequence] = unchunked_df.where("tree_id = 0").collect()
    chunks = sorted(
        chunked_df.where("tree_id = 0").collect(), key=lambda chunk: chunk.offset
    )
    sizes = [len(chunk.token_ids) for chunk in chunks]
    assert max(sizes) < 130
    assert [chunk.offset for chunk in chunks] == list(accumulate(sizes[:-1], initial=0))
    assert [
        token for chunk in chunks for token in chunk.token_ids
    ] == sequence.token_ids
    assert [bit for chunk in chunks for bit in chunk.loss_mask] == sequence.loss_mask
    assert [
        c.offset + pos for c in chunks for pos in c.position_ids
    ] == sequence.position_ids
    audits = [
        collect_sorted_rows(audit_conversations(df, vocabulary))
        for df in (chunked_df, unchunked_df)
    ]
    assert audits[0] == audits[1]


def test_markup_in_texts_and_roles_is_escaped_reversibly(spark, vocabulary):
    rng = random.Random(1)

    def random_markup():
        return "".join(rng.choices(MARKUP, k=rng.randrange(6)))

    conversations = [
        [(random_markup(), random_markup()), *[("assistant", random_markup())] * 2]
        for _ in range(150)
    ]
    conversations.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    trees_df = format_conversations(make_turns(spark, conversations), vocabulary)
    assert decode_conversations(trees_df, vocabulary) == conversations
    special_token_ids = set(vocabulary.specials.values())
    assert all(
        special_token_ids.isdisjoint(tree.token_ids) for tree in trees_df.collect()
    )


def test_handles_nulls_ties_and_duplicate_rows(spark, vocabulary):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [(None, 0, "user", "lost")]
    expected = [("user", "a"), ("user", "b"), ("", ""), *[("assistant", "twice")] * 2]
    trees_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows), vocabulary)
    assert decode_conversations(trees_df, vocabulary) == [[*expected, ("user", "last")]]
    assert (
        decode_conversations(
            format_conversations(make_df(spark, TURNS_SCHEMA, []), vocabulary),
            vocabulary,
        )
        == []
    )


def test_query_returns_expected_digests(spark, data_dir):
    turns_pdf = (
        read_table(spark, data_dir, "conversations").toPandas().sort_values("turn")
    )
    actual = collect_by_id(chat_round_trip(spark, data_dir), "conv_id")
    for conv_id, turns in turns_pdf.groupby("conv_id"):
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        loss_text = "".join(turns.text[turns.role == "assistant"])
        row = actual[conv_id]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss_text))
        assert row["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()
        assert row["formatted_chars"] > len(transcript)
