import hashlib
import json
import os
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopmill.llm.bpe import Encoder, Vocabulary, decode_tokens, encode_documents
from shopmill.llm.queries import token_round_trip
from shopmill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_from_rows
from tests.support import make_df

FRAGMENTS = [*"a \n0=é\x1c\x85", "the", "'s", "'LL", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map("".join)
)
def test_encoding_matches_reference_and_round_trips(
    encoder, vocabulary, tokenizer, text
):
    ids = encoder.encode(text)
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == text


def test_character_classes_match_reference(encoder, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 7)]
    for subset in (code_points[:256], code_points):
        text = "".join(
            f" {chr(code_point)}'s a{chr(code_point)}1" for code_point in subset
        )
        assert encoder.encode(text).tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize("alphabet", ["a", "ab", "=-", "etaoinshr", "0123456789", " "])
def test_long_pretokens_match_reference(encoder, tokenizer, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=100_001))
    assert encoder.encode(text).tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize("seed", range(10))
def test_arbitrary_merge_lists_with_unreachable_tokens(tokenizer, tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": merges,
    }
    (path := tmp_path / "tiny.json").write_text(json.dumps(config))

    bpe_encoder = Encoder(Vocabulary.load(str(path)))
    reference = Tokenizer.from_file(str(path))
    for text in ("".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)):
        assert bpe_encoder.encode(text).tolist() == reference.encode(text).ids


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=20))
def test_decoding_arbitrary_ids_matches_reference(vocabulary, tokenizer, ids):
    assert vocabulary.decode(np.array(ids)) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (0, None)]
    encoded_df = encode_documents(make_documents_from_rows(spark, rows), vocabulary)
    decoded = encoded_df.select(
        "doc_id", decode_tokens("token_ids", vocabulary)
    ).collect()
    assert sorted(map(tuple, decoded), key=str) == sorted(
        ((i, t or "") for i, t in rows), key=str
    )
    assert encode_documents(make_documents_from_rows(spark, []), vocabulary).isEmpty()


def test_decoding_handles_null_arrays_and_null_ids(spark, vocabulary):
    df = make_df(spark, "ids array<int>", [(None,), ([64, None, 65],)])
    assert [
        row[0] for row in df.select(decode_tokens("ids", vocabulary)).collect()
    ] == [None, "ab"]


def test_query_returns_expected_digests(spark, data_dir, tokenizer):
    actual = collect_by_id(token_round_trip(spark, data_dir))
    for doc_id, text in (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
