"""Linear-time byte-level BPE that uses backtracking instead of replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text alone yields the same two tokens (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). The encoder tries the longest token at each position, falls back to
shorter ones until one is compatible, and backtracks from dead ends, which it never revisits.
"""

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shopmill.llm.tasks import repartition_if_small, map_rows, per_row, sanitize_text

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization splits text into pieces. Tokens never cross a piece boundary.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_LATIN = re.compile(r"[\x00-\xff]*+")
# Letters and numbers added after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
# Bytes that map to themselves in tokenizer files. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_PIECE_LENGTH = 40
_TOKEN_IDS_PER_BATCH = 2**18
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Merges are (left, right, merged) ids."""

    data: np.ndarray
    offsets: np.ndarray
    merges: np.ndarray
    specials: Mapping[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        is_plain = pretokenizer.get("type") == "ByteLevel" and not pretokenizer.get(
            "add_prefix_space"
        )
        if not is_plain or config["normalizer"] or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        ids = model["vocab"]
        specials = {t["content"]: t["id"] for t in config["added_tokens"]}
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
        )
        tokens = {i: text.encode() for text, i in specials.items()}
        for text, i in ids.items():
            if i not in tokens:
                tokens[i] = text.translate(unicode_to_byte).encode("latin-1")
        token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            np.frombuffer(b"".join(token_bytes), np.uint8),
            np.cumsum([0, *map(len, token_bytes)]),
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3),
            specials,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)].astype(
            np.int32, copy=False
        )
        chunks = []
        for start in range(0, len(valid_ids), _TOKEN_IDS_PER_BATCH):
            batch = valid_ids[start : start + _TOKEN_IDS_PER_BATCH]
            ends = self.offsets.take(batch + 1)
            lengths = ends - self.offsets.take(batch)
            output_ends = lengths.cumsum()
            byte_indices = np.repeat(ends - output_ends, lengths) + np.arange(
                output_ends[-1]
            )
            chunks.append(self.data.take(byte_indices).tobytes())
        return b"".join(chunks).decode(errors="replace")


class Encoder:
    """BPE encoder. Lookup tables are built lazily, so it is cheap to serialize to executors."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        unicode_classes = {
            name: f"[{pattern}--[{_NEWER_UNICODE_RANGES}]]"
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        self._any_pieces = regex.compile(
            _PRETOKENIZER_PATTERN.format_map(unicode_classes), regex.V1
        )
        # The standard library's re module is much faster, but needs explicit character classes.
        latin_chars = bytes(range(256)).decode("latin-1")
        latin_classes = {
            name: "".join(regex.findall(pattern, latin_chars))
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        self._latin_pieces = re.compile(_PRETOKENIZER_PATTERN.format_map(latin_classes))
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _piece_ids(self) -> Mapping[str, bytes]:
        encode = _BacktrackingEncoder(self._vocabulary).encode
        return _BoundedCache(
            encode, lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special-token strings in the text map to their special ids."""
        packed_ids = []
        pattern = self._latin_pieces if _LATIN.fullmatch(text) else self._any_pieces
        for index, segment in enumerate(self._specials.split(text)):
            if index % 2:
                packed_ids.append(_pack_ids([self._vocabulary.specials[segment]]))
            else:
                packed_ids.extend(
                    map(self._piece_ids.__getitem__, pattern.findall(segment))
                )
        return np.frombuffer(b"".join(packed_ids), np.int32)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, regardless of id. Null text has no tokens."""
    encoder = Encoder(vocabulary)
    # As a UDF, the encoder would be re-evaluated for each Python UDF applied to its output.
    return map_rows(
        repartition_if_small(documents).select(
            col("doc_id").cast("long"), sanitize_text("text")
        ),
        lambda rows: ((doc_id, encoder.encode(text)) for doc_id, text in rows),
        "doc_id long, token_ids array<int>",
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array returns null, and null ids are skipped."""
    return per_row(
        lambda ids: None if ids is None else vocabulary.decode(ids), "string"
    )(token_ids)


class _MergeTable:
    """Maps each token to the merge that produced it, for checking token pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        byte_tokens = np.flatnonzero(np.diff(vocabulary.offsets) == 1).tolist()
        self._origins = {token: (_NO_TOKEN, token, token) for token in byte_tokens}
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if merged in self._origins or not {left, right} <= self._origins.keys():
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            self._ranks[left, right] = rank
            self._origins[merged] = rank, left, right

    def reachable(self) -> set[int]:
        """Return the tokens that re-encode to themselves. Only these can appear in an encoding."""
        tokens = set()
        for token, (rank, left, right) in self._origins.items():
            if rank == _NO_TOKEN or (
                {left, right} <= tokens and self.stay_apart(left, right, rank)
            ):
                tokens.add(token)
        return tokens

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes both tokens' merges in reverse rank order, checking that no merge across the token
        boundary would have applied first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank == _NO_TOKEN:
                return True
            else:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie here.
                right, rank_limit = right_head, right_rank + 1
        return False


class _BacktrackingEncoder:
    def __init__(self, vocabulary: Vocabulary):
        merge_table = _MergeTable(vocabulary)
        self._compatible = _BoundedCache(lambda pair: merge_table.stay_apart(*pair))
        self._lengths = np.diff(vocabulary.offsets).tolist()

        # The Aho-Corasick automaton expects strings, so bytes are represented as Latin-1 text.
        data = vocabulary.data.tobytes().decode("latin-1")
        offsets = vocabulary.offsets.tolist()
        text_to_id = {
            data[offsets[token] : offsets[token + 1]]: token
            for token in merge_table.reachable()
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = {}
        for text, token in text_to_id.items():
            self._automaton.add_word(text, token)
            prefix = text[:-1]
            while prefix and prefix not in text_to_id:
                prefix = prefix[:-1]
            self._shorter[token] = text_to_id.get(prefix, _NO_TOKEN)
        self._automaton.make_automaton()

    def encode(self, piece: str) -> bytes:
        """Encode one pre-tokenized piece and return its token ids packed as bytes."""
        data = piece.encode().decode("latin-1")
        lengths = self._lengths
        compatible = self._compatible
        longest_match = [_NO_TOKEN] * (len(data) + 1)
        for end_index, token in self._automaton.iter(data):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(data):
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= lengths[tokens[-1]]
                token = self._shorter[tokens.pop()]
            elif position + lengths[token] in dead_ends or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = self._shorter[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
        return _pack_ids(tokens)


class _BoundedCache(dict):
    """A cache that computes missing values on lookup and evicts all entries when full."""

    def __init__(self, compute: Callable, should_cache: Callable[..., bool] = bool):
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute(key)
        if self._worth_keeping(key):
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()
