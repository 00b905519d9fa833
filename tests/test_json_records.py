"""Tests for classifying JSON response bodies and flattening their records into tables."""

import json
import tracemalloc
from dataclasses import replace
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, parse_json

from shopmill.functions.json_text import (
    canonical_json,
    is_empty_value,
    strict_array_length,
)
from shopmill.operators.json_census import _tally_batch, path_kinds
from shopmill.operators.json_records import (
    declared_layout,
    derive_layout,
    parse_records,
)
from shopmill.operators.reshape import conform
from shopmill.sources.workspace import materialize
from tests.support import make_df, physical_plan, collect_sorted_rows


def make_pages(spark, *bodies):
    texts = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return make_df(spark, "page int, body string", enumerate(texts, start=1))


def evaluate(spark, column_fn, texts) -> list:
    results = make_pages(spark, *texts).select("page", column_fn(col("body")))
    return [value for _, value in collect_sorted_rows(results)]


def parse_and_round_trip(pages, layout=None) -> dict[str, list]:
    """Parse the records, round-trip them through Parquet and return values by column name."""
    stored = materialize(parse_records(pages, layout))
    return stored.orderBy("page", "pos").drop("page", "pos").toArrow().to_pydict()


def test_strict_array_length_counts_top_level_elements(spark):
    texts = ["[]", " [1, null, [2, 3], {}]\n", '["]"]']
    assert evaluate(spark, strict_array_length, texts) == [0, 4, 1]


def test_strict_array_length_is_null_for_malformed_or_non_array_json(spark):
    # Synthetic invalid response bodies.
    texts = [
        *(
            "[1] trailing",
            "[1][2]",
            "[1]]",
            "[1]}",
            "[1],",
            '[1],"x":2',
            '[{"a":1}',
            "[1,]",
        ),
        *("[{'a':1}]", "[NaN]", "[01]", '["raw\ttab"]', '{"a":[1]}', '"[1]"', "", None),
    ]
    assert evaluate(spark, strict_array_length, texts) == [None] * len(texts)


def random_value(rng: Random, depth: int):
    scalars = [None, True, 0, -7, 2**40, 2.5, "", "12", 'q"\\é🍵']
    kind = rng.choice(["scalar", "list", "object", "object"]) if depth else "scalar"
    if kind == "scalar":
        return rng.choice(scalars)
    keys = rng.sample(["a", "b", "c d"], rng.randint(0, 3))
    values = {key: random_value(rng, depth - 1) for key in keys}
    return values if kind == "object" else list(values.values())


def test_strict_array_length_matches_python_json_on_fuzzed_bodies(spark):
    """Compare with json.loads on synthetic bodies that are randomly truncated or corrupted."""
    rng, texts = Random(0), []
    for _ in range(5000):
        text = json.dumps([random_value(rng, 3) for _ in range(rng.randint(0, 2))])
        offset = rng.randint(0, len(text))
        noise = rng.choice(["", *"[]{},:\"'\\ 0e\n"])
        texts.append(
            text[:offset] + noise + rng.choice(["", text[offset:], text[offset + 1 :]])
        )

    def expected_length(text: str) -> int | None:
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    lengths = evaluate(spark, strict_array_length, texts)
    assert [
        text
        for text, n in zip(texts, lengths, strict=True)
        if n != expected_length(text)
    ] == []


def test_detects_empty_json_values(spark):
    empty = ["[]", " [ ]\n", "{ }", "null", '""', "0", "-0.0", "false"]
    others = ["", " ", '" "', "1", "00", "true", "[0]", "[]x", "NULL"]
    assert evaluate(spark, is_empty_value, empty + others) == [True] * 8 + [False] * 9


def test_every_populated_path_gets_a_typed_column(spark):
    pages = make_pages(
        spark,
        [{"p": {"id": 2**60, "size": 1, "never": None, "hollow": {}}}, 7, None],
        [{"p": {"size": 1.5, "deep": {"er": {"rare": True}}}}],
    )
    assert parse_and_round_trip(pages) == {
        "p.deep.er.rare": [None, None, None, True],
        "p.id": [2**60, None, None, None],
        "p.size": [1.0, None, None, 1.5],
    }


def test_arrays_stay_nested_with_merged_element_schema(spark):
    pages = make_pages(
        spark, [{"a": [{"x": 1}, None], "b": []}, {"a": [{"y": {"z": ["deep"]}}]}]
    )
    assert parse_and_round_trip(pages) == {
        "a": [[{"x": 1, "y": None}, None], [{"x": None, "y": {"z": ["deep"]}}]],
        "b": [[], None],
    }


def test_arrays_without_inferable_type_fall_back_to_json_strings(spark):
    records = [
        {"mixed": [1, {"a": 2}], "hollow": [{}], "either": [1]},
        {"either": "text"},
    ]
    assert parse_and_round_trip(make_pages(spark, records)) == {
        "either": ["[1]", "text"],
        "hollow": ["[{}]", None],
        "mixed": ['[1,{"a":2}]', None],
    }


def test_string_columns_preserve_number_formatting(spark):
    body = r"""[{"price": 12.90, "note": "\"price\": 1.50", "parts": [{"price": 2.50}]},
        {"pr\u0069ce" : -1E3}, {"price": 12345678901234567890.10}]"""
    pages = make_pages(spark, body)
    assert parse_and_round_trip(pages, derive_layout(pages, text_paths=["price"])) == {
        "note": ['"price": 1.50', None, None],
        "parts": [[{"price": 2.5}], None, None],
        "price": ["12.90", "-1E3", "12345678901234567890.10"],
    }


def test_struct_and_variant_parsing_agree_on_regular_records(spark):
    body = r"""[{"p": {"price": 1.50, "n": 1, "m": [1, "x"], "hollow": {}, "a b": [{"é": true}]}},
        {"p": {"pr\u0069ce": "free", "n": 2.5, "m": null, "either": false}}, {"p": null}, null,
        {"p": {"either": [2]}}]"""
    pages = make_pages(spark, body)
    layout = derive_layout(pages)
    assert layout.struct is not None
    assert parse_and_round_trip(pages, layout)["p.price"] == [
        "1.50",
        "free",
        None,
        None,
        None,
    ]
    assert parse_and_round_trip(pages, layout) == parse_and_round_trip(
        pages, replace(layout, struct=None)
    )


def test_path_with_object_and_scalar_values_gets_both_columns(spark):
    pages = make_pages(spark, [{"address": {"city": "A"}}, {"address": "unknown"}])
    assert parse_and_round_trip(pages) == {
        "address": [None, "unknown"],
        "address.city": ["A", None],
    }
    assert parse_and_round_trip(make_pages(spark, [{"a": {}}, {"a": "x"}])) == {
        "a": [None, "x"]
    }


def test_colliding_and_special_character_keys_preserve_values(spark):
    record = {
        "Name": 1,
        "name": 2,
        "page": 3,
        "a.b": 4,
        "a": {"b": 5},
        "": 6,
        'it\'s "`ñ`"': 7,
    }
    columns = parse_and_round_trip(make_pages(spark, [record]))
    assert columns == {
        "Name_": [1],
        "name": [2],
        "page_": [3],
        "a.b_": [4],
        "a.b": [5],
        "_": [6],
        'it\'s "`ñ`"': [7],
    }


def flatten_leaves(value, path: str = "") -> dict:
    if isinstance(value, dict):
        return {
            p: v
            for key in value
            for p, v in flatten_leaves(value[key], f"{path}.{key}").items()
        }
    return {path[1:]: value} if path and value is not None else {}


def holds(stored, sent) -> bool:
    """Compare stored and source values, decoding JSON strings and treating missing keys as null."""
    if isinstance(stored, str) and not isinstance(sent, str):
        return holds(json.loads(stored), sent)
    if isinstance(stored, dict) and isinstance(sent, dict):
        return all(holds(stored.get(key), sent.get(key)) for key in {*stored, *sent})
    if isinstance(stored, list) and isinstance(sent, list):
        return len(stored) == len(sent) and all(map(holds, stored, sent))
    return stored == sent


@pytest.mark.parametrize("seed", range(40, 52))
def test_random_records_round_trip_without_data_loss(spark, seed):
    rng = Random(seed)
    num_records = seed % 4 + 1
    records = [
        {"x": random_value(rng, 4), "y": random_value(rng, 2)}
        for _ in range(num_records)
    ]
    columns = parse_and_round_trip(make_pages(spark, records))
    expected = [flatten_leaves(record) for record in records]
    assert set(columns) == set().union(*expected)
    for name, stored in columns.items():
        assert holds(stored, [values.get(name) for values in expected])


def test_declared_layout_parses_without_python_udf(spark):
    pages = make_pages(spark, [{"p": {"id": "12", "other": 1}}, {"p": {"id": "x"}}])
    layout = declared_layout({"p.id": "bigint", "p.absent": "string"})
    assert parse_and_round_trip(pages, layout) == {
        "p.id": [12, None],
        "p.absent": [None, None],
    }
    assert "Arrow" not in physical_plan(parse_records(pages, layout))


def test_array_with_dynamic_keys_is_stored_as_json_while_others_stay_typed(spark):
    variants = [{f"sku{n}": n for n in range(20_001)}]
    records = [
        {"p": {"id": 1, "variants": variants}},
        {"p": {"id": 2, "tags": [{"n": 3}]}},
    ]
    columns = parse_and_round_trip(make_pages(spark, records))
    assert json.loads(columns.pop("p.variants")[0]) == variants
    assert columns == {"p.id": [1, 2], "p.tags": [None, [{"n": 3}]]}


def test_object_with_dynamic_keys_preserves_common_columns_and_all_values(spark):
    wide_object = {"id": 1, **{f"sku{n}": n for n in range(50)}}
    pages = make_pages(spark, [{"p": wide_object}, {"p": {"id": 2}}])
    columns = parse_and_round_trip(pages, derive_layout(pages, typed_paths=5))
    assert columns["p.id"] == [1, 2] and len(columns) <= 5
    assert [json.loads(text) for text in columns["p"]] == [wide_object, {"id": 2}]


def test_large_integers_keep_precision_when_mixed_with_floats(spark):
    ids = ["9007199254740993", "7.0", "1e3", "123456789012345678901234567890"]
    body = (
        "[" + ",".join(f'{{"id": {n}, "lines": [{{"ref": {n}}}]}}' for n in ids) + "]"
    )
    records = materialize(parse_records(make_pages(spark, body))).orderBy("pos")
    assert [row.id for row in records.collect()] == ids

    typed_df = conform(
        records, {"id": "bigint", "lines": "array<struct<ref: bigint, qty: int>>"}
    )
    actual = [(row.id, *row.lines[0]) for row in typed_df.collect()]
    assert actual == [(n, n, None) for n in (9007199254740993, 7, 1000, None)]


def test_text_path_does_not_affect_nested_keys_with_same_name(spark):
    body = '[{"price": 1.50, "extra": [{"price": 3}, 7]}, {"price": [{"price": 4}]}]'
    pages = make_pages(spark, body)
    assert parse_and_round_trip(pages, derive_layout(pages, text_paths=["price"])) == {
        "extra": ['[{"price":3},7]', None],
        "price": ["1.50", '[{"price":4}]'],
    }


def test_canonical_json_matches_iff_values_are_equal(spark):
    equivalence_classes = [
        ["[1e3]", "[1000]", "[1000.00]", "[10E+2]"],
        ['{"a":1e21,"b":"x\\"1.0"}', '{"b":"x\\"1.0","a":1000000000000000000000}'],
        ["[1290e-2]", "[12.90]"],
        ["[1e-7]", "[0.0000001]"],
        ["[-0e0]", "[0]"],
        ['["1000.0"]'],
        ['["1000"]'],
        ["[9007199254740993,1e0]"],
        ["[9007199254740992,1e0]"],
    ]
    texts = [
        text for representations in equivalence_classes for text in representations
    ]
    canonical = evaluate(spark, lambda body: canonical_json(parse_json(body)), texts)
    assert [len(list(group)) for _, group in groupby(canonical)] == list(
        map(len, equivalence_classes)
    )


def test_path_kinds_counts_records_without_traversing_arrays(spark):
    pages = make_pages(
        spark, [{"a": {"b": 1, "B": None}}, {"a": {"b": 2.5}}], [{"a": [{"b": "1"}]}]
    )
    expected = [("a", "array", 1), ("a.B", "null", 1), ("a.b", "number", 2)]
    assert collect_sorted_rows(path_kinds(pages)) == expected


def test_json_profiling_decodes_one_page_at_a_time():
    body = json.dumps(
        [{"name": "\N{WRAPPED PRESENT}" + "x" * 10_000}], ensure_ascii=False
    )
    batch = pa.record_batch({"shop_id": [1, None] * 200, "body": [body] * 400})
    tracemalloc.start()
    try:
        path_counts = _tally_batch(batch, ["shop_id"], enter_lists=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 4
    assert collect_sorted_rows(pa.table(path_counts)) == [
        (shop_id, keys, kind, 200)
        for shop_id in (None, 1)
        for keys, kind in [(["name"], "string"), ([], "object")]
    ]
