"""Parse pages of JSON records into a flat, typed table.

A page is a row whose ``body`` is a valid JSON array. Records that all fit one struct type are
parsed directly into it. Others fall back to Spark's variant type, which is slower but accepts any
JSON.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    parse_json,
    posexplode,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shopmill.functions.columns import make_names_unique
from shopmill.functions.json_text import quote_numbers
from shopmill.operators.json_census import NUMBER_KINDS, schema_paths
from shopmill.session import allow_duplicate_json_keys

_PLAIN_KEY_PATTERN = re.compile(r"\w+", re.ASCII)
_CONTAINER_KINDS = frozenset({"object", "array"})
_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


@dataclass(frozen=True)
class RecordField:
    """A column of the flattened table and its key path in the source record."""

    keys: tuple[str, ...]
    data_type: DataType
    # The JSON kinds observed at the path, if known.
    kinds: frozenset[str] = frozenset()
    # Whether objects at the path are stored too, because not all of their members have a column.
    holds_objects: bool = False

    @property
    def path(self) -> str:
        return ".".join(self.keys)

    @property
    def spells_numbers(self) -> bool:
        return self.data_type == StringType() and bool(
            self.keys and self.kinds & NUMBER_KINDS
        )


@dataclass(frozen=True)
class RecordLayout:
    """The fields of the flattened table, and the struct type that fits all records, if any."""

    fields: list[RecordField]
    struct: StructType | None = None


def declared_layout(types: Mapping[str, str]) -> RecordLayout:
    """Build a layout from dotted paths and DDL types, such as ``{"product.id": "bigint"}``."""
    return RecordLayout(
        [
            RecordField(tuple(path.split(".")), DataType.fromDDL(ddl))
            for path, ddl in types.items()
        ]
    )


def derive_layout(
    pages: DataFrame, text_paths: Collection[str] = (), typed_paths: int = 4096
) -> RecordLayout:
    """Infer a layout that covers every value of every record, including rare keys.

    Objects are flattened; arrays are kept intact, with typed elements. A path becomes a string if
    its kinds are mixed, if no numeric type represents all of its integers exactly, or if it is in
    ``text_paths``.

    Records with dynamic keys can have more paths than a table can have columns. Beyond
    ``typed_paths``, the arrays and objects containing the remaining paths are stored as JSON
    strings.
    """
    root = _Shape()
    for keys, kinds, has_more in schema_paths(pages, typed_paths):
        shape = reduce(lambda parent, key: parent.children[key], keys, root)
        is_text = None not in keys and ".".join(keys) in text_paths
        shape.kinds |= {*kinds, "string"} if is_text else {*kinds}
        shape.has_more = has_more

    fields = list(root.fields(()))
    fits_struct = (
        root.kinds == {"object"} and fields and root.is_regular(_keys_to_quote(fields))
    )
    return RecordLayout(fields, root.data_type(root.kinds) if fits_struct else None)


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``body`` into rows of the other page columns, zero-based ``pos`` and ``record``."""
    allow_duplicate_json_keys(pages.sparkSession)
    elements = pages.sparkSession.tvf.variant_explode(col("body").outer())
    exploded = pages.withColumn("body", parse_json("body")).lateralJoin(elements)
    passthrough_columns = [name for name in pages.columns if name != "body"]
    return exploded.select(*passthrough_columns, "pos", col("value").alias("record"))


def parse_records(pages: DataFrame, layout: RecordLayout | None = None) -> DataFrame:
    """Return one row per record: the page's other columns, ``pos`` and a dotted column per field.

    If ``layout`` is omitted, it is inferred from all records in an extra pass. Missing keys become
    null. Numbers in an inferred string column keep their original formatting. Spark column names
    are case-insensitive, so a path that collides with another column gets a trailing underscore.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    layout = layout or derive_layout(pages)
    quoted_keys = sorted(_keys_to_quote(layout.fields))
    quoted = reduce(quote_numbers, quoted_keys, col("body"))

    if layout.struct is not None:
        elements = posexplode(
            from_json(quoted, ArrayType(layout.struct), {"mode": "FAILFAST"})
        )
        records, extract = (
            pages.select("*", elements.alias("pos", "record")),
            _extract_from_struct,
        )
    elif quoted_keys:
        # Quoting affects every key with that name, so read all other values from the original body.
        record_pairs = arrays_zip(
            *(parse_json(body).cast(_LIST) for body in (col("body"), quoted))
        )
        zipped = pages.select("*", posexplode(record_pairs).alias("pos", "record"))
        variant_columns = {"quoted": col("record")["1"], "record": col("record")["0"]}
        records, extract = zipped.withColumns(variant_columns), _extract_from_variant
    else:
        records, extract = explode_records(pages), _extract_from_variant

    passthrough_columns = [*(name for name in pages.columns if name != "body"), "pos"]
    names = _column_names(layout.fields, passthrough_columns)
    return records.select(
        *passthrough_columns, *(extract(f).alias(names[f]) for f in layout.fields)
    )


@dataclass
class _Shape:
    """A schema tree node with one path's kinds and children. Array elements are under ``None``."""

    kinds: frozenset[str] = frozenset()
    children: dict = field(default_factory=lambda: defaultdict(_Shape))
    # Whether some child paths were omitted from the tree.
    has_more: bool = False

    def members(self) -> list[tuple[str, "_Shape"]]:
        return sorted(
            (key, child) for key, child in self.children.items() if key is not None
        )

    def is_complete(self) -> bool:
        return not self.has_more and all(
            child.is_complete() for child in self.children.values()
        )

    def fields(self, keys: tuple[str, ...]) -> Iterator[RecordField]:
        if self.has_more:
            yield RecordField(keys, StringType(), self.kinds, holds_objects=True)
        elif keys and (value_kinds := self.kinds - {"object"}):
            yield RecordField(keys, self.data_type(value_kinds), self.kinds)
        for key, child in self.members():
            yield from child.fields((*keys, key))

    def is_regular(self, quoted_keys: set[str]) -> bool:
        """Return whether ``from_json`` can parse this subtree without data loss."""
        needs_struct = self.members() or self.kinds > {"object"} or self.has_more
        if needs_struct and not isinstance(self.data_type(self.kinds), StructType):
            return False
        # Numbers are quoted by key name, which also affects numeric fields with the same key.
        return all(
            child.is_regular(quoted_keys)
            and not (
                key in quoted_keys and child.data_type(child.kinds) != StringType()
            )
            for key, child in list(self.children.items())
        )

    def data_type(self, kinds: frozenset[str]) -> DataType:
        """Return the narrowest type for these kinds, falling back to a JSON string."""
        if kinds == {"boolean"}:
            return BooleanType()
        if kinds and kinds <= {"integer", "long"}:
            return LongType()
        if kinds and kinds <= {"integer", "number"}:
            return DoubleType()
        if not self.is_complete():
            return StringType()
        if kinds == {"array"}:
            element_shape = self.children[None]
            element_type = element_shape.data_type(element_shape.kinds)
            if (
                element_type != StringType()
                or not element_shape.kinds & _CONTAINER_KINDS
            ):
                return ArrayType(element_type)
        members = self.members()
        if kinds == {"object"} and 0 < len(members) == len(
            {key.lower() for key, _ in members}
        ):
            return StructType(
                [StructField(k, v.data_type(v.kinds)) for k, v in members]
            )
        return StringType()


def _column_names(
    fields: list[RecordField], reserved: list[str]
) -> dict[RecordField, str]:
    """Assign unique column names. On a collision, lowercase and deeper paths take priority."""
    ordered = sorted(fields, key=lambda f: (f.path, len(f.keys)), reverse=True)
    names = make_names_unique([*reserved, *(f.path for f in ordered)])
    return dict(zip(ordered, names[len(reserved) :], strict=True))


def _keys_to_quote(fields: list[RecordField]) -> set[str]:
    """Return the leaf keys of string fields that contain numbers."""
    return {f.keys[-1] for f in fields if f.spells_numbers}


def _extract_from_struct(found: RecordField) -> Column:
    return reduce(lambda value, key: value[key], found.keys, col("record"))


def _extract_from_variant(found: RecordField) -> Column:
    source = "quoted" if found.spells_numbers else "record"
    if not found.kinds & _CONTAINER_KINDS and not isinstance(
        found.data_type, ArrayType
    ):
        return _value_at(source, found.keys, found.data_type.simpleString())

    raw_value = _value_at("record", found.keys, "variant")
    value = raw_value.try_cast(found.data_type)
    is_object = raw_value.try_cast(_OBJECT).isNotNull()
    if found.spells_numbers:
        is_container = is_object | raw_value.try_cast(_LIST).isNotNull()
        value = when(is_container, value).otherwise(
            _value_at(source, found.keys, "string")
        )
    if "object" in found.kinds and not found.holds_objects:
        # Null out objects, since their members are flattened into separate columns.
        value = when(~is_object, value)
    return value


def _value_at(variant_column: str, keys: tuple[str, ...], type_name: str) -> Column:
    if all(_PLAIN_KEY_PATTERN.fullmatch(key) for key in keys):
        return try_variant_get(variant_column, ".".join(["$", *keys]), type_name)
    value = reduce(
        lambda parent, key: parent.try_cast(_OBJECT)[key], keys, col(variant_column)
    )
    return value.try_cast(type_name)
