"""Parsing of JSON documents returned by the API and stored in the raw zone.

A valid document is UTF-8 and contains a single object or an array of objects; each object is a
record. A syntax error invalidates the whole document, while a type mismatch only nulls that field.
Spark's reader doesn't distinguish the two, so fields that may have the wrong type are parsed as
variants and cast afterwards.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    from_json,
    is_valid_utf8,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from reelmart.functions.times import as_column
from reelmart.schemas import TEXT, struct_of

# Skips all fields, for when only the record count is needed.
EMPTY_SCHEMA = StructType()

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Random key that prevents a document from spoofing the envelope it is wrapped in for parsing.
SENTINEL = f"seal{uuid.uuid4().hex}"

# JSON type by a value's first character, after strings are prefixed with the marker. Anything else is a number.
STRING_MARKER = "s"
JSON_TYPES = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_json_object(text: Column | str) -> Column:
    """Check whether a document starts with an opening brace, ignoring leading whitespace."""
    return as_column(text).rlike(r"^\s*\{")


def parse_records(text: Column | str, record_type: DataType = EMPTY_SCHEMA) -> Column:
    """Parse a document into an array of records, or null if it is corrupt.

    If `record_type` is a struct, pass each element to `cast_fields` to get the declared types.
    """
    if isinstance(record_type, StructType):
        record_type = _lenient_schema(record_type)
    # `from_json` ignores trailing content. An envelope exposes it as a parse error or an extra member.
    is_object = is_json_object(text)
    prefix = f'{{"{SENTINEL}":{{"records":'
    suffix = f',"{SENTINEL}":[]}}}}'
    wrapped_json = when(
        is_object, concat(lit(f"{prefix}["), text, lit(f"]{suffix}"))
    ).otherwise(concat(lit(prefix), text, lit(suffix)))
    schema = struct_of(**{SENTINEL: MapType(TEXT, ArrayType(record_type))}, error=TEXT)
    envelope = from_json(
        when(is_valid_utf8(text), wrapped_json), schema, STRICT_JSON_OPTIONS
    )

    def unwrap(parsed: Column) -> Column:
        records = parsed[SENTINEL]["records"]
        is_valid = parsed["error"].isNull() & (
            map_keys(parsed[SENTINEL]) == lit(["records", SENTINEL])
        )
        return when(
            is_valid & forall(records, isnotnull) & ~(is_object & (size(records) > 1)),
            records,
        )

    return _evaluate_once(envelope, unwrap)


def split_json_records(document: Column | str) -> Column:
    """Split an already validated document into an array of JSON strings, one per record."""
    elements = from_json(document, ArrayType(TEXT))
    return when(is_json_object(document), array(document)).otherwise(elements)


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a parsed record's fields to their declared types. Fields with a mismatched JSON type become null."""
    return [
        _cast_or_null(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _lenient_schema(schema: StructType) -> StructType:
    """Build a schema that accepts any JSON value: strings for string and struct fields, variants for the rest."""
    text_types = (StringType, StructType)
    return struct_of(
        **{
            field.name: (
                TEXT if isinstance(field.dataType, text_types) else VariantType()
            )
            for field in schema
        }
    )


def _cast_or_null(value: Column, dtype: DataType) -> Column:
    if dtype == TEXT:
        return value
    if isinstance(dtype, StructType):
        return _evaluate_once(
            from_json(value, _lenient_schema(dtype)),
            lambda nested: struct(*cast_fields(nested, dtype)),
        )
    actual_type = schema_of_variant(value)
    is_compatible = (
        actual_type == "BOOLEAN"
        if dtype == BooleanType()
        else ~actual_type.isin("STRING", "BOOLEAN")
    )
    return when(is_compatible, value.try_cast(dtype.simpleString()))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so that Spark evaluates it only once."""
    return transform(array(value), func)[0]


def infer_field_types(record: Column | str) -> Column:
    """Return a JSON record's distinct (`field`, `json_type`) pairs, including one nested level as `parent.child`.

    `"1"` and `1` are indistinguishable when parsed as strings. Variants distinguish them but reject
    duplicate keys, so every string is prefixed with a marker instead.
    """

    def parse_entries(json_object: Column) -> Column:
        return map_entries(from_json(json_object, MapType(TEXT, TEXT)))

    def describe_field(*path_entries: Column) -> Column:
        names = [substr(entry["key"], lit(2)) for entry in path_entries]
        value = path_entries[-1]["value"]
        type_cases = [
            when(value.startswith(prefix), type_name)
            for prefix, type_name in JSON_TYPES.items()
        ]
        json_type = coalesce(when(value.isNull(), "null"), *type_cases, lit("number"))
        return struct(
            concat_ws(".", *names).alias("field"), json_type.alias("json_type")
        )

    def describe_with_children(parent: Column) -> Column:
        children = transform(
            parse_entries(parent["value"]), lambda child: describe_field(parent, child)
        )
        parent_field = array(describe_field(parent))
        return when(
            parent["value"].startswith("{"), concat(parent_field, children)
        ).otherwise(parent_field)

    marked_json = regexp_replace(
        record, r'"((?:[^"\\]++|\\.)*+")', f'"{STRING_MARKER}$1'
    )
    return array_distinct(
        flatten(transform(parse_entries(marked_json), describe_with_children))
    )
