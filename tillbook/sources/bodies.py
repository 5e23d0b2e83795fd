"""Strict JSON parsing: a body either matches its schema entirely or yields only nulls.

By default, `from_json` returns partial results for malformed input, ignores anything after the
first object, coerces any value to a string, and parses strings such as "1,5" as numbers.
"""

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillbook.functions.text import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}


def parse_json_body(
    df: DataFrame, schema: str, body: Column | str = "body"
) -> DataFrame:
    """Add a JSON body's top-level fields as columns, all null unless the body matches `schema`.

    The body is parsed as the first element of an array whose second element is a sentinel holding
    the body's hash (`_seal`). Trailing content either makes the array invalid or displaces the
    sentinel. Unpacking through a generator (`explode`) stops the optimizer from repeating the
    parse in each filter on the new columns.
    """
    body = as_column(body)
    struct_type = StructType.fromDDL(schema)
    body_hash = xxhash64(body)
    wrapped_json = concat(
        lit('{"parts":['), body, lit(',{"_seal":'), body_hash.cast("string"), lit("}]}")
    )
    wrapper_schema = f"parts array<struct<{schema}, _seal bigint>>, _unreadable string"
    parse_result = struct(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS).alias("parsed"),
        when(~_has_type_mismatch(body, struct_type), body_hash).alias("seal"),
    )
    parts = col("_reading.parsed.parts")
    sentinel_matches = get(parts, 1)["_seal"] == col("_reading.seal")
    fields = when(
        sentinel_matches & isnull("_reading.parsed._unreadable"), get(parts, 0)
    )
    return (
        df.withColumn("_reading", explode(array(parse_result)))
        .withColumns({name: fields[name] for name in struct_type.names})
        .drop("_reading")
    )


def _has_type_mismatch(body: Column, schema: StructType) -> Column:
    """Check whether a numeric field holds a string, or vice versa. The result is never null.

    A regex pre-check rules out nearly all bodies. It ignores nesting, so the bodies it flags are
    parsed again to confirm the mismatch.
    """
    fields = list(_iter_leaf_fields(schema))
    string_names = (
        "|".join(field.name for field in fields if field.dataType == StringType())
        or "(?!)"
    )
    numeric_names = (
        "|".join(field.name for field in fields if field.dataType != StringType())
        or "(?!)"
    )
    mismatch_pattern = rf'"(?:(?:{string_names})"\s*+:\s*+[^"n]|(?:{numeric_names})"\s*+:\s*+"|\w*+\\u00[4-7])'
    variant_body = from_json(body, _to_variant_schema(schema))
    return when(
        body.rlike(mismatch_pattern), _is_variant_type_mismatch(variant_body, schema)
    ).eqNullSafe(True)


def _iter_leaf_fields(schema: StructType) -> Iterator[StructField]:
    for field in schema:
        inner_type = getattr(field.dataType, "elementType", field.dataType)
        yield from (
            _iter_leaf_fields(inner_type)
            if isinstance(inner_type, StructType)
            else [field]
        )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with a variant, so that parsed values keep their JSON type."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_variant_schema(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType()


def _is_variant_type_mismatch(value: Column, expected_type: DataType) -> Column:
    match expected_type:
        case StructType():
            return reduce(
                or_,
                (
                    _is_variant_type_mismatch(value[field.name], field.dataType)
                    for field in expected_type
                ),
            )
        case ArrayType():
            return exists(
                value,
                lambda element: _is_variant_type_mismatch(
                    element, expected_type.elementType
                ),
            )
    actual_type = schema_of_variant(value)
    return (actual_type != "VOID") & (
        (actual_type == "STRING") != lit(expected_type == StringType())
    )
