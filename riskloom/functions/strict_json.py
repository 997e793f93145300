"""Strict JSON parsing without implicit type coercion.

``from_json`` with a regular schema is too permissive to enforce an event contract: it coerces the
number 417 to the user id "417", accepts the string "NaN" as an amount and ignores text after the
closing brace. This module parses fields as variants and casts each only if its JSON type matches.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_text__"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def with_json_object(
    df: DataFrame, name: str, text: Column, fields: Iterable[str]
) -> DataFrame:
    """Parse ``text`` into a struct column ``name`` with the requested ``fields`` as variants.

    The struct is null unless the whole text is exactly one JSON object. An absent field is SQL
    null, and a field set to JSON null is a variant null.
    """
    variant_fields = [StructField(field, VariantType()) for field in fields]
    element_schema = StructType(
        [*variant_fields, StructField(_END_SENTINEL, StringType())]
    )
    # The parser only reaches the appended sentinel if the object has no trailing content. The
    # input cannot forge the sentinel, as it would have to contain its own digest.
    sentinel = F.md5(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )
    elements = F.from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)
    # Wrap in a generator so the JSON is parsed once rather than in every downstream filter.
    parsed = df.withColumn(name, F.explode_outer(F.array(elements)))
    is_single_value = (F.size(name) == 2) & (F.get(name, 1)[_END_SENTINEL] == sentinel)
    return parsed.withColumn(name, F.when(is_single_value, F.get(name, 0)))


def is_missing(field: str) -> Column:
    """Return whether a field is absent or JSON null."""
    return F.expr(f"{field} IS NULL OR is_variant_null({field})")


def strict_cast(field: str, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is missing or has the wrong JSON type."""
    cast_sql = f"try_cast({field} AS {data_type.simpleString()})"
    return F.expr(f"CASE WHEN {_type_check_sql(field, data_type)} THEN {cast_sql} END")


def parse_lenient_number(field: str) -> Column:
    """Parse a JSON number or numeric string as a double, returning null for anything else."""
    numeric_string = F.regexp_substr(
        strict_cast(field, StringType()), F.lit(_JSON_NUMBER)
    )
    return F.coalesce(
        strict_cast(field, DoubleType()), numeric_string.try_cast("double")
    )


def _type_check_sql(field: str, data_type: DataType) -> str:
    actual_type = f"schema_of_variant({field})"
    match data_type:
        case StringType() | BooleanType() | LongType():
            return f"{actual_type} = '{data_type.simpleString().upper()}'"
        case DoubleType():
            return f"substring_index({actual_type}, '(', 1) IN ('DECIMAL', 'BIGINT', 'DOUBLE')"
        case MapType(valueType=value_type):
            values = f"map_values(try_cast({field} AS map<string,variant>))"
            return f"forall({values}, item -> {_type_check_sql('item', value_type)})"
    raise TypeError(f"no JSON type corresponds to {data_type.simpleString()}")
