"""Strict JSON parsing, and JSON serialisation that preserves null fields.

`from_json` ignores trailing content after the first value, parses decimals as doubles, and cannot
distinguish 7 from "7" in a string field. VARIANT preserves types but has a size limit. Instead, the
input is tagged with a random, unguessable sentinel and every field is parsed as a string.
"""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from jobledger.schemas import TEXT, build_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
}

_SENTINEL = f"x{uuid.uuid4().hex}"

# Group 2 is the next unquoted number that is not a short integer; group 1 is the text before it.
_NEXT_LONG_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,18}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)


def _escape_tolerant_pattern(characters: str) -> str:
    escapes = "|".join(f"{ord(character):04x}" for character in characters)
    return rf"(?:[{re.escape(characters)}]|\\u(?i:{escapes}))"


# Matches the opening quote of a string that starts like another JSON type or with an apostrophe.
_AMBIGUOUS_STRING = r'"(?<!\\")(?={}|{}"|{}")'.format(
    _escape_tolerant_pattern("{[-0123456789'"),
    *("".join(map(_escape_tolerant_pattern, literal)) for literal in ("true", "false")),
)


def parse_json_object(
    json_expr: str,
    schema: StructType | MapType,
    typed: bool = False,
    condition: str = "true",
) -> Column:
    """Parse the SQL expression `json_expr` using `schema`, whose leaf fields must all be strings.

    Returns null unless the input is exactly one complete JSON object that matches the schema and
    satisfies the SQL predicate `condition`, which refers to the object as `it`. Leaf fields accept
    values of any type and size: strings are unchanged, and other values become compact JSON with
    their original digits. If `typed` is set, read leaf fields with `json_type` and `json_value`.

    The result is a single-row generator and must be a top-level column in `select` or `withColumn`.
    Without the generator, Catalyst would duplicate the parsing in every filter on the result.
    """
    marked = F.regexp_replace(
        F.expr(json_expr), _NEXT_LONG_NUMBER, f'$1"{_SENTINEL}$2"'
    )
    if typed:
        marked = F.regexp_replace(marked, _AMBIGUOUS_STRING, f"\"'{_SENTINEL}")
    # The sentinel is the second array element only if the input is exactly one JSON value.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), marked, F.lit(f',{{"{_SENTINEL}":{{}}}}]}}')
    )
    element_type = (
        schema
        if isinstance(schema, MapType)
        else build_struct(schema, **{_SENTINEL: TEXT})
    )
    parsed = F.from_json(
        wrapped,
        build_struct(**{_SENTINEL: ArrayType(element_type)}, error=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_object(wrapper: Column) -> Column:
        elements = wrapper[_SENTINEL]
        is_valid = F.isnull(wrapper["error"]) & F.isnotnull(
            F.get(elements, 1)[_SENTINEL]
        )
        return F.when(is_valid, _strip_markers(F.get(elements, 0), schema))

    objects = F.transform(F.array(parsed), unwrap_object)
    return F.explode_outer(
        F.call_function("filter", objects, F.expr(f"it -> {condition}"))
    )


def _strip_markers(value: Column, data_type: DataType) -> Column:
    """Recursively remove sentinel markers from `value`, keeping a leaf's leading apostrophe."""
    if isinstance(data_type, StructType):
        fields = (
            _strip_markers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _strip_markers(item, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _strip_markers(item, data_type.elementType)
        )
    marker_pattern = f"""^('){_SENTINEL}|'{_SENTINEL}|"?{_SENTINEL}([^"]*)"?"""
    restored = F.regexp_replace(value, marker_pattern, "$1$2")
    return F.when(value.contains(_SENTINEL), restored).otherwise(value)


def json_type(leaf: str) -> str:
    """Return SQL for the JSON type of a typed leaf: string, number, boolean, array, object or null.

    A missing field is also reported as 'null'.
    """
    return f"""CASE WHEN {leaf} IS NULL THEN 'null' WHEN {leaf} IN ('true', 'false') THEN 'boolean'
                    WHEN startswith({leaf}, '[') THEN 'array'
                    WHEN startswith({leaf}, '{{') THEN 'object'
                    WHEN left({leaf}, 1) RLIKE '[-0-9]' THEN 'number' ELSE 'string' END"""


def json_value(leaf: str) -> str:
    """Return SQL for a typed leaf's text, without the apostrophe that marks an ambiguous string."""
    return f"if(startswith({leaf}, chr(39)), substr({leaf}, 2), {leaf})"


def to_json_line(*columns: Column | str) -> Column:
    """Serialise the columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
