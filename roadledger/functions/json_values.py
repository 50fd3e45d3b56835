"""Strict JSON parsing under any session settings. Field names are case-sensitive, and bad input never fails a job.

Spark's parser ignores anything after the first value, and reads `"[1]"` and `[1]` as the same string. A random marker
works around both problems. Appended as a sentinel value, it verifies that the entire input was parsed. Prefixed to
strings that look like another JSON type, it preserves their type.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = f"s{secrets.token_hex(8)}"
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_AMBIGUOUS_STRING_START = (
    rf'"(?=[{{\[]|(?:true|false|{_NUMBER_PATTERN})"|\\u00(?:2[dD]|3[0-9]|[57][bB]))'
)


def json_elements(text: Column, field: str | None = None) -> Column:
    """Return the elements of a JSON array, each as JSON text or null; null if `text` is invalid or has no such array.

    If `field` is given, the array is read from that field of a top-level object.
    """
    array_type = ArrayType(StringType())
    document_type = StructType().add(field, array_type) if field else array_type
    sentinel = (
        f'{{"{field}":["{_STRING_MARKER}"]}}' if field else f'["{_STRING_MARKER}"]'
    )
    wrapped = concat(
        lit(f'{{"{_STRING_MARKER}":['),
        _mark_ambiguous_strings(text),
        lit(f",{sentinel}]}}"),
    )
    schema = (
        StructType()
        .add(_STRING_MARKER, ArrayType(document_type))
        .add("fault", StringType())
    )

    def extract_if_valid(parsed: Column) -> Column:
        arrays = parsed[_STRING_MARKER][field] if field else parsed[_STRING_MARKER]
        is_valid = parsed["fault"].isNull() & (
            get(arrays, 1) == array(lit(_STRING_MARKER))
        )
        return when(is_valid, transform(get(arrays, 0), _to_unmarked_json))

    return bind(
        from_json(
            wrapped,
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
        ),
        extract_if_valid,
    )


def json_fields(text: Column, schema: StructType) -> Column:
    """Parse a JSON object. A type mismatch in a numeric or boolean field, such as `"3"`, nulls only that field."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_field_types(record: Column) -> Column:
    """Return the `field_name` and `type` of each field of a JSON object, keeping the last of any duplicate keys.

    The types are `array`, `boolean`, `null`, `number`, `object` and `string`.
    """

    def describe_fields(entries: Column) -> Column:
        names = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(names, entry["key"]) == index + 1,
        )
        return transform(
            when(size(array_distinct(names)) == size(names), entries).otherwise(
                deduplicated
            ),
            lambda entry: struct(
                _strip_markers(entry["key"]).alias("field_name"),
                _infer_json_type(entry["value"]).alias("type"),
            ),
        )

    return bind(
        reverse(
            map_entries(
                from_json(
                    _mark_ambiguous_strings(record),
                    "map<string,string>",
                    _STRICT_JSON_OPTIONS,
                )
            )
        ),
        describe_fields,
    )


def json_text(record: Column, field: str, value: Column | None = None) -> Column:
    """Extract a field of a JSON record as JSON text, or `{}` if it is missing or null.

    If the record comes from `json_elements` and the field has already been read as a string, pass it as `value`.
    The record is then reparsed only if the field may hold a JSON string.
    """
    field_json = bind(
        json_fields(
            _mark_ambiguous_strings(record), StructType().add(field, StringType())
        )[field],
        _to_unmarked_json,
    )
    if value is not None:
        field_json = when(record.contains(f'"{field}":"'), field_json).otherwise(value)
    return coalesce(field_json, lit("{}"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def parse_once(parse_expr: Column) -> Column:
    """Wrap an expression in a generator. A plain projection would be re-evaluated in every filter that uses it."""
    return explode(array(parse_expr))


def _mark_ambiguous_strings(text: Column) -> Column:
    return regexp_replace(text, _AMBIGUOUS_STRING_START, f'"{_STRING_MARKER}')


def _strip_markers(text: Column) -> Column:
    return replace(text, lit(_STRING_MARKER))


def _infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value that was read as a string from marked JSON."""
    return (
        when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isNull(), "null")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(rf"\A{_NUMBER_PATTERN}\z"), "number")
        .otherwise("string")
    )


def _to_unmarked_json(value: Column) -> Column:
    unmarked = _strip_markers(value)
    quoted = regexp_extract(to_json(array(unmarked)), r"(?s)\[(.*)\]", 1)
    return when(_infer_json_type(value) == "string", quoted).otherwise(unmarked)
