"""Parse the JSON procedure list of a billing request.

A payload looks like ``[{"procedure_id": 7, "quantity": 2}, {"procedure_id": 12}]``. Payloads are
untrusted input, so malformed content must never fail the job.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

MAX_PROCEDURES = 3

# Fast path: most payloads contain only the two known fields, with small positive integers. A single
# typed parse handles those exactly, so only the remaining payloads need full validation.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_FAST_PATH_FIELD_PATTERN = (
    _WHITESPACE_PATTERN
    + '"(?:procedure_id|quantity)":'
    + _WHITESPACE_PATTERN
    + "[1-9][0-9]{0,8}"
    + _WHITESPACE_PATTERN
)
_FAST_PATH_ELEMENT_PATTERN = rf"{_WHITESPACE_PATTERN}\{{{_FAST_PATH_FIELD_PATTERN}(?:,{_FAST_PATH_FIELD_PATTERN})?\}}{_WHITESPACE_PATTERN}"
_FAST_PATH_PAYLOAD_PATTERN = (
    rf"\A\[{_FAST_PATH_ELEMENT_PATTERN}(?:,{_FAST_PATH_ELEMENT_PATTERN})*+\]\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPED_QUOTE_OR_BACKSLASH_PATTERN = r'\\(\\|"|u0022)'
_OVERLONG_DIGITS_PATTERN = "(0{40})0++|([1-9][0-9]{39})[0-9]++"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


@cache
def payload_lines(column: str) -> Column:
    """Parse a payload into an array of ``(procedure_id, quantity, bad_integer)`` structs.

    Returns null if the payload is not a JSON array. A missing or null quantity defaults to 1, and
    a non-object element is treated as missing both fields. A field that is present but is not an
    integer (quoted or unquoted) becomes null and sets ``bad_integer``.
    """
    payload = col(column)
    typed_elements = from_json(
        payload, "array<struct<procedure_id: bigint, quantity: int>>"
    )
    fast_path_lines = transform(typed_elements, _build_fast_path_line)
    validated_lines = transform(
        transform(_parse_json_array(payload), _parse_fields_as_strings),
        _build_validated_line,
    )
    return when(payload.rlike(_FAST_PATH_PAYLOAD_PATTERN), fast_path_lines).otherwise(
        validated_lines
    )


def payload_checks(lines_column: str) -> dict[str, Column]:
    """Return payload-level rejection reasons and their failure conditions, in priority order."""
    line_count = array_size(lines_column)
    return {
        "PAYLOAD_NOT_ARRAY": line_count.isNull(),
        "PAYLOAD_EMPTY": line_count == 0,
        "TOO_MANY_PROCEDURES": line_count > MAX_PROCEDURES,
    }


def _parse_json_array(payload: Column) -> Column:
    """Return each element as a string, or null unless ``payload`` is exactly one JSON array.

    Spark's parser ignores anything after the first value. To detect trailing content, a sentinel
    (a single double-quote character) is appended, which parses as the second value only if
    nothing else follows the array.

    Escaped quotes and backslashes are replaced with slashes first. No valid field name or value
    contains them, and without them the payload cannot forge the sentinel and a string element
    cannot be parsed as an object.

    Long digit sequences are truncated because the parser rejects numbers with over 1,000 digits.
    Truncation never changes a valid integer or makes an invalid value valid. The parser also
    rejects nesting deeper than about 1,000 levels.
    """
    sanitized = regexp_replace(payload, _ESCAPED_QUOTE_OR_BACKSLASH_PATTERN, r"\\/")
    sanitized = regexp_replace(sanitized, _OVERLONG_DIGITS_PATTERN, "$1$2")
    with_sentinel = concat(lit("["), sanitized, lit(r', ["\""]]'))
    parsed = from_json(with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS)

    def extract_before_sentinel(values: Column) -> Column:
        return when(get(values, 1) == lit(['"']), get(values, 0))

    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return transform(array(parsed), extract_before_sentinel)[0]


def _parse_fields_as_strings(element: Column) -> Column:
    """Parse an object's fields as strings, so ``"2"`` can be accepted and ``1.0`` rejected.

    A typed parse would lose that distinction.
    """
    fields = from_json(
        element, "procedure_id string, quantity string", _STRICT_JSON_OPTIONS
    )
    return when(element.startswith("{"), fields)


def _build_fast_path_line(fields: Column) -> Column:
    return _build_line_struct(
        fields["procedure_id"], coalesce(fields["quantity"], lit(1)), lit(False)
    )


def _build_validated_line(fields: Column) -> Column:
    raw_id = fields["procedure_id"]
    raw_quantity = fields["quantity"]
    procedure_id = _parse_strict_integer(raw_id, "bigint")
    quantity = _parse_strict_integer(coalesce(raw_quantity, lit("1")), "int")
    bad_integer = (raw_id.isNotNull() & procedure_id.isNull()) | quantity.isNull()
    return _build_line_struct(procedure_id, quantity, bad_integer)


def _parse_strict_integer(text: Column, sql_type: str) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def _build_line_struct(
    procedure_id: Column, quantity: Column, bad_integer: Column
) -> Column:
    return struct(
        procedure_id.alias("procedure_id"),
        quantity.alias("quantity"),
        bad_integer.alias("bad_integer"),
    )
