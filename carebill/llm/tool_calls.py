"""Parsing, validation and dependency ordering of a chat turn's tool calls, plus canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from typing import Any

# An argument of the form {"$result": "<call id>"} references the result of another call.
RESULT_REFERENCE_KEY = "$result"

# Arguments nested deeper than this are treated as malformed.
MAX_DEPTH = 64

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Validated JSON Schema keywords, each mapped to (JSON type it applies to, validator).
_KEYWORD_VALIDATORS = {
    "type": (
        None,
        lambda value, names: any(
            _has_type(value, name) for name in _ensure_list(names)
        ),
    ),
    "enum": (
        None,
        lambda value, allowed: to_canonical_json(value)
        in map(_to_normalized_json, allowed),
    ),
    "const": (
        None,
        lambda value, expected: to_canonical_json(value)
        == _to_normalized_json(expected),
    ),
    "minimum": ("number", lambda value, minimum: value >= minimum),
    "maximum": ("number", lambda value, maximum: value <= maximum),
    "minLength": ("string", lambda value, min_length: len(value) >= min_length),
    "maxLength": ("string", lambda value, max_length: len(value) <= max_length),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, min_items: len(value) >= min_items),
    "maxItems": ("array", lambda value, max_items: len(value) <= max_items),
    "items": (
        "array",
        lambda value, schema: all(conforms_to_schema(item, schema) for item in value),
    ),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
_OTHER_KEYWORDS = {
    "properties",
    "additionalProperties",
    "title",
    "description",
    "default",
}

_CANONICAL_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


@dataclass(frozen=True)
class ToolCall:
    """A tool call with parsed arguments. Malformed arguments are kept as raw text."""

    id: str | None
    name: str | None
    arguments: Any
    needs: frozenset[str]
    problems: frozenset[str]

    @classmethod
    def checked(
        cls, raw_call: Mapping[str, str | None], tools: Mapping[str, Mapping]
    ) -> ToolCall:
        call_id = raw_call["id"]
        name = raw_call["name"]
        arguments = raw_call["arguments"]
        errors = {"MISSING_CALL_ID": call_id is None, "UNKNOWN_TOOL": name not in tools}
        try:
            parsed = parse(arguments)
            arguments, dependencies = parsed, frozenset(
                _iter_references(parsed, MAX_DEPTH)
            )
        except (TypeError, ValueError, RecursionError):
            errors["MALFORMED_ARGUMENTS"], dependencies = True, frozenset()
        else:
            errors["INVALID_ARGUMENTS"] = not conforms_to_schema(
                arguments, tools.get(name, True)
            )
        return cls(
            call_id,
            name,
            arguments,
            dependencies,
            frozenset(filter(errors.get, errors)),
        )


def sort_topologically(calls: Sequence[ToolCall]) -> list[ToolCall] | None:
    """Sort calls in dependency order, breaking ties by input order. Return None on a cycle."""
    index_by_id = {call.id: index for index, call in reversed(list(enumerate(calls)))}
    graph = TopologicalSorter()
    for index, call in enumerate(calls):
        graph.add(
            index,
            *(index_by_id[dep_id] for dep_id in call.needs if dep_id in index_by_id),
        )
    try:
        graph.prepare()
    except CycleError:
        return None
    ordered = []
    while ready := sorted(graph.get_ready()):
        ordered += [calls[index] for index in ready]
        graph.done(*ready)
    return ordered


def to_canonical_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping."""
    return _CANONICAL_ENCODER.encode(value)


def parse(text: str) -> Any:
    """Parse strict JSON, converting whole numbers such as 2.0 to integers.

    Duplicate keys, NaN, out-of-range numbers and lone surrogates raise ``ValueError``.
    """
    value = json.loads(
        text, parse_float=_parse_number, object_pairs_hook=_reject_duplicate_keys
    )
    to_canonical_json(value).encode()
    return value


def conforms_to_schema(value: Any, schema: Mapping | bool) -> bool:
    """Check a value against a JSON Schema. Result references are valid wherever a value is allowed."""
    if isinstance(schema, bool) or _is_reference(value):
        return schema is not False
    for keyword in schema.keys() & _KEYWORD_VALIDATORS.keys():
        json_type, validator = _KEYWORD_VALIDATORS[keyword]
        if (json_type is None or _has_type(value, json_type)) and not validator(
            value, schema[keyword]
        ):
            return False
    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", True)
    fields = value.items() if isinstance(value, dict) else ()
    return all(
        conforms_to_schema(field, properties.get(name, additional))
        for name, field in fields
    )


def verify_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` for any keyword or type that ``conforms_to_schema`` does not support."""
    if isinstance(schema, bool):
        return
    unsupported = schema.keys() - _KEYWORD_VALIDATORS.keys() - _OTHER_KEYWORDS
    unsupported |= set(_ensure_list(schema.get("type", []))) - _JSON_TYPES.keys()
    if unsupported:
        raise ValueError(f"Unsupported in a tool schema: {sorted(unsupported)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*schema.get("properties", {}).values(), *nested]:
        verify_schema(subschema)


def _iter_references(value: Any, remaining_depth: int) -> Iterator[str]:
    if remaining_depth < 0:
        raise ValueError("The arguments are nested too deeply")
    if _is_reference(value):
        yield value[RESULT_REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child, remaining_depth - 1)


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REFERENCE_KEY), str)
    )


def _has_type(value: Any, type_name: str) -> bool:
    return type(value) in _JSON_TYPES[type_name]


def _ensure_list(names: str | Sequence[str]) -> Sequence[str]:
    return [names] if isinstance(names, str) else names


def _to_normalized_json(value: Any) -> str:
    return to_canonical_json(parse(to_canonical_json(value)))


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("A key is repeated")
    return fields
