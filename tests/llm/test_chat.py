"""All chat turns, tools and invalid arguments are synthetic test data."""

import json

import pytest
from pyspark.sql.functions import lit

from carebill.llm.chat import format_chats
from carebill.llm.tool_calls import ToolCall, to_canonical_json, parse, verify_schema
from tests.llm.corpus import collect_by_id
from tests.support import make_df, listed

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {
                "type": "array",
                "items": {"type": "integer", "minimum": 0},
                "minItems": 1,
            },
            "unit": {"enum": ["kg", 1]},
            "note": {"type": ["string", "null"], "maxLength": 3, "pattern": "^é"},
        },
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def add(call_id, *dependencies):
    return (
        call_id,
        "add",
        json.dumps({"terms": [1, *({"$result": dep} for dep in dependencies)]}),
    )


def make_tool_call_turn(*calls):
    return "assistant", None, None, list(calls)


def result(call_id, text="2"):
    return "tool", text, call_id, None


@pytest.mark.parametrize(
    ("arguments", "problems"),
    [
        ('{"terms": [1, 2.0], "unit": 1.0, "note": "é"}', set()),
        ('{"terms": {"$result": "a"}, "note": null}', set()),
        *(
            (text, {"INVALID_ARGUMENTS"})
            for text in (
                "[]",
                "{}",
                '{"terms": []}',
                '{"terms": [true]}',
                '{"terms": [1.5]}',
                '{"terms": [-1]}',
                '{"terms": [1], "unit": true}',
                '{"terms": [1], "note": "no"}',
                '{"terms": [1], "note": "éééé"}',
                '{"terms": [1], "other": 1}',
            )
        ),
        *(
            (text, {"MALFORMED_ARGUMENTS"})
            for text in (None, "", "{", "NaN", "1e999", '{"a": 1, "a": 2}', r'"\ud800"')
        ),
        pytest.param("[" * 70 + "]" * 70, {"MALFORMED_ARGUMENTS"}, id="deep"),
        pytest.param("[" * 200_000, {"MALFORMED_ARGUMENTS"}, id="endless"),
    ],
)
def test_validates_tool_call_arguments(arguments, problems):
    call = ToolCall.checked({"id": "c", "name": "add", "arguments": arguments}, TOOLS)
    assert call.problems == problems


def test_canonical_json_normalizes_key_order_numbers_and_escapes():
    assert to_canonical_json(
        parse(r'{ "b": [1e2, -0.0, 0.50], "a": "\u00e9\u001F" }')
    ) == (r'{"a":"é\u001f","b":[100,0,0.5]}')


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        verify_schema({"properties": {"a": {"items": {"oneOf": []}}}})


def test_links_and_orders_tool_calls_and_reports_error_codes(spark):
    valid_chat = [
        result("b"),
        ("user", 'say "hi"', None, None),
        make_tool_call_turn(add("c", "a", "b"), add("b", "a"), add("a")),
        make_tool_call_turn(add("d", "c")),
        *map(result, "dca"),
    ]
    invalid_chats = {
        "UNKNOWN_ROLE": [(None, None, None, [None])],
        "MISSING_CALL_ID,UNANSWERED_CALL": [make_tool_call_turn(add(None))],
        "UNKNOWN_TOOL": [make_tool_call_turn(("a", None, "{}")), result("a")],
        "MALFORMED_ARGUMENTS": [make_tool_call_turn(("a", "add", "{")), result("a")],
        "DEPENDENCY_CYCLE": [
            make_tool_call_turn(add("a", "b"), add("b", "a")),
            result("a"),
            result("b"),
        ],
        "UNKNOWN_DEPENDENCY": [
            make_tool_call_turn(add("a", "b")),
            make_tool_call_turn(add("b")),
            result("a"),
            result("b"),
        ],
        "REPEATED_CALL_ID": [
            make_tool_call_turn(add("a")),
            make_tool_call_turn(add("a")),
            result("a"),
        ],
        "UNANSWERED_CALL": [make_tool_call_turn(add("a"))],
        "REPEATED_RESULT": [
            make_tool_call_turn(add("a")),
            result("a"),
            result("a", "3"),
        ],
        "ORPHAN_RESULT": [result("a"), result(None)],
    }
    chats = [valid_chat, *invalid_chats.values()]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows * 2).withColumns(
        {"json": lit(1), "call_id": lit(1)}
    )
    records = collect_by_id(format_chats(turns_df, TOOLS), "conv_id")
    assert [",".join(records[n]["problems"]) for n in range(len(chats))] == [
        "",
        *invalid_chats,
    ]
    assert [records[n]["n_messages"] for n in range(len(chats))] == list(
        map(len, chats)
    )
    assert all(
        to_canonical_json(json.loads(row["json"])) == row["json"]
        for row in records.values()
    )

    call_ids_per_message = [
        message.get("tool_call_id")
        or [call["id"] for call in message.get("tool_calls", [])]
        for message in json.loads(records[0]["json"])["messages"]
    ]
    assert call_ids_per_message == [[], ["a", "b", "c"], "a", "b", "c", ["d"], "d"]
    assert (records[0]["n_calls"], records[0]["valid"]) == (4, True)


def test_splits_oversized_conversations_without_data_loss(spark, many_partitions):
    turns = [
        (None, ""),
        *((n // 3, f"line {n:04}") for n in range(600)),
        (999, "x" * 9000),
    ]
    rows = [
        (conv_id, turn, "user", text) for conv_id in (1, None) for turn, text in turns
    ]
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string", rows[::-1]
    )
    records = listed(
        format_chats(turns_df, {}, record_bytes=2000).orderBy("part"), "conv_id", "json"
    )
    for conv_id in (1, None):
        parts = [json.loads(text)["messages"] for n, text in records if n == conv_id]
        assert [message["content"] for part in parts for message in part] == [
            t for _, t in turns
        ]
        assert max(map(len, parts)) <= 56
    assert format_chats(turns_df.limit(0), TOOLS).isEmpty()


def test_accepts_tool_calls_as_json_string_and_ignores_extra_columns(spark):
    calls_json = json.dumps([{"id": "a", "name": "add", "arguments": {"terms": [1]}}])
    rows = [(1, 1, "assistant", "", None, calls_json), (1, 2, "tool", "1", "a", None)]
    rows.append((2, 1, "assistant", "", None, "no list"))
    ddl = "conv_id long, turn int, role string, text string, tool_call_id string, tool_calls string"
    extra_columns = dict.fromkeys(["json", "part", "unreadable"], lit("extra"))
    records_df = format_chats(
        make_df(spark, ddl, rows).withColumns(extra_columns), TOOLS
    )
    actual = sorted(listed(records_df, "conv_id", "n_calls", "problems"))
    assert actual == [(1, 1, []), (2, 0, ["UNREADABLE_CALLS"])]


def test_serializes_unicode_and_escapes_as_canonical_json(spark):
    all_chars = "".join(
        chr(code) for code in range(0x10400) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [all_chars, "\\u001F", "\\\x1f", "\\\\\x0b\\u000B\0", '"}']
    rows = [(n, 0, "user", text, None, None) for n, text in enumerate(texts)]
    rows += [
        (n, 1, text, text, text, [(text, text, "1")]) for n, text in enumerate(texts)
    ]
    records = dict(
        listed(format_chats(make_df(spark, TURNS_SCHEMA, rows), {}), "conv_id", "json")
    )
    for n, text in enumerate(texts):
        message = dict.fromkeys(["role", "content", "tool_call_id"], text)
        message["tool_calls"] = [{"id": text, "name": text, "arguments": 1}]
        assert records[n] == to_canonical_json(
            {"messages": [{"role": "user", "content": text}, message]}
        )


def test_duplicate_turns_exceeding_record_size_do_not_change_output(
    spark, many_partitions
):
    chat = [
        ("user", "one and one?", None, None),
        make_tool_call_turn(add("a")),
        result("a"),
    ]
    unique_rows, duplicate_rows = (
        [(n, turn, *message) for turn, message in enumerate(chat)] for n in (1, 2)
    )
    turns_df = make_df(
        spark, TURNS_SCHEMA, unique_rows + duplicate_rows * 200
    ).repartition(4)
    records_df = format_chats(turns_df, TOOLS, record_bytes=2000)
    first, second = listed(
        records_df, "part", "n_messages", "n_calls", "problems", "json"
    )
    assert first == second and first[:4] == (0, 3, 1, [])
