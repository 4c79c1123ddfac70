"""Convert chat turns with tool calls into canonical JSON training records.

Calls are linked to their results by a hash join on the call ID. Each turn's calls are sorted
topologically by dependency, and the results are placed directly after the calling turn in the same
order. Validation problems are reported on the record and never cause a turn to be dropped.

Only tool calls pass through a Python UDF, and only calls and results are materialized. The text of
all other turns is shuffled once, in the final aggregation, unless the conversation must be split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from carebill.llm.frames import attach, add_package_to_worker_path, sanitize_text
from carebill.llm.tool_calls import (
    ToolCall,
    to_canonical_json,
    sort_topologically,
    verify_schema,
)
from carebill.operators.joins import skew_safe_join, union_all
from carebill.operators.ordering import running_sums
from carebill.runtime import materialize

ROLES = ("system", "user", "assistant", "tool")

_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
_VALIDATED_CALLS_TYPE = pa.struct(
    {
        "calls_json": pa.string(),
        "calls": pa.list_(pa.string()),
        "needs": pa.list_(pa.string()),
        "call_problems": pa.list_(pa.string()),
    }
)
_CALL_JOIN_KEYS = ["conv_id", "call_id"]
_MESSAGE_SORT_COLUMNS = ["after_turn", "rank", "turn", "json"]


def format_chats(
    turns_df: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    record_bytes: int = 1024 * 1024,
) -> DataFrame:
    """Aggregate chat turns into one training record per conversation part.

    The output columns are ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls``,
    ``problems`` and ``valid`` (true when ``problems`` is empty).

    ``turns_df`` requires ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
    ``tool_calls`` (an array of ``id``, ``name`` and JSON ``arguments``, as structs or a JSON
    string) and, for tool results, ``tool_call_id``. ``tool_schemas`` maps each tool name to the
    JSON Schema of its arguments. To bound the data collected per task, a conversation starts a new
    ``part`` at each multiple of ``record_bytes``. Individual turns are never split.

    Problem codes are ``UNKNOWN_ROLE``, ``UNREADABLE_CALLS`` (``tool_calls`` cannot be parsed, so
    the turn has no calls), ``MISSING_CALL_ID``, ``UNKNOWN_TOOL``, ``MALFORMED_ARGUMENTS`` (kept as
    a string), ``INVALID_ARGUMENTS``, ``DEPENDENCY_CYCLE`` (calls keep their input order),
    ``UNKNOWN_DEPENDENCY`` (matches no call in this or an earlier turn), ``REPEATED_CALL_ID``
    (results follow the first call), ``UNANSWERED_CALL``, ``REPEATED_RESULT`` and ``ORPHAN_RESULT``
    (the result keeps its position).

    Rows with the same turn and JSON are deduplicated. Null text is treated as empty, null turns
    sort first, and ties are ordered by JSON. Turns with a null ``conv_id`` form one conversation in
    which calls and results are never linked. Other columns are ignored, and empty input produces
    an empty result.
    """
    for schema in tool_schemas.values():
        verify_schema(schema)
    messages_df = _build_messages(turns_df)
    uses_tools = isnotnull("tool_calls") | isnotnull("call_id")
    text_turns_df = messages_df.where(~uses_tools)
    tool_turns_df = materialize(
        _with_validated_calls(messages_df.where(uses_tools), tool_schemas)
    )
    unordered_messages_df = union_all(
        df.select("conv_id", "json") for df in (text_turns_df, tool_turns_df)
    )
    entries_df = _with_part_number(
        _build_ordered_entries(text_turns_df, tool_turns_df),
        unordered_messages_df,
        record_bytes,
    )

    message = when(isnotnull("json"), struct(*_MESSAGE_SORT_COLUMNS, "n_calls"))
    records_df = entries_df.groupBy("conv_id", "part").agg(
        sort_array(collect_set(message)).alias("messages"), _collect_problems()
    )
    messages_json = array_join("messages.json", ",")
    return records_df.select(
        "conv_id",
        "part",
        concat(lit('{"messages":['), messages_json, lit("]}")).alias("json"),
        size("messages").cast("long").alias("n_messages"),
        expr("aggregate(messages.n_calls, 0L, (total, n) -> total + n)").alias(
            "n_calls"
        ),
        "problems",
        (size("problems") == 0).alias("valid"),
    )


def _build_messages(turns_df: DataFrame) -> DataFrame:
    """Build each turn's JSON and problem codes. ``tool_calls`` is only parsed at this stage."""
    missing_columns = {"tool_calls", "tool_call_id"}.difference(turns_df.columns)
    turns_df = turns_df.withColumns(dict.fromkeys(missing_columns, lit(None)))
    calls = col("tool_calls")
    if not dict(turns_df.dtypes)["tool_calls"].startswith("array<struct"):
        calls = from_json(calls.cast("string"), _TOOL_CALLS_SCHEMA)
    role, call_id = (col(name).cast("string") for name in ("role", "tool_call_id"))
    fields = [
        sanitize_text().alias("content"),
        role.alias("role"),
        call_id.alias("tool_call_id"),
    ]
    json_without_id, json_with_id = (
        to_json(struct(*columns), {"ignoreNullFields": "false"})
        for columns in (fields[:2], fields)
    )
    problems = _problem_names(
        UNKNOWN_ROLE=~role.isin(*ROLES).eqNullSafe(True),
        UNREADABLE_CALLS=isnotnull("tool_calls") & calls.isNull(),
        ORPHAN_RESULT=(role == "tool") & call_id.isNull(),
    )
    return turns_df.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        when(call_id.isNull(), json_without_id).otherwise(json_with_id).alias("json"),
        calls.alias("tool_calls"),
        call_id.alias("call_id"),
        problems.alias("problems"),
    ).withColumn("json", _lowercase_json_escapes(col("json")))


def _lowercase_json_escapes(json: Column) -> Column:
    """Convert Spark's uppercase control character escapes to lowercase for canonical JSON.

    JSON never contains a raw NUL, so NUL is a safe temporary placeholder for escaped backslashes.
    """
    escaped_backslash = lit(r"\\")
    placeholder = lit("\0")
    normalized = replace(json, escaped_backslash, placeholder)
    for code_point in (*range(0x0A, 0x10), *range(0x1A, 0x20)):
        normalized = replace(
            normalized, lit(rf"\u{code_point:04X}"), lit(rf"\u{code_point:04x}")
        )
    return when(
        json.contains(r"\u00"), replace(normalized, placeholder, escaped_backslash)
    ).otherwise(json)


def _with_validated_calls(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Validate tool calls and merge the output into each message's ``json`` and ``problems``.

    Also adds ``calls`` (the turn's call IDs) and ``needs`` (the other call IDs they depend on).
    """
    add_package_to_worker_path(messages_df.sparkSession)

    @arrow_udf(from_arrow_type(_VALIDATED_CALLS_TYPE))
    def validate_calls(calls_per_turn: pa.Array) -> pa.Array:
        return pa.array(
            [
                _validate_turn_calls(calls or (), tool_schemas)
                for calls in calls_per_turn.to_pylist()
            ],
            _VALIDATED_CALLS_TYPE,
        )

    json_prefix = left("json", length("json") - 1)
    json_with_calls = concat(json_prefix, lit(',"tool_calls":'), "calls_json", lit("}"))
    return attach(
        messages_df, validate_calls("tool_calls"), _VALIDATED_CALLS_TYPE.names
    ).select(
        *_CALL_JOIN_KEYS,
        "turn",
        "calls",
        "needs",
        coalesce(json_with_calls, "json").alias("json"),
        concat("problems", "call_problems").alias("problems"),
    )


def _validate_turn_calls(
    raw_calls: Sequence[Mapping | None], tool_schemas: Mapping[str, Mapping]
) -> tuple:
    """Validate a turn's calls and return their JSON, IDs, external dependency IDs and problems."""
    parsed_calls = [ToolCall.checked(call, tool_schemas) for call in raw_calls if call]
    if not parsed_calls:
        return None, [], [], []
    sorted_calls = sort_topologically(parsed_calls)
    calls = sorted_calls or parsed_calls
    call_dicts = [
        {"id": call.id, "name": call.name, "arguments": call.arguments}
        for call in calls
    ]
    call_ids = [call.id for call in calls]
    dependency_ids = {
        dependency_id for call in calls for dependency_id in call.needs
    }.difference(call_ids)
    problems = {problem for call in calls for problem in call.problems}
    if sorted_calls is None:
        problems.add("DEPENDENCY_CYCLE")
    return (
        to_canonical_json(call_dicts),
        call_ids,
        sorted(dependency_ids),
        sorted(problems),
    )


def _link_calls_to_results(tool_turns_df: DataFrame) -> DataFrame:
    """Join calls to results, one row per call ID. Both sides are pre-aggregated to avoid skew."""

    def has_multiple_versions(*columns: str) -> Column:
        version = struct(*columns, "digest")
        return F.min(version) != F.max(version)

    tool_turns_df = tool_turns_df.withColumn("digest", xxhash64("json"))
    calls_df = (
        tool_turns_df.select(
            "conv_id", "turn", "digest", posexplode("calls").alias("place", "call_id")
        )
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(
            F.min(struct("turn", "place")).alias("call"),
            has_multiple_versions("turn", "place").alias("called_again"),
        )
    )
    grouped_results = tool_turns_df.where("call_id IS NOT NULL").groupBy(
        *_CALL_JOIN_KEYS
    )
    results_df = grouped_results.agg(
        has_multiple_versions("turn").alias("answered_again")
    )
    return calls_df.join(results_df.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _build_ordered_entries(
    text_turns_df: DataFrame, tool_turns_df: DataFrame
) -> DataFrame:
    """Return all messages with their sort keys, plus null-JSON rows that report link problems."""
    links_df = materialize(_link_calls_to_results(tool_turns_df))
    call, turn = col("call"), col("turn")
    default_columns = {"after_turn": turn, "rank": lit(0), "n_calls": lit(0)}
    call_columns = default_columns | {"n_calls": size("calls")}

    call_turns_df = tool_turns_df.where("call_id IS NULL").withColumns(call_columns)
    result_columns = call_columns | {
        "after_turn": when(call.isNull(), turn).otherwise(call["turn"]),
        "rank": zeroifnull(call["place"] + 1),
        "problems": concat("problems", _problem_names(ORPHAN_RESULT=call.isNull())),
    }
    result_turns_df = skew_safe_join(
        tool_turns_df.where("call_id IS NOT NULL"), links_df, _CALL_JOIN_KEYS
    ).withColumns(result_columns)

    link_problems = _problem_names(
        REPEATED_CALL_ID=col("called_again"),
        UNANSWERED_CALL=isnull("answered_again"),
        REPEATED_RESULT=col("answered_again"),
    )
    dependency_problems = _problem_names(
        UNKNOWN_DEPENDENCY=~(call["turn"] < turn).eqNullSafe(True)
    )
    dependencies_df = tool_turns_df.select(
        "conv_id", "turn", explode("needs").alias("call_id")
    )
    problems_df = (
        links_df.select("conv_id", "call.turn", link_problems.alias("problems"))
        .union(
            skew_safe_join(dependencies_df, links_df, _CALL_JOIN_KEYS).select(
                "conv_id", "turn", dependency_problems
            )
        )
        .where("size(problems) > 0")
        .withColumns(default_columns | {"json": lit(None)})
    )
    entry_dfs = (
        text_turns_df.withColumns(default_columns),
        call_turns_df,
        result_turns_df,
        problems_df,
    )
    return union_all(
        df.select("conv_id", *_MESSAGE_SORT_COLUMNS, "n_calls", "problems")
        for df in entry_dfs
    )


def _with_part_number(
    entries_df: DataFrame, messages_df: DataFrame, record_bytes: int
) -> DataFrame:
    """Add ``part``, the entry's byte offset in its conversation floor-divided by ``record_bytes``.

    Only oversized conversations need sorting. Duplicates count toward the size check but are
    removed before the conversation is split.
    """
    size_bytes = zeroifnull(octet_length("json"))
    conversation_sizes_df = messages_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(size_bytes).alias("size")
    )
    oversized_df = materialize(conversation_sizes_df.where(col("size") > record_bytes))
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    oversized_entries_df = entries_df.join(oversized_df, join_condition, "left_semi")
    deduplicated_df = oversized_entries_df.groupBy(
        "conv_id", *_MESSAGE_SORT_COLUMNS, "n_calls"
    ).agg(_collect_problems())
    offsets_df = running_sums(
        deduplicated_df, ["conv_id"], _MESSAGE_SORT_COLUMNS, {"end": size_bytes}
    )
    split_df = offsets_df.withColumn(
        "part", floor((col("end") - size_bytes) / record_bytes)
    ).drop("end")
    return split_df.unionByName(
        entries_df.join(oversized_df, join_condition, "left_anti").withColumn(
            "part", lit(0)
        )
    )


def _collect_problems() -> Column:
    return sort_array(array_distinct(flatten(collect_set("problems")))).alias(
        "problems"
    )


def _problem_names(**conditions: Column) -> Column:
    """Return an array of the names whose conditions are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
