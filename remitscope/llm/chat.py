"""Convert conversation logs with tool calls to canonical JSON using built-in Spark functions.

The log consists of three tables:

- turns: ``conv_id``, ``turn``, ``role``, ``text``
- calls: ``conv_id``, the ``turn`` they precede, ``call_id``, the tool ``name``, its ``arguments``
  as a JSON string, and ``depends_on``, the ids of the calls whose results they require
- results: ``conv_id``, ``call_id``, ``content``

Other columns are ignored. A null ``conv_id`` is treated as a regular key. Canonical JSON has
sorted keys, no whitespace between tokens and normalized string escaping.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    lit,
    md5,
    octet_length,
    parse_json,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
)

from remitscope.llm.documents import stored
from remitscope.llm.tool_schemas import Schema, matches_schema
from remitscope.operators.lookup import null_safe_left_join, lookup, filter_by_keys
from remitscope.operators.running import RunningAggregate, running_totals
from remitscope.sources.scratch import snapshot_from_stored, scratch_table

_CALL_KEYS = ["conv_id", "call_id"]


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Join tool calls to their results, adding a dependency ``level`` and a list of ``problems``.

    Returns one row per conversation and call id. A call's level is the length of its longest
    dependency chain within the turn, or null if that chain reaches a cycle. Duplicate rows are
    removed. Invalid rows are kept, with their validation errors listed in ``problems``:

    - ``missing_id``: the call or result had no id, so one was generated from its content
    - ``conflicting_calls``, ``conflicting_results``: rows sharing an id differ; the minimum is kept
    - ``missing_result``, ``orphan_result``: a call has no result, or a result has no call
    - ``unknown_tool``: ``tools`` has no schema with that name
    - ``malformed_arguments``: invalid JSON or duplicate keys; passed through as a string
    - ``invalid_arguments``: the arguments do not match the tool's schema
    - ``unmet_dependency``: the call depends on an unknown call or one from a later turn
    - ``cyclic_dependency``: the call is in or depends on a cycle, so it has no level
    """
    calls = scratch_table(
        _deduplicate_by_call_id(
            calls, "call", ["turn", "name", "arguments", "depends_on"]
        )
    )
    results = _deduplicate_by_call_id(results, "result", ["content"]).toDF(
        "of_conv", "of_call", "result"
    )
    join_condition = expr("conv_id <=> of_conv AND call_id = of_call")
    linked = calls.join(
        results.hint("shuffle_hash"), join_condition, "full"
    ).selectExpr(
        "coalesce(conv_id, of_conv) AS conv_id",
        "coalesce(call_id, of_call) AS call_id",
        "call",
        "result",
    )
    linked = null_safe_left_join(linked, _dependency_levels(calls), _CALL_KEYS)
    linked = linked.withColumn("parsed", try_parse_json("call.arguments"))

    name, parsed = col("call.name"), col("parsed")
    checks = (
        when(name == tool, matches_schema(parsed, schema))
        for tool, schema in tools.items()
    )
    is_call = col("call").isNotNull()
    is_known = coalesce(name.isin(list(tools)), lit(False))
    problems = {
        "conflicting_calls": col("call.conflicting"),
        "conflicting_results": col("result.conflicting"),
        "cyclic_dependency": col("cyclic"),
        "invalid_arguments": parsed.isNotNull() & ~coalesce(*checks, lit(True)),
        "malformed_arguments": is_call & parsed.isNull(),
        "missing_id": col("call.unnamed") | col("result.unnamed"),
        "missing_result": col("result").isNull(),
        "orphan_result": ~is_call,
        "unknown_tool": is_call & ~is_known,
        "unmet_dependency": col("unmet"),
    }
    problem_codes = array(
        *(when(condition, code) for code, condition in problems.items())
    )
    return linked.select(
        "conv_id",
        "call.turn",
        "call_id",
        "call.name",
        to_json(coalesce(parsed, col("call.arguments").cast("variant"))).alias(
            "arguments"
        ),
        "result.content",
        expr("if(cyclic OR call IS NULL, NULL, coalesce(level, 0))").alias("level"),
        array_compact(problem_codes).alias("problems"),
    )


def format_conversations(
    turns: DataFrame, linked_calls: DataFrame, part_bytes: int = 2**20
) -> DataFrame:
    """Serialize each conversation to the JSON string column ``chat``: ``{"messages": [...]}``.

    ``linked_calls`` is the output of ``link_tool_calls``. A turn's calls precede its text, ordered
    by level and then id, each followed by its result, so every call comes after its dependencies.
    Calls with a null level sort last among them. Rows with a null turn, including orphan results,
    go at the end of the conversation. Turns with the same number are all kept and ordered by
    content hash. Null roles and texts become JSON nulls, and empty input yields empty output.

    A conversation larger than ``part_bytes`` is split across rows with increasing ``part``, so it
    need not fit in a single task. A message is never split or separated from its result.
    """
    no_problems = array().cast("array<string>")
    turn_json = _to_json(
        content=col("text").cast("string"), role=col("role").cast("string")
    )
    turn_steps = turns.select(
        "conv_id",
        "turn",
        array(turn_json).alias("messages"),
        no_problems.alias("problems"),
    )
    function = _sorted_struct(arguments=parse_json("arguments"), name=col("name"))
    call = _sorted_struct(function=function, id=col("call_id"), type=lit("function"))
    call_json = _to_json(role=lit("assistant"), tool_calls=array(call))
    result_json = _to_json(
        content=col("content"), role=lit("tool"), tool_call_id=col("call_id")
    )
    call_messages = array(
        when(~array_contains("problems", "orphan_result"), call_json),
        when(~array_contains("problems", "missing_result"), result_json),
    )
    call_steps = linked_calls.select(
        *_CALL_KEYS,
        "turn",
        "level",
        "problems",
        array_compact(call_messages).alias("messages"),
    )
    steps = turn_steps.unionByName(call_steps, allowMissingColumns=True).selectExpr(
        "conv_id",
        "turn IS NULL AS unplaced",
        "turn",
        "CASE WHEN call_id IS NULL THEN 2 WHEN level IS NULL THEN 1 ELSE 0 END AS stage",
        "level",
        "call_id",
        "xxhash64(messages) AS tie",
        "problems",
        "size(messages) AS n_messages",
        "array_join(messages, ',') AS json",
    )
    steps = stored(steps.withColumn("bytes", octet_length("json")))
    order_by = ["unplaced", "turn", "stage", "level", "call_id", "tie"]
    with_offsets = running_totals(
        steps, ["conv_id"], order_by, {"offset": RunningAggregate("sum", "bytes")}
    )
    ordered_json = array_join(
        sort_array(collect_list(struct("offset", "json")))["json"], ","
    )
    return with_offsets.groupBy(
        "conv_id", expr(f"offset div {part_bytes} AS part")
    ).agg(
        F.sum("n_messages").alias("n_messages"),
        count("call_id").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit('{"messages":['), ordered_json, lit("]}")).alias("chat"),
    )


def _sorted_struct(**members: Column) -> Column:
    return struct(*(members[name].alias(name) for name in sorted(members)))


def _to_json(**members: Column) -> Column:
    return to_json(_sorted_struct(**members), {"ignoreNullFields": "false"})


def _deduplicate_by_call_id(
    df: DataFrame, name: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per conversation and call id, generating ids where they are missing.

    The struct column ``name`` holds ``fields`` plus the ``unnamed`` and ``conflicting`` flags.
    """
    content = struct(*fields, col("call_id").isNull().alias("unnamed"))
    generated_id = concat(lit(f"unnamed-{name}-"), md5(to_json(content)))
    call_id = coalesce(col("call_id").cast("string"), generated_id)
    has_conflict = F.min("content") != F.max("content")
    return (
        df.select("conv_id", call_id.alias("call_id"), content.alias("content"))
        .groupBy(*_CALL_KEYS)
        .agg(F.min("content").withField("conflicting", has_conflict).alias(name))
    )


def _dependency_levels(calls: DataFrame) -> DataFrame:
    """Compute ``level``, ``cyclic`` and ``unmet`` for calls that have dependencies.

    Runs Kahn's algorithm on all conversations at once. Each iteration removes the edges to calls
    with no pending dependencies, so the iteration count is the length of the longest dependency
    chain within a turn.
    """
    known_calls = calls.selectExpr(
        "conv_id", "call_id AS needs", "struct(call.turn) AS needed"
    )
    edges = calls.selectExpr(
        *_CALL_KEYS, "call.turn", "explode(call.depends_on) AS needs"
    )
    edges = scratch_table(
        lookup(
            edges, snapshot_from_stored(known_calls), ["conv_id", "needs"]
        ).selectExpr(
            *_CALL_KEYS,
            "needs",
            "needed IS NOT NULL AND needed.turn <=> turn AS waits",
            "coalesce(needed.turn < turn, needed.turn IS NOT NULL) AS met",
        )
    )
    unmet_expr = "NOT (waits OR met) AS unmet"
    level_dfs = [
        edges.selectExpr(*_CALL_KEYS, "0 AS level", "false AS cyclic", unmet_expr)
    ]
    pending = snapshot_from_stored(edges.filter("waits").select(*_CALL_KEYS, "needs"))
    while pending.count:
        blocked_calls = pending.rows.selectExpr("conv_id", "call_id AS needs")
        remaining = stored(filter_by_keys(pending.rows, blocked_calls))
        has_cycle = remaining.count == pending.count
        level_dfs.append(
            pending.rows.select(
                *_CALL_KEYS, lit(len(level_dfs)), lit(has_cycle), lit(False)
            )
        )
        if has_cycle:
            break
        pending = remaining
    max_exprs = (F.max(name).alias(name) for name in ("level", "cyclic", "unmet"))
    return reduce(DataFrame.union, level_dfs).groupBy(*_CALL_KEYS).agg(*max_exprs)
