"""Convert chat logs with tool calls to ordered, validated, canonical JSON lines using only DataFrame operations.

The input schema is :data:`MESSAGE_COLUMN_TYPES`. A call's ``after`` field lists the calls it depends on, and a
message with the role ``tool`` is the result of the call referenced by ``tool_call_id``. Logs of parallel or retried
calls are rarely in order: results may be late, early or missing.

A conversation is never collected into a single row or task, so its length is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    parse_json,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from aerotally.functions.json import parse_strict_json
from aerotally.llm.corpus import text_or_empty
from aerotally.llm.json_schema import find_schema_violations
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import measure, scratch, stage
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import add_missing_columns, union_all

MESSAGE_COLUMN_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string, after: array<string>>>",
    "tool_call_id": "string",
}
CALL_KEY = ["conv_id", "call_id"]
DEPENDENCY_KEY = ["conv_id", "needed_id"]
EVENT_KEY = ["conv_id", "place"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and return one validated row per message, call and result.

    The output columns are ``conv_id``, ``position``, ``kind``, ``call_id``, ``json`` and ``problems``. ``tools``
    maps each ``name`` to its JSON Schema in ``parameters``. Positions are zero-based and follow log order, except
    that a call comes after its dependencies and a result directly follows its call. ``json`` has sorted keys, no
    whitespace and normalized numbers, including within the arguments.

    Invalid rows are flagged rather than dropped. ``problems`` lists schema violations and ``unknown_tool``,
    ``bad_json``, ``missing_id``, ``repeated_id``, ``no_result``, ``no_call``, ``repeated_result``,
    ``unknown_dependency`` and ``circular_dependency``. Rows are deduplicated, null text is treated as empty, null
    turns sort first, and ties on turn are broken by row hash. Rows with a null ``conv_id`` are excluded, the two
    tool columns are optional, and extra columns are ignored.
    """
    with scratch(messages.sparkSession) as persist_result:
        events = stage(_explode_events(messages))
        calls, results = (
            events.where(col("kind") == kind) for kind in ("call", "result")
        )
        first_call = F.min(struct("place", "name", "after")).alias("first")
        unique_calls = stage(
            calls.where(col("call_id").isNotNull())
            .groupBy(CALL_KEY)
            .agg(first_call)
            .select(*CALL_KEY, "first.*")
        )
        dependencies = unique_calls.select(
            *CALL_KEY,
            "place",
            explode(array_distinct(array_compact("after"))).alias("needed_id"),
        )
        sort_keys = _compute_topological_keys(unique_calls, dependencies)

        call_info = sort_keys.select(
            *CALL_KEY,
            "route",
            "circular",
            col("place").alias("owner"),
            col("name").alias("tool"),
        )
        first_results = results.groupBy(CALL_KEY).agg(F.min("place").alias("answer"))
        links = stage(
            call_info.join(first_results.hint("shuffle_hash"), CALL_KEY, "left")
        )
        has_call_id = col("call_id").isNotNull()
        linked = union_all(
            [
                events.where(has_call_id).join(
                    links.hint("shuffle_hash"), CALL_KEY, "left"
                ),
                events.where(~has_call_id),
            ]
        )
        unknown_deps = lookup(
            dependencies,
            unique_calls.select(CALL_KEY).toDF(*DEPENDENCY_KEY),
            DEPENDENCY_KEY,
            "left_anti",
        )
        violations = _validate_arguments(calls, tools).union(
            unknown_deps.select(*EVENT_KEY, lit("unknown_dependency"))
        )
        validated = lookup(
            linked,
            violations.groupBy(EVENT_KEY).agg(collect_set("violation").alias("faults")),
            EVENT_KEY,
            "left",
        )

        is_result = col("kind") == "result"
        sort_key = when(is_result | (col("place") == col("owner")), col("route"))
        sort_cols = {
            "route": coalesce(sort_key, array("place")),
            "is_result": is_result,
        }
        lines = validated.withColumns(
            {**sort_cols, "json": _canonical_json(), "problems": _collect_problems()}
        )
        output_cols = ["kind", "call_id", "json", "problems"]
        numbered = add_row_numbers(
            stage(lines.select(*EVENT_KEY, *sort_cols, *output_cols)),
            ["conv_id", *sort_cols, "place"],
            "line",
        )
        conv_offsets = numbered.groupBy("conv_id").agg(F.min("line").alias("start"))
        position = (col("line") - col("start")).alias("position")
        return persist_result(
            lookup(numbered, conv_offsets, "conv_id").select(
                "conv_id", position, *output_cols
            )
        )


def _explode_events(messages: DataFrame) -> DataFrame:
    """Return one row per message and per call, with its log position in ``place``.

    A message that contains only calls gets no row of its own.
    """
    typed_cols = [
        col(name).cast(data_type) for name, data_type in MESSAGE_COLUMN_TYPES.items()
    ]
    df = (
        add_missing_columns(messages, MESSAGE_COLUMN_TYPES)
        .select(typed_cols)
        .withColumn("text", text_or_empty())
    )
    tiebreaker = xxhash64(to_json(struct(*MESSAGE_COLUMN_TYPES)))
    df = df.where(col("conv_id").isNotNull()).distinct().withColumn("tie", tiebreaker)
    message_and_calls = array_prepend(coalesce("tool_calls", array()), None)
    exploded = df.select("*", posexplode(message_and_calls).alias("part", "call"))
    is_call = col("part") > 0
    is_result = col("role").eqNullSafe("tool")
    has_only_calls = (
        ~is_call
        & ~is_result
        & (col("text") == "")
        & (array_size("tool_calls") > 0).eqNullSafe(True)
    )
    return exploded.where(~has_only_calls).select(
        "conv_id",
        struct("turn", "tie", "part").alias("place"),
        when(is_call, "call")
        .when(is_result, "result")
        .otherwise("message")
        .alias("kind"),
        "role",
        when(~is_call, col("text")).alias("text"),
        when(is_call, col("call.id"))
        .when(is_result, col("tool_call_id"))
        .alias("call_id"),
        "call.name",
        "call.after",
        col("call.arguments").alias("raw_arguments"),
        to_json(parse_strict_json(col("call.arguments"))).alias("arguments"),
    )


def _compute_topological_keys(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Assign each call a sort key, ``route``, that orders it after all of its dependencies.

    The key is an array of log positions, initially just the call's own. A call that precedes a dependency takes
    the largest key among its dependencies and appends its own position. An ordered log therefore needs one
    iteration, and any other needs as many as its longest chain of calls to reorder. A call whose candidate key
    already contains its own position is marked ``circular`` and is not moved.
    """
    sort_keys = calls.select(
        *CALL_KEY,
        "place",
        "name",
        array("place").alias("route"),
        lit(False).alias("circular"),
    )
    frontier = sort_keys
    while True:
        dependency_keys = lookup(
            dependencies,
            frontier.select(*CALL_KEY, "route").toDF(*DEPENDENCY_KEY, "route"),
            DEPENDENCY_KEY,
        )
        candidates = (
            dependency_keys.where(col("route")[0] >= col("place"))
            .groupBy(CALL_KEY)
            .agg(F.max("route").alias("offer"))
        )
        is_out_of_order = ~col("circular") & (col("offer") >= col("route")).eqNullSafe(
            True
        )
        has_cycle = array_contains("offer", col("place"))
        updates = {
            "route": when(
                is_out_of_order & ~has_cycle, array_append("offer", col("place"))
            ).otherwise(col("route")),
            "circular": col("circular") | (is_out_of_order & has_cycle),
            "moved": is_out_of_order & ~has_cycle,
        }
        updated = (
            sort_keys.join(candidates, CALL_KEY, "left")
            .withColumns(updates)
            .drop("offer")
        )
        iteration = measure(updated, stage, moved=count_if("moved"))
        sort_keys = iteration.frame.drop("moved")
        frontier = iteration.frame.where("moved")
        if not iteration.metrics["moved"]:
            return sort_keys


def _validate_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return the tool and argument violations of each call. A null or malformed schema accepts any arguments."""
    schema = coalesce(
        F.max(to_json(parse_strict_json(col("parameters")))), lit("true")
    ).alias("schema")
    arguments = calls.select(*EVENT_KEY, "name", col("arguments").alias("value"))
    with_schema = lookup(arguments, tools.groupBy("name").agg(schema), "name", "left")
    null_checks = when(isnull("schema"), "unknown_tool"), when(
        isnull("value"), "bad_json"
    )
    input_errors = array_compact(array(*null_checks))
    schema_violations = find_schema_violations(
        with_schema.dropna(subset=["value", "schema"]), EVENT_KEY
    )
    return schema_violations.union(
        with_schema.select(*EVENT_KEY, explode(input_errors))
    )


def _collect_problems() -> Column:
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    log_position = col("place")
    conditions = {
        "missing_id": is_call & isnull("call_id"),
        "repeated_id": is_call & (log_position != col("owner")),
        "no_result": (log_position == col("owner")) & isnull("answer"),
        "circular_dependency": (log_position == col("owner")) & col("circular"),
        "no_call": is_result & isnull("owner"),
        "repeated_result": is_result & (log_position != col("answer")),
    }
    link_problems = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return sort_array(concat(link_problems, coalesce("faults", array())))


def _canonical_json() -> Column:
    """Serialize an event as canonical JSON, omitting null fields. Unparseable arguments are kept as a string."""
    fields = {
        "arguments": coalesce(
            parse_json("arguments"), col("raw_arguments").cast("variant")
        ),
        "content": col("text"),
        "name": when(col("kind") == "result", col("tool")).otherwise(col("name")),
        "role": col("role"),
        "tool_call_id": col("call_id"),
    }
    return to_json(
        struct(*[fields[name].alias(name) for name in sorted(fields)]),
        {"ignoreNullFields": "true"},
    )
