"""Convert tool-use conversation logs into ordered, validated, canonical JSON.

The input has one row per message, with the columns of `MESSAGE_SCHEMA`. A message may contain
`tool_calls`, whose `arguments` are JSON strings and which may depend on other calls. A message with
the role `tool` is the result of the call referenced by its `tool_call_id`, wherever it was logged.

Bodies (message texts and call arguments) account for nearly all of a log's size. Steps are therefore
linked and ordered on metadata alone, and each body is then shuffled directly to its final partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import bind_once
from tallylake.llm.json_schema import find_violations
from tallylake.llm.storage import low_disk_usage
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.operators.ordering import number_rows
from tallylake.sources.workspace import materialize

_COLUMNS = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>",
    "tool_call_id": "string",
}
MESSAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _COLUMNS.items()
)

_CALL_KEY = ["conv_id", "call_id"]

# Sort order within a topological layer of a turn: messages, then calls, then results.
_MESSAGE, _CALL, _RESULT = range(3)

# Rows with more copies than this are deduplicated before being shuffled to a single task.
_SMALL_DUPLICATE_COUNT = 16


def link_tool_calls(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    steps_per_part: int = 1_000,
) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are `conv_id`, `part`, `step`, `kind`, `errors` and `json`.

    `tool_schemas` maps each tool to the JSON Schema of its arguments. Steps are numbered from 1 in
    topological order: by turn, then by layer, so that a call follows the results of all its
    dependencies and a result follows its call. The JSON has sorted keys, normalised numbers and
    escapes, and no whitespace. Conversations are split into parts of `steps_per_part` steps,
    numbered from 0, so no task has to hold an entire long conversation.

    Invalid steps are kept and flagged in `errors`:

    - calls: `missing_call_id`, `duplicate_call_id`, `missing_result`, `unknown_tool`,
      `malformed_arguments` (kept as `raw_arguments`), each violation of the tool's schema,
      `unknown_dependency`, `later_dependency` (on a later turn), and `cyclic_dependency` (in or
      downstream of a cycle; these calls sort last in their turn);
    - results: `orphan_result` (stays in its logged turn) and `duplicate_result`. Results for a
      duplicate call id follow the first call with that id.

    Duplicate rows count once. Null conversation ids form one conversation, null turns sort first,
    and ties are broken by logged turn, then by message hash. Null arguments are treated as an empty
    object, and other null fields are omitted from the JSON. Extra columns are ignored. Empty input
    produces empty output.
    """
    if steps_per_part < 1:
        raise ValueError("steps_per_part must be at least 1")
    content = F.struct(
        "role", F.xxhash64("text").alias("text"), "tool_calls", "tool_call_id"
    )
    hashed_messages = messages.select(*_COLUMNS).withColumns(
        {
            "digest": F.xxhash64(F.to_json(content)),
            "tool_calls": F.array_compact("tool_calls"),
        }
    )
    with low_disk_usage(messages.sparkSession):
        steps = _order_steps(_extract_message_metadata(hashed_messages), steps_per_part)
        return _serialise_steps(
            _with_bodies(steps, _extract_bodies(hashed_messages)), tool_schemas
        )


def build_transcripts(steps: DataFrame) -> DataFrame:
    """Aggregate steps into one `json` array per `conv_id` and `part`.

    Also returns step and call counts and the distinct `errors`. Steps passed directly from
    `link_tool_calls` are not shuffled again.
    """
    ordered_json = F.sort_array(F.collect_list(F.struct("step", "json")))["json"]
    return steps.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_steps"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("errors")))).alias(
            "errors"
        ),
        F.concat(F.lit("["), F.array_join(ordered_json, ","), F.lit("]")).alias("json"),
    )


def _origin(index: Column) -> Column:
    """Build a step's source key: its message and an index (0 for the text, from 1 for calls)."""
    return F.struct("conv_id", "turn", "digest", index.alias("index")).alias("origin")


def _extract_message_metadata(messages: DataFrame) -> DataFrame:
    """Drop the bodies and deduplicate the messages, counting occurrences in `copies`."""
    calls = F.transform("tool_calls", lambda call: call.dropFields("arguments")).alias(
        "tool_calls"
    )
    grouped = messages.groupBy(
        "conv_id", "turn", "digest", "role", "tool_call_id", calls
    )
    return materialize(grouped.agg(F.count("*").alias("copies")))


def _extract_bodies(messages: DataFrame) -> DataFrame:
    """Return each non-null `body` with its step's `origin`, without deduplicating."""
    bodies = F.concat(F.array("text"), F.coalesce("tool_calls.arguments", F.array()))
    exploded = messages.select(
        "conv_id", "turn", "digest", F.posexplode(bodies).alias("index", "body")
    )
    return exploded.where(F.col("body").isNotNull()).select(
        _origin(F.col("index")), "body"
    )


def _order_steps(metadata: DataFrame, steps_per_part: int) -> DataFrame:
    """Number the steps and return their `origin`, `copies`, `part` and metadata (`entry`)."""
    is_result = F.col("role").eqNullSafe("tool")
    results = metadata.where(is_result).withColumnRenamed("tool_call_id", "call_id")
    calls = materialize(_extract_calls(metadata))
    links = materialize(_link_calls_to_results(calls, results))
    message_steps = metadata.where(~is_result).select(
        "conv_id",
        _sort_key(F.col("turn"), F.lit(0), _MESSAGE, F.lit(0)),
        _origin(F.lit(0)),
        "copies",
        F.lit("message").alias("kind"),
        F.array().cast("array<string>").alias("errors"),
        "role",
    )
    steps = union_by_name(
        [
            message_steps,
            _build_call_steps(calls, links),
            _build_result_steps(results, links),
        ]
    )
    numbered, _ = number_rows(steps, ["conv_id", "place", "origin"], "number")
    first_row_numbers = numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    step_offset = F.col("number") - F.col("first")
    entry_columns = ("kind", "errors", "role", "call_id", "name", "depends_on")
    return materialize(
        join_groups(numbered, first_row_numbers, ["conv_id"]).select(
            "origin",
            "copies",
            F.call_function("div", step_offset, F.lit(steps_per_part)).alias("part"),
            F.struct((step_offset + 1).alias("step"), *entry_columns).alias("entry"),
        )
    )


def _with_bodies(steps: DataFrame, bodies: DataFrame) -> DataFrame:
    """Attach each step's `body` to its metadata, partitioned by conversation and part.

    Bodies default to the first part of their conversation unless listed in an override table. That
    table is usually small enough for Spark to broadcast, in which case bodies are shuffled only once.
    """
    needs_override = (F.col("part") > 0) | (F.col("copies") > _SMALL_DUPLICATE_COUNT)
    overrides = materialize(steps.where(needs_override).select("origin", "part"))
    default_bodies = join_groups(bodies, overrides, ["origin"], "left_anti").withColumn(
        "part", F.lit(0)
    )
    return (
        union_by_name(
            [
                steps,
                default_bodies,
                join_groups(bodies, overrides, ["origin"]).distinct(),
            ]
        )
        .withColumn("conv_id", F.col("origin.conv_id"))
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "origin")
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in ("entry", "body"))
        )
        .select("conv_id", "part", "entry.*", "body")
    )


def _serialise_steps(
    steps: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Serialise steps to canonical JSON and validate call arguments against the tool schemas."""
    is_call, name, body, parsed = F.col("kind") == "call", *map(
        F.col, ("name", "body", "parsed")
    )
    call_errors = _collect_errors(
        unknown_tool=is_call & ~F.coalesce(name.isin(list(tool_schemas)), F.lit(False)),
        malformed_arguments=is_call & parsed.isNull(),
    )
    violations = [
        F.when(is_call & (name == tool), find_violations(parsed, schema))
        for tool, schema in tool_schemas.items()
    ]
    arguments = F.when(is_call, F.coalesce(body, F.lit("{}")))
    return steps.withColumn("parsed", F.try_parse_json(arguments)).select(
        "conv_id",
        "part",
        "step",
        "kind",
        F.sort_array(
            F.concat("errors", call_errors, F.coalesce(*violations, F.array()))
        ).alias("errors"),
        _to_json(
            arguments=parsed,
            content=F.when(~is_call, body),
            depends_on=F.when(F.size("depends_on") > 0, F.col("depends_on")),
            id=F.when(is_call, F.col("call_id")),
            name=name,
            raw_arguments=F.when(is_call & parsed.isNull(), body),
            role=F.col("role"),
            tool_call_id=F.when(~is_call, F.col("call_id")),
        ),
    )


def _to_json(**fields: Column) -> Column:
    record = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return F.to_json(record, {"ignoreNullFields": "true"}).alias("json")


def _sort_key(turn: Column, layer: Column, phase: int, index: Column) -> Column:
    fields = {"turn": turn, "layer": layer, "phase": F.lit(phase), "index": index}
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "place"
    )


def _collect_errors(**conditions: Column) -> Column:
    errors = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.filter(errors, lambda name: name.isNotNull())


def _topological_layers(calls: Column) -> Column:
    """Assign a layer to each call in a message using Kahn's algorithm.

    Calls in or downstream of a cycle get a null layer.
    """

    def assign_layer(layers: Column, layer: Column) -> Column:
        def assign_unblocked(pending_ids: Column) -> Column:
            def resolve_layer(call: Column, assigned: Column) -> Column:
                is_blocked = F.arrays_overlap(
                    call["depends_on"], pending_ids
                ).eqNullSafe(True)
                return F.coalesce(assigned, F.when(~is_blocked, layer))

            return F.zip_with(calls, layers, resolve_layer)

        pending_ids = F.zip_with(
            calls, layers, lambda call, assigned: F.when(assigned.isNull(), call["id"])
        )
        made_progress = (layer == 0) | F.array_contains(layers, layer - 1)
        return F.when(
            made_progress, bind_once(pending_ids, assign_unblocked)
        ).otherwise(layers)

    initial_layers = F.transform(calls, lambda _: F.lit(None).cast("int"))
    return F.aggregate(F.transform(calls, lambda _, i: i), initial_layers, assign_layer)


def _extract_calls(metadata: DataFrame) -> DataFrame:
    """Return one row per call, with its sort key and the errors detectable within its message."""
    layered = metadata.where(F.size("tool_calls") > 0).withColumns(
        {"call": F.col("tool_calls"), "layer": _topological_layers(F.col("tool_calls"))}
    )
    calls = layered.select(
        "conv_id",
        "turn",
        "digest",
        "copies",
        F.size("call").alias("last_layer"),
        F.posexplode_outer(F.arrays_zip("call", "layer")).alias("index", "made"),
    )
    call = F.col("made.call")
    layer = F.col("made.layer")
    index = F.col("index")
    errors = _collect_errors(
        missing_call_id=call["id"].isNull(), cyclic_dependency=layer.isNull()
    )
    return calls.select(
        "conv_id",
        _sort_key(F.col("turn"), F.coalesce(layer, "last_layer"), _CALL, index),
        _origin(index + 1),
        "copies",
        errors.alias("errors"),
        call["id"].alias("call_id"),
        call["name"].alias("name"),
        F.sort_array(F.array_distinct(F.array_compact(call["depends_on"]))).alias(
            "depends_on"
        ),
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Summarise the calls, results and dependency errors for each call id.

    Both sides are aggregated before the join, so duplicate ids cannot cause fan-out.
    """
    calls_with_id = calls.where(F.col("call_id").isNotNull())
    call_stats = calls_with_id.groupBy(*_CALL_KEY).agg(
        F.count("*").alias("n_calls"),
        F.min(F.struct("place", "name")).alias("first_call"),
    )
    result_counts = results.groupBy(*_CALL_KEY).agg(F.count("*").alias("n_results"))
    dependencies = calls_with_id.select(
        "conv_id",
        F.col("call_id").alias("caller"),
        "place.turn",
        F.explode("depends_on").alias("call_id"),
    )
    dependency_errors = (
        join_groups(dependencies, call_stats.hint("shuffle_hash"), _CALL_KEY, "left")
        .groupBy("conv_id", F.col("caller").alias("call_id"))
        .agg(
            F.bool_or(F.col("n_calls").isNull()).alias("needs_unknown"),
            F.bool_or(F.col("first_call.place.turn") > F.col("turn")).alias(
                "needs_later"
            ),
        )
    )
    linked = join_groups(
        call_stats, result_counts.hint("shuffle_hash"), _CALL_KEY, "left"
    )
    return join_groups(
        linked, dependency_errors.hint("shuffle_hash"), _CALL_KEY, "left"
    )


def _build_call_steps(calls: DataFrame, links: DataFrame) -> DataFrame:
    link_errors = _collect_errors(
        duplicate_call_id=F.col("n_calls") > 1,
        missing_result=F.col("n_results").isNull(),
        unknown_dependency=F.col("needs_unknown"),
        later_dependency=F.col("needs_later"),
    )
    return join_groups(calls, links.hint("shuffle_hash"), _CALL_KEY, "left").select(
        "conv_id",
        "place",
        "origin",
        "copies",
        F.lit("call").alias("kind"),
        F.concat("errors", link_errors).alias("errors"),
        F.lit("tool_call").alias("role"),
        "call_id",
        "name",
        "depends_on",
    )


def _build_result_steps(results: DataFrame, links: DataFrame) -> DataFrame:
    call_order = F.col("first_call.place")
    is_orphan = F.col("n_calls").isNull()
    turn = F.when(is_orphan, F.col("turn")).otherwise(call_order["turn"])
    errors = _collect_errors(
        orphan_result=is_orphan, duplicate_result=F.col("n_results") > 1
    )
    return join_groups(results, links.hint("shuffle_hash"), _CALL_KEY, "left").select(
        "conv_id",
        _sort_key(
            turn,
            F.zeroifnull(call_order["layer"]),
            _RESULT,
            F.zeroifnull(call_order["index"]),
        ),
        _origin(F.lit(0)),
        "copies",
        F.lit("result").alias("kind"),
        errors.alias("errors"),
        "role",
        "call_id",
        "first_call.name",
    )
