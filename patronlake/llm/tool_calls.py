"""Chat formatting: link tool calls to their results, then order, validate and serialise to JSON.

A *message* has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, each
with an ``id``, the tool's ``name``, ``arguments`` as a JSON string and the ids of the calls that it
``depends_on``. A message with the role ``tool`` is the result of the call ``tool_call_id``.

Logs store a message's calls in arbitrary order, and their results in arrival order. A model should
see every call after its dependencies, and every result immediately after its call.

Calls and results are hash-joined on conversation and id, so no conversation has to fit in one task.
Conversation text is shuffled only once, when the transcripts are built.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from patronlake.llm.json_values import matches_schema, parse_strict_json
from patronlake.operators.joins import join_lookup
from patronlake.operators.ordering import add_row_numbers
from patronlake.workspace import pin

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_PART = 1024
ITEMS_PER_SHEET = 8192

_CALL_KEY = ["conversation", "id"]
_IS_RESULT = "role <=> 'tool'"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per message and per call: ``conv_id``, ``place``, ``json`` and ``faults``.

    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. Sorting by ``place`` gives
    the training order. ``json`` is canonical: keys sorted recursively, and no optional whitespace.
    Invalid rows are kept and flagged in ``faults``:

    - ``unknown_tool``, ``malformed_arguments`` (kept as a string) and ``invalid_arguments``;
    - ``missing_id``, ``reused_id`` and ``missing_result``; an id belongs to its first call;
    - ``unmet_dependency``: a dependency is unknown, in a later message or blocked by a cycle;
    - ``orphan_result``: the result matches no call or is not its first result, and is not moved.

    Duplicate messages are kept and share a ``place``, but their calls are emitted once. Distinct
    messages within a turn are ordered by content hash.

    A null ``conv_id`` is treated as a regular conversation, a null turn sorts first, and a null
    role or text is serialised as null. Text is never truncated. Extra columns are ignored, and
    ``tool_calls`` and ``tool_call_id`` are optional. Empty input returns no rows.
    """
    messages = _with_message_positions(messages)
    calls = pin(_validate_calls(messages, tool_schemas))
    results = messages.filter(_IS_RESULT).withColumnRenamed("tool_call_id", "id")
    links = pin(
        _first_occurrences(calls, "call_at").join(
            _with_hash_join_hint(_first_occurrences(results, "result_at")),
            _CALL_KEY,
            "left",
        )
    )
    message_items = messages.filter(f"NOT {_IS_RESULT}").select(
        *_item_columns(col("place"), {"content": "text", "role": "role"}, {})
    )
    return message_items.union(_build_call_items(calls, links)).union(
        _build_result_items(results, links)
    )


def build_transcripts(
    items: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    items_per_sheet: int = ITEMS_PER_SHEET,
) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into a canonical JSON array per conversation.

    Returns ``conv_id``, ``part``, ``sheet``, ``n_items``, the distinct ``faults`` and the
    ``transcript``. A new ``part`` starts every ``turns_per_part`` turns, and within it a new
    ``sheet`` every ``items_per_sheet`` items. This bounds row size even if the log is skewed towards
    one id, such as null, and a few turn numbers. Items are deduplicated.
    """
    part = zeroifnull(floor(col("place.turn") / turns_per_part)).alias("part")
    items_with_part = items.select(
        "conv_id", part, struct("place", "json", "faults").alias("item")
    )
    items_with_sheet = _assign_sheets(items_with_part, items_per_sheet)
    sorted_items = sort_array(collect_set("item"))
    joined_json = array_join(sorted_items["json"], ",")
    return items_with_sheet.groupBy("conv_id", "part", "sheet").agg(
        size(sorted_items).cast("bigint").alias("n_items"),
        sort_array(array_distinct(flatten(sorted_items["faults"]))).alias("faults"),
        concat(lit("["), joined_json, lit("]")).alias("transcript"),
    )


def sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls topologically with Kahn's algorithm, breaking ties by input order.

    Each pass emits the calls with in-degree 0 and decrements the in-degrees of their dependants, so
    no pair of calls is compared more than twice. Calls blocked by a cycle come last and have
    ``is_stuck`` set.
    """

    def count_dependencies(call: Column, candidates: Column) -> Column:
        return size(
            F.filter(
                candidates["id"],
                lambda call_id: array_contains(call["depends_on"], call_id),
            )
        )

    def with_stuck_flag(call_array: Column, is_stuck: bool) -> Column:
        return transform(
            call_array, lambda call: call.withField("is_stuck", lit(is_stuck))
        )

    def build_state(done: Column, nodes: Column) -> Column:
        ready = F.filter(nodes, lambda node: node["waits"] == 0)["call"]
        waiting = F.filter(nodes, lambda node: node["waits"] > 0)
        return struct(
            done.alias("done"), ready.alias("ready"), waiting.alias("waiting")
        )

    def build_node(call: Column, in_degree: Column) -> Column:
        return struct(call.alias("call"), in_degree.alias("waits"))

    def process_layer(state: Column, _: Column) -> Column:
        def decrement_in_degree(node: Column) -> Column:
            return build_node(
                node["call"],
                node["waits"] - count_dependencies(node["call"], state["ready"]),
            )

        done = concat(state["done"], state["ready"])
        return build_state(done, transform(state["waiting"], decrement_in_degree))

    def finish(state: Column) -> Column:
        return concat(
            with_stuck_flag(state["done"], False),
            with_stuck_flag(state["waiting"]["call"], True),
        )

    nodes = transform(
        calls, lambda call: build_node(call, count_dependencies(call, calls))
    )
    return aggregate(
        calls, build_state(F.slice(calls, 1, 0), nodes), process_layer, finish
    )


def _assign_sheets(items: DataFrame, sheet_size: int) -> DataFrame:
    """Add ``sheet``. Only parts larger than ``sheet_size`` need distributed row numbering."""
    key = to_json(struct("conv_id", "part"))
    first_sheet = lit(0).cast("bigint")
    counts = items.groupBy("conv_id", "part").count()
    oversized_keys = pin(
        counts.filter(col("count") > sheet_size).select(key.alias("key"))
    )
    if oversized_keys.isEmpty():
        return items.withColumn("sheet", first_sheet)
    keyed = pin(items.withColumn("key", key))
    small_parts, oversized_parts = (
        join_lookup(keyed, oversized_keys, "key", how) for how in ("anti", "semi")
    )
    numbered = add_row_numbers(oversized_parts.distinct(), ["key", "item"])
    first_positions = numbered.groupBy("key").agg(F.min("position").alias("first"))
    sheet = expr(f"(position - first) div {sheet_size} AS sheet")
    split_parts = join_lookup(numbered, first_positions, "key").select(
        *items.columns, sheet
    )
    return split_parts.union(small_parts.select(*items.columns, first_sheet))


def _with_message_positions(messages: DataFrame) -> DataFrame:
    """Add the sort key ``place`` and the join key ``conversation``, a struct that is never null."""
    optional_columns = [
        (col(name) if name in messages.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in (("tool_calls", CALLS_TYPE), ("tool_call_id", "string"))
    ]
    normalised = messages.select("conv_id", "turn", "role", "text", *optional_columns)
    # Hashing the columns directly would skip nulls, causing distinct messages to collide.
    content_hash = xxhash64(
        to_json(struct("role", "text", "tool_calls", "tool_call_id"))
    )
    keyed = normalised.withColumns(
        {"conversation": struct("conv_id"), "content": content_hash}
    )
    return keyed.select("*", _place(lit(0)))


def _place(step: Column) -> Column:
    return struct("turn", "content", step.alias("step")).alias("place")


def _validate_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode and validate calls. Each gets an odd step, reserving the next one for its result."""
    exploded_calls = posexplode(sort_calls_topologically(col("tool_calls"))).alias(
        "number", "call"
    )
    call_messages = messages.select(
        "conv_id", "conversation", "turn", "content", "tool_calls"
    )
    call_messages = call_messages.filter("size(tool_calls) > 0").distinct()
    calls = call_messages.select("*", exploded_calls).select(
        "conv_id",
        "conversation",
        _place(2 * col("number") + 1),
        "call.*",
        parse_strict_json("call.arguments").alias("parsed"),
    )
    is_valid = when(lit(False), False)
    for name, schema in tool_schemas.items():
        is_valid = is_valid.when(
            col("name") == name, matches_schema(col("parsed"), schema)
        )
    return calls.withColumn("is_valid", is_valid)


def _first_occurrences(df: DataFrame, output_column: str) -> DataFrame:
    """Return the first ``place`` of each id, so that a heavily reused id cannot fan out a join."""
    return (
        df.filter("id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(F.min("place").alias(output_column))
    )


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Mark a DataFrame with one row per key as the build side of a shuffle hash join."""
    return df.hint("shuffle_hash")


def _build_call_items(calls: DataFrame, links: DataFrame) -> DataFrame:
    blocked = (
        calls.select("conversation", "place", explode("depends_on").alias("id"))
        .join(_with_hash_join_hint(links), _CALL_KEY, "left")
        .filter("call_at IS NULL OR call_at >= place")
        .select("conversation", "place", lit(True).alias("is_blocked"))
        .distinct()
    )
    linked = calls.join(_with_hash_join_hint(links), _CALL_KEY, "left")
    linked = linked.join(
        _with_hash_join_hint(blocked), ["conversation", "place"], "left"
    )
    fields = {
        "arguments": "nvl(parsed, cast(arguments AS variant))",
        "depends_on": "sort_array(array_distinct(nvl(depends_on, array())))",
        "id": "id",
        "name": "name",
        "role": "'tool_call'",
    }
    fault_conditions = {
        "unknown_tool": "is_valid IS NULL",
        "malformed_arguments": "parsed IS NULL",
        "invalid_arguments": "parsed IS NOT NULL AND NOT is_valid",
        "missing_id": "id IS NULL",
        "reused_id": "call_at != place",
        "missing_result": "call_at = place AND result_at IS NULL",
        "unmet_dependency": "is_blocked OR is_stuck",
    }
    return linked.select(*_item_columns(col("place"), fields, fault_conditions))


def _build_result_items(results: DataFrame, links: DataFrame) -> DataFrame:
    is_orphan = "result_at IS DISTINCT FROM place"
    after_call = col("call_at").withField("step", col("call_at.step") + 1)
    position = when(expr(is_orphan), col("place")).otherwise(after_call)
    fields = {"content": "text", "id": "id", "role": "role"}
    linked = results.join(_with_hash_join_hint(links), _CALL_KEY, "left")
    return linked.select(*_item_columns(position, fields, {"orphan_result": is_orphan}))


def _item_columns(
    position: Column, fields: Mapping[str, str], fault_conditions: Mapping[str, str]
) -> list[Column]:
    """Build the output columns from SQL expressions for each JSON field and fault condition."""
    payload = struct(*(expr(fields[name]).alias(name) for name in sorted(fields)))
    faults = array(
        *(when(expr(condition), name) for name, condition in fault_conditions.items())
    )
    return [
        col("conv_id"),
        position.alias("place"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("json"),
        array_compact(faults.cast("array<string>")).alias("faults"),
    ]
