"""Convert chat logs with tool use to canonical transcripts, with each result right after its call.

Messages are rows of ``(conv_id, turn, role, text)``. For two roles, the text is JSON:

    tool_call   {"id": ..., "name": ..., "arguments": ..., "depends_on": [...]}, or a list of these
    tool        {"tool_call_id": ..., "content": ...}

Calls within a message are sorted topologically. Messages are ordered by turn, so a call may also
depend on calls in earlier messages. Calls are matched to results with a hash join, and positions
are computed with prefix sums, so no task has to hold a whole conversation in memory.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.llm.prefix_sums import with_prefix_sums
from raintide.llm.tasks import append_columns
from raintide.llm.tool_calls import parse_message, check_schema_supported
from raintide.llm.words import as_strings
from raintide.operators.joins import lookup_join
from raintide.storage import scratch_tables

PART_BYTES = 2**20

_EVENTS_SCHEMA = """events array<struct<
    kind: string, json: string, problems: array<string>, call_id: string, needs: array<string>>>"""


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per plain message, tool call and tool result, with its transcript position.

    ``tools`` maps each tool name to the JSON Schema of its arguments. The output columns are
    ``conv_id``, ``position`` and byte ``offset`` (both zero-based within the conversation),
    ``turn``, ``kind``, ``call_id``, ``json`` and ``problems``. Invalid rows are kept and flagged:

        malformed, missing_role           The row is treated as a plain message.
        unknown_tool, invalid_arguments   The call fails validation against ``tools``.
        dependency_cycle                  The call is placed last in its message.
        unknown_dependency                A dependency id does not match any earlier call.
        unanswered_call, orphan_result    The conversation has no matching result or call.
        duplicate_call, duplicate_result  The id was already used; the row stays at its own turn.

    Input rows are deduplicated on all four columns. Null turns sort last, and ties within a turn
    are broken by role and text hash. Null text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Empty input returns no rows.
    """
    for schema in tools.values():
        check_schema_supported(schema)
    with scratch_tables(messages.sparkSession) as save:
        linked = _link_events(save(_parse_events(messages, dict(tools))))
        ranked, _ = with_prefix_sums(
            save(linked), ["conv_id", "after", "is_answer", "place"]
        )

    conversation_key = F.struct("conv_id").alias("conversation")
    conv_starts = ranked.groupBy(conversation_key).agg(
        F.min("rank").alias("first_rank"), F.min("offset").alias("first_offset")
    )
    return lookup_join(
        ranked.select("*", conversation_key), conv_starts, "conversation"
    ).select(
        "conv_id",
        (F.col("rank") - F.col("first_rank")).alias("position"),
        (F.col("offset") - F.col("first_offset")).alias("offset"),
        "place.turn",
        "kind",
        "call_id",
        "json",
        "problems",
    )


def build_transcripts(events: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into one canonical JSON array per conversation.

    A conversation larger than ``part_bytes`` is split into several rows, numbered by ``part``. Each
    row has its ``transcript``, a count for each kind of entry, and the distinct ``problems``.
    """
    entries = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    part = F.call_function("div", F.col("offset"), F.lit(part_bytes))
    return events.groupBy("conv_id", part.alias("part")).agg(
        *(
            F.count_if(F.col("kind") == k).alias(f"n_{k}s")
            for k in ("message", "call", "result")
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]")).alias(
            "transcript"
        ),
    )


def _parse_events(messages: DataFrame, tools: dict) -> DataFrame:
    """Parse messages into events, with ``place`` as the sort key before results are reordered."""

    def parse_batch(texts: pa.Array, roles: pa.Array) -> list:
        rows = zip(roles.to_pylist(), as_strings(texts))
        return [[parse_message(role, text, tools) for role, text in rows]]

    deduplicated = messages.select("conv_id", "turn", "role", "text").distinct()
    parsed = append_columns(
        deduplicated, "text string, role string", parse_batch, _EVENTS_SCHEMA
    )
    events = parsed.select(
        "conv_id",
        "turn",
        "role",
        F.xxhash64("text").alias("tie"),
        F.posexplode("events"),
    )
    sort_key = F.struct(F.isnull("turn").alias("no_turn"), "turn", "role", "tie", "pos")
    return events.select("conv_id", sort_key.alias("place"), "col.*")


def _link_events(events: DataFrame) -> DataFrame:
    """Join results to their calls to derive the final sort key and flag cross-event problems."""
    keyed = events.withColumns(
        {"link": F.struct("conv_id", "call_id"), "event": F.struct("conv_id", "place")}
    )
    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    calls = keyed.filter(is_call).groupBy("link").agg(F.min("place").alias("called"))
    results = (
        keyed.filter(is_result).groupBy("link").agg(F.min("place").alias("answered"))
    )
    links = calls.join(results.hint("shuffle_hash"), "link", "left")

    dependencies = keyed.select("conv_id", "event", F.explode("needs").alias("call_id"))
    dependencies = dependencies.select(
        "event", F.struct("conv_id", "call_id").alias("link")
    )
    unmet = lookup_join(dependencies, calls, "link", "left")
    unmet = unmet.filter(
        F.col("called").isNull() | (F.col("called") > F.col("event.place"))
    )
    unmet = unmet.select("event", F.lit(True).alias("unmet")).distinct()

    joined = lookup_join(keyed.filter(is_call | is_result), links, "link", "left")
    joined = joined.join(unmet, "event", "left")
    joined = joined.unionByName(
        keyed.filter(~is_call & ~is_result), allowMissingColumns=True
    )

    is_first_call = F.col("place") == F.col("called")
    is_answer = is_result & F.col("place").eqNullSafe(F.col("answered"))
    link_problems = F.array(
        F.when(F.col("unmet"), "unknown_dependency"),
        F.when(is_call & ~is_first_call, "duplicate_call"),
        F.when(is_call & is_first_call & F.col("answered").isNull(), "unanswered_call"),
        F.when(is_result & F.col("called").isNull(), "orphan_result"),
        F.when(
            is_result & F.col("called").isNotNull() & ~is_answer, "duplicate_result"
        ),
    )
    return joined.select(
        "conv_id",
        F.when(is_answer, F.col("called")).otherwise(F.col("place")).alias("after"),
        is_answer.alias("is_answer"),
        "place",
        "kind",
        "call_id",
        "json",
        F.sort_array(F.concat("problems", F.array_compact(link_problems))).alias(
            "problems"
        ),
        F.octet_length("json").alias("size"),
    )
