"""Format conversations for fine-tuning and derive the loss mask, treating the chat template as a black box.

Conversations are rendered incrementally: the first turn, then the first two, and so on. A turn's span is the text it
appends to the previous output. Rendering the turn with two different placeholders locates its text within the span.
If an output does not start with the previous one, the template *rewrites history*, for example by dropping earlier
reasoning. The rewrite is reported, and the spans are then located in the final output instead.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropmart.llm.batches import Batches, split_batches_by_size
from cropmart.llm.chat_templates import INSTRUCT_TEMPLATE, Template, Turn
from cropmart.llm.corpus import text_or_empty
from cropmart.operators.joins import join_lookup
from cropmart.operators.ranking import number_rows
from cropmart.storage.scratch import materialize

SAMPLE_SCHEMA = (
    "formatted string, spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int, "
    "loss: boolean>>, first_rewrite int, context_chars int"
)
AUDIT_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
BATCH_BYTES = 4 << 20

# DuckDB query that computes the expected ``audit_samples`` counts and digests from the source conversations.
CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(learnt) AS loss_chars, sha256(learnt) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learnt
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id
)
"""


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: not right.startswith(left[: i + 1]),
    )


def _find_turn_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int] | None:
    """Return the offsets of a turn's text in ``output`` (the rendered ``turns``), or None if the template omits it."""
    probe_a, probe_b = (
        template.render(
            [*turns[:index], Turn(turns[index].role, x), *turns[index + 1 :]]
        )
        for x in "01"
    )
    if probe_a == probe_b:
        return None
    start = min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, output)
    )
    suffix_len = min(
        _common_prefix_length(probe_a[::-1], probe_b[::-1]),
        _common_prefix_length(probe_a[::-1], output[::-1]),
    )
    return start, max(start, len(output) - suffix_len)


def _escape_turns(template: Template, turns: Sequence[Turn]) -> list[Turn]:
    return [Turn(template.escape(role), template.escape(text)) for role, text in turns]


def render_sample(
    template: Template,
    turns: Sequence[Turn],
    loss_roles: Sequence[str] = ("assistant",),
    n_context: int = 0,
) -> dict:
    """Return the ``formatted`` text, with ``spans`` and ``first_rewrite`` for all but the first ``n_context`` turns.

    Offsets are zero-based and count code points. End offsets are exclusive.
    """
    escaped = _escape_turns(template, turns)
    output = template.render(escaped[:n_context]) if n_context else ""
    turn_offsets = []
    first_rewrite = None
    for index in range(n_context, len(turns)):
        previous_output = output
        output = template.render(escaped[: index + 1])
        text_span = _find_turn_text_span(template, escaped[: index + 1], index, output)
        if first_rewrite is None and not output.startswith(previous_output):
            first_rewrite = index - n_context
        turn_offsets.append(
            text_span and (len(previous_output), len(output), *text_span)
        )

    spans, end = [], 0
    for index, (offsets, (role, _)) in enumerate(
        zip(turn_offsets, turns[n_context:], strict=True), n_context
    ):
        # A turn may also appear only in a later rendering, e.g. a system prompt merged into the first user message.
        if first_rewrite is not None or offsets is None:
            offsets = 2 * (
                _find_turn_text_span(template, escaped, index, output) or (end, end)
            )
        end = offsets[1]
        spans.append((role, *offsets, role in loss_roles))
    return {"formatted": output, "spans": spans, "first_rewrite": first_rewrite}


def _render_part(
    template: Template,
    history: Sequence[Turn],
    turns: Sequence[Turn],
    loss_roles: Sequence[str],
) -> dict:
    """Render one ``SAMPLE_SCHEMA`` record, prepending ``history`` from its last answered prompt onward as context."""
    response_indices = [
        index for index, turn in enumerate(history) if turn.role in loss_roles
    ]
    context = history[
        max((i + 1 for i, j in pairwise(response_indices) if j > i + 1), default=0) :
    ]
    sample = render_sample(template, [*context, *turns], loss_roles, len(context))
    return {
        **sample,
        "context_chars": (
            len(template.render(_escape_turns(template, context))) if context else 0
        ),
    }


def _split_conversations(conversations: DataFrame, max_turns: int) -> DataFrame:
    """Assign each row to a ``part``, and copy it into the next part with ``earlier`` set.

    Long conversations are numbered with a range-partitioned sort, so they are never collected into a single task.
    """
    turn = struct(
        col("turn").isNull(),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns = conversations.select(struct("conv_id").alias("key"), turn.alias("turn"))
    oversized_keys = materialize(
        turns.groupBy("key").count().where(col("count") > max_turns).select("key"),
        "long",
    )
    unsplit = turns.withColumns(
        {"part": lit(0).cast("long"), "divided": lit(False), "earlier": lit(False)}
    )
    if oversized_keys.isEmpty():
        return unsplit
    numbered = number_rows(
        turns.join(oversized_keys, "key", "left_semi"), ["key", "turn"], "place"
    )
    bounds = numbered.groupBy("key").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    split = (
        join_lookup(numbered, bounds, ["key"])
        .withColumn("earlier", explode(lit([False, True])))
        .withColumn("part", expr(f"(place - first) div {max_turns} + int(earlier)"))
        .where(f"part <= (last - first) div {max_turns}")
        .selectExpr("key", "turn", "part", "true AS divided", "earlier")
    )
    return unsplit.join(oversized_keys, "key", "left_anti").unionByName(split)


def format_conversations(
    conversations: DataFrame,
    template: Template = INSTRUCT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 256,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training samples.

    Each sample has the ``formatted`` text, one ``spans`` entry per turn, and ``first_rewrite``: the zero-based index
    of the first turn that changed earlier output, or null. The loss mask covers the text of the spans marked ``loss``.

    Conversations longer than ``max_turns`` are flagged as ``divided`` and split into consecutive samples, numbered by
    ``part``, without dropping any turns. Each later part starts with the last exchange of the previous part, so that
    responses keep their prompts and rewrites are also detected at the boundary. These context turns have no span and
    no loss, and ``context_chars`` is their length when rendered alone.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort last, and ties
    are broken by role and text. Duplicate rows are kept as separate turns. Rows with a null id form one conversation.
    Other columns are ignored, and empty input returns an empty result.
    """
    sample_type = pa.struct(to_arrow_schema(StructType.fromDDL(SAMPLE_SCHEMA)))

    @arrow_udf(SAMPLE_SCHEMA)
    def render(history: pa.Array, part_turns: pa.Array) -> pa.Array:
        def iter_turn_lists(array: pa.Array) -> Iterator[list[Turn]]:
            return (
                [Turn(turn["role"], turn["text"]) for turn in turns.as_py()]
                for turns in array
            )

        parts = zip(iter_turn_lists(history), iter_turn_lists(part_turns), strict=True)
        return pa.array(
            [_render_part(template, *part, loss_roles) for part in parts], sample_type
        )

    def collect_sorted(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("turn"))))

    grouped = _split_conversations(conversations, max_turns).groupBy(
        "key", "part", "divided"
    )
    collected = grouped.agg(
        collect_sorted(col("earlier")).alias("earlier"),
        collect_sorted(~col("earlier")).alias("turns"),
    )
    rendered = collected.withColumn("sample", render("earlier", "turns"))
    return rendered.select("key.conv_id", "part", "divided", "sample.*")


def _audit_conversation(template: Template, samples: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for sample in samples:
        formatted = sample["formatted"]
        parsed = template.parse(formatted)
        for role, text in parsed[-len(sample["spans"]) :] if sample["part"] else parsed:
            turns_hash.update(
                f"{template.unescape(role)}\n{template.unescape(text)}\n".encode()
            )
            totals["n_turns"] += 1
        for span in sample["spans"]:
            if span["loss"]:
                loss_text = template.unescape(
                    formatted[span["text_start"] : span["text_end"]]
                )
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted) - sample["context_chars"]
        if sample["first_rewrite"] is not None:
            totals["rewrites_history"] = True
        elif sample["divided"] and not totals["rewrites_history"]:
            totals["rewrites_history"] = None
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_samples(
    samples: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and digests from each conversation's formatted text, for validation against the source.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Partial digests cannot be merged, so the parts of a
    split conversation are streamed through one task in order. Other conversations are not shuffled again.

    Context turns at the start of a part are not double-counted. ``rewrites_history`` is null for a split conversation
    with no detected rewrite, since the template may still rewrite history when given more turns than a part contains.
    """
    output_ddl = f"conv_id {dict(samples.dtypes)['conv_id']}, {AUDIT_SCHEMA}, rewrites_history boolean"
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def audit_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(batches, "formatted", BATCH_BYTES)
            for row in batch.to_pylist()
        )
        results = []
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
            results.append({"conv_id": conv_id, **_audit_conversation(template, parts)})
            if len(results) == 10_000:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    sorted_parts = (
        samples.where("divided")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        samples.where("NOT divided")
        .union(sorted_parts)
        .mapInArrow(audit_partition, output_ddl)
    )
