"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is the prompt, which is rendered and encoded once. The remaining turns on each side are its
completion, with a loss mask that covers only the assistant's responses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.llm.arrays import as_lists, list_offsets
from readloom.llm.tokenizing import TextEncoder
from readloom.llm.workers import WorkerSingleton, read_vocabulary
from readloom.operators.skew import salted_lookup
from readloom.storage import materialize

TURNS_PER_PAGE = 512
_PARTS = ("prompt", "chosen", "rejected")
_TOKEN_FIELDS = ["ids", "mask"]
_TOKENS = ", ".join(
    f"{part} struct<ids: array<int>, mask: array<boolean>>" for part in _PARTS
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``before_role``, the role, ``after_role``, the text, then ``end_of_turn``."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


class _TurnEncoder:
    """Encodes markers and text separately, so no token spans a loss mask boundary and text cannot inject a marker."""

    def __init__(self, definition: bytes, markers: list[str], trained_role: str):
        self._markers = TextEncoder(definition).encode(pa.array(markers))
        self._trained_role = trained_role
        self._texts = TextEncoder(definition, plain=True)

    def encode(self, conversations: pa.ListArray) -> pa.StructArray:
        turns = conversations.flatten()
        roles = turns.field("role")
        turn_index = np.arange(len(turns))
        encoded = self._texts.encode(pa.concat_arrays([roles, turns.field("text")]))
        before_role, after_role, end = len(encoded) + np.arange(3)
        layout = np.column_stack(
            np.broadcast_arrays(
                before_role, turn_index, after_role, len(turns) + turn_index, end
            )
        )
        spans = pa.concat_arrays([encoded, self._markers]).take(layout.ravel())
        is_trained = np.outer(
            pc.equal(roles, self._trained_role), [False, False, False, True, True]
        )
        bounds = list_offsets(spans)
        offsets = bounds[layout.shape[1] * list_offsets(conversations)]
        mask = is_trained.repeat(np.diff(bounds))
        return pa.StructArray.from_arrays(
            [as_lists(spans.flatten(), offsets), as_lists(mask, offsets)], _TOKEN_FIELDS
        )


def split_at_fork(
    turns: DataFrame,
    unknown_role: str = "unknown",
    turns_per_page: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions at the first differing turn.

    Returns (conv_id, page, prompt, chosen, rejected), the last three as arrays of (turn, role, text).
    """
    role = F.coalesce("role", F.lit(unknown_role))
    text = F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    turns = turns.filter("conv_id IS NOT NULL AND is_chosen IS NOT NULL").select(
        "conv_id",
        F.expr(f"greatest(turn div {turns_per_page}, 0) AS page"),
        F.when(F.col("is_chosen"), turn).alias("chosen"),
        F.when(~F.col("is_chosen"), turn).alias("rejected"),
    )
    side_aggs = (
        F.sort_array(F.collect_set(name)).alias(name) for name in ("chosen", "rejected")
    )
    first_mismatch = F.expr(
        "array_position(zip_with(chosen, rejected, (one, other) -> one <=> other), false)"
    )
    pages = (
        turns.groupBy("conv_id", "page")
        .agg(*side_aggs)
        .withColumn("difference", first_mismatch)
    )
    if not turns.filter("page > 0").isEmpty():
        pages = _propagate_divergence(materialize(pages, "pages"))
    prefix_length = "int(if(difference = 0, size(chosen), difference - 1))"
    return pages.selectExpr(
        "conv_id",
        "page",
        f"slice(chosen, 1, {prefix_length}) AS prompt",
        *(
            f"slice({name}, {prefix_length} + 1, size({name})) AS {name}"
            for name in ("chosen", "rejected")
        ),
    )


def _propagate_divergence(pages: DataFrame) -> DataFrame:
    """Set ``difference`` to 1 on every page after a pair's first mismatch, so all their turns go to the completions."""
    first_mismatches = (
        pages.filter("difference > 0")
        .groupBy("conv_id")
        .agg(F.min("page").alias("fork"))
    )
    later_pages = pages.filter("page > 0")
    later_pages = salted_lookup(
        later_pages, first_mismatches, later_pages.select("conv_id"), "page", "left"
    )
    later_pages = later_pages.withColumn(
        "difference", F.expr("if(fork < page, 1, difference)")
    ).drop("fork")
    return pages.filter("page = 0").unionByName(later_pages)


def format_preferences(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Render and tokenize ``turns`` (conv_id, is_chosen, turn, role, text) into one preference pair per conv_id.

    ``prompt``, ``chosen`` and ``rejected`` are the rendered parts, each with ``n_<part>_turns`` and ``<part>_ids``.
    ``chosen_mask`` and ``rejected_mask`` are true on the assistant's text and end marker. ``is_trainable`` is true if
    both completions have an assistant turn, so it is false if the sides are identical, one is missing, or one is a
    prefix of the other.

    Long conversations are paginated: turn numbers beyond ``turns_per_page`` continue in rows with the next ``page``.
    Concatenate a part across pages in order to reconstruct it.

    Turns are compared by number, role and text. Duplicate rows are dropped; turns with the same number are ordered by
    role and text, and null numbers sort first. A null text is treated as empty and a null role as the template's
    ``unknown_role``. Rows with a null conv_id or is_chosen are dropped, other columns are ignored, and empty input
    gives empty output.
    """
    spark = turns.sparkSession
    markers = [template.before_role, template.after_role, template.end_of_turn]
    encoder = WorkerSingleton(
        spark,
        _TurnEncoder,
        read_vocabulary(spark, tokenizer_path),
        markers,
        template.trained_role,
    )

    @F.arrow_udf(_TOKENS)
    def encode_parts(
        prompt: pa.Array, chosen: pa.Array, rejected: pa.Array
    ) -> pa.Array:
        tokens = encoder.get().encode(pa.concat_arrays([prompt, chosen, rejected]))
        num_rows = len(prompt)
        return pa.StructArray.from_arrays(
            [tokens.slice(part * num_rows, num_rows) for part in range(3)], _PARTS
        )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )
        return F.concat(header, turn["text"], F.lit(template.end_of_turn))

    def has_trained_role(part: str) -> Column:
        return F.array_contains(f"{part}.role", template.trained_role)

    parts = split_at_fork(turns, template.unknown_role, turns_per_page)
    return parts.withColumn("tokens", encode_parts(*_PARTS)).select(
        "conv_id",
        "page",
        (has_trained_role("chosen") & has_trained_role("rejected")).alias(
            "is_trainable"
        ),
        *(F.size(part).cast("bigint").alias(f"n_{part}_turns") for part in _PARTS),
        *(
            F.array_join(F.transform(part, render_turn), "").alias(part)
            for part in _PARTS
        ),
        *(F.col(f"tokens.{part}.ids").alias(f"{part}_ids") for part in _PARTS),
        *(F.col(f"tokens.{part}.mask").alias(f"{part}_mask") for part in _PARTS[1:]),
    )
