"""Convert chat turns (one per row) to training text and a loss mask, using only native Spark expressions.

With the default template, a question followed by two consecutive answers becomes::

    <s><|role|>user<|text|>Hi<|end|><|role|>assistant<|text|>Hello<|more|>Can I help?<|end|></s>

Consecutive turns with the same role are merged under one header. A separator keeps the format reversible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    lag,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from siltflow.llm.columns import with_columns_evaluated_once
from siltflow.operators.joins import join_lookup
from siltflow.operators.ordering import sort_with_row_number
from siltflow.operators.skew import HotKeys
from siltflow.runtime.scratch import staged, checkpoint_to_parquet

_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. ``reserved`` lists other strings a tokenizer treats as special tokens."""

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end_of_turn: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        # Without these checks, a control string could form at a text/marker boundary or as a result of escaping.
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's first inside it"
            )
        if any(
            longer.startswith(shorter)
            for shorter, longer in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role,
            self.text,
            self.more,
            self.end_of_turn,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        r"""Break every control string with a backslash: ``<s>`` becomes ``<\s>``, and ``<\s>`` becomes ``<\\s>``.

        All other text stays as it is, backslashes included.
        """
        return regexp_replace(text, f"({self._lead_of_control()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._lead_of_control()})\\", "$1")

    def _lead_of_control(self) -> str:
        """A pattern for the first character of a control string, even if backslashes follow it."""
        return "|".join(
            rf"{re.escape(first_char)}(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in controls)}))"
            for first_char, controls in groupby(
                sorted(self.controls), key=lambda control: control[0]
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a complete formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_block(block: Column) -> Column:
            role = self.unescape(block[0])
            texts = split(block[1], re.escape(self.more))
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.filter(
            split(formatted, re.escape(self.role)), lambda _, index: index > 0
        )
        field_delimiter = f"{re.escape(self.text)}|{re.escape(self.end_of_turn)}"
        return flatten(
            transform(
                transform(blocks, lambda block: split(block, field_delimiter)),
                parse_block,
            )
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Extract the text in each loss span, unescape it and concatenate the results without a separator."""
        segments = transform(
            spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return array_join(
            transform(segments, lambda segment: self.unescape(segment)), ""
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``formatted`` and ``loss_spans``: the end-exclusive code point ranges
    of ``formatted`` that contain text from ``loss_roles``. Conversations are split into parts of at most
    ``turns_per_part`` turns so that no task collects an unbounded conversation. Parts are numbered from 0, and
    concatenating them gives the same text regardless of how the conversation was split.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last. Ties on turn number are broken by role and text, and duplicate rows are kept.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turn_range = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    keyed_turns = turns.select(
        # A struct key is never null, so the join can reuse the aggregation's partitioning.
        struct(
            "conv_id", turn_range.alias("range"), lit(0).cast("long").alias("slice")
        ).alias("key"),
        struct("turn", role.alias("role"), text.alias("text")).alias("turn"),
    )
    keyed_turns = _split_oversized_ranges(keyed_turns, turns_per_part)
    grouped_df = keyed_turns.groupBy("key").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    segments = _build_segments(
        _merge_consecutive_turns(col("turns"), template), template, loss_roles
    )
    return with_columns_evaluated_once(
        grouped_df.join(_get_part_boundaries(keyed_turns), "key"), pieces=segments
    ).select(
        "key.conv_id",
        "part",
        "n_parts",
        array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Invert :func:`format_chats`, returning ``conv_id``, the full ``formatted`` text, ``turns`` and ``loss_text``.

    Each conversation must fit in one row. Only multi-part conversations are shuffled.
    """
    texts = parts.withColumn(
        "loss_text", template.masked_text(col("formatted"), col("loss_spans"))
    )
    text_columns = ["formatted", "loss_text"]
    multipart_chats = (
        texts.filter(col("n_parts") > 1)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct("part", *text_columns))).alias("parts"))
        .select(
            "conv_id",
            *(array_join(f"parts.{name}", "").alias(name) for name in text_columns),
        )
    )
    chats = (
        texts.filter(col("n_parts") == 1)
        .select("conv_id", *text_columns)
        .union(multipart_chats)
    )
    return with_columns_evaluated_once(chats, turns=template.parse(col("formatted")))


def _split_oversized_ranges(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split ranges that exceed ``turns_per_part`` because of duplicate or null turn numbers.

    Their turns go through a distributed sort and are sliced by row number. Detecting these ranges reads no text.
    """
    oversized_keys = checkpoint_to_parquet(
        df.groupBy("key").count().filter(col("count") > turns_per_part).select("key")
    )
    if oversized_keys.isEmpty():
        return df
    hot_keys = HotKeys(df, ["key"])
    with staged(
        join_lookup(df, oversized_keys, ["key"], "left_semi", hot=hot_keys)
    ) as oversized_df:
        numbered_df = checkpoint_to_parquet(
            sort_with_row_number(oversized_df, ["key", "turn"], "place")
        )
    sliced_key = col("key").withField(
        "slice", floor((col("place") - 1) / turns_per_part)
    )
    return join_lookup(df, oversized_keys, ["key"], "left_anti", hot=hot_keys).union(
        numbered_df.select(sliced_key, "turn")
    )


def _get_part_boundaries(df: DataFrame) -> DataFrame:
    """Return each part's index, the part count and the previous part's last role, without reading any text."""
    last_role = F.max(struct("turn.turn", "turn.role"))["role"]
    part_window = Window.partitionBy("key.conv_id").orderBy("key.range", "key.slice")
    return (
        df.groupBy("key")
        .agg(last_role.alias("last_role"))
        .select(
            "key",
            (row_number().over(part_window) - 1).alias("part"),
            count("*").over(Window.partitionBy("key.conv_id")).alias("n_parts"),
            lag("last_role").over(part_window).alias("role_before"),
        )
    )


def _merge_consecutive_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge sorted turns into blocks, each with one ``role`` and the escaped ``texts`` of its consecutive turns."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        text = template.escape(turn["text"])
        merged_block = last_block.withField(
            "texts", array_append(last_block["texts"], text)
        )
        new_block = struct(turn["role"].alias("role"), array(text).alias("texts"))
        return when(
            last_block["role"] == turn["role"],
            concat(F.slice(blocks, 1, size(blocks) - 1), array(merged_block)),
        ).otherwise(concat(blocks, array(new_block)))

    return aggregate(turns, array().cast(_BLOCKS_TYPE), merge_turn)


def _build_segments(
    blocks: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Build a part's ordered marker and text segments, with a ``loss`` flag for those in the loss mask."""

    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def format_block(block: Column, block_index: Column) -> Column:
        prefix = when(
            (block_index == 0) & (col("part") == 0), template.begin
        ).otherwise(template.end_of_turn)
        header = concat(
            prefix,
            lit(template.role),
            template.escape(block["role"]),
            lit(template.text),
        )
        is_continuation = (block_index == 0) & block["role"].eqNullSafe(
            col("role_before")
        )

        def format_text(text: Column, text_index: Column) -> Column:
            marker = when((text_index > 0) | is_continuation, template.more).otherwise(
                header
            )
            return array(
                make_segment(marker),
                make_segment(text, block["role"].isin(*loss_roles)),
            )

        return flatten(transform(block["texts"], format_text))

    suffix = when(
        col("part") == col("n_parts") - 1, template.end_of_turn + template.end
    ).otherwise("")
    return concat(flatten(transform(blocks, format_block)), array(make_segment(suffix)))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["end"]
        end = acc["end"] + length(segment["text"])
        updated_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        return struct(
            end.alias("end"),
            when(segment["loss"], updated_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial_value = struct(
        lit(0).cast("long").alias("end"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(segments, initial_value, add_segment, lambda acc: acc["spans"])
