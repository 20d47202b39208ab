"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Control strings inside a role or text are escaped by inserting a backslash after their first
character, and literal backslashes are doubled. This prevents a message from injecting a turn and
keeps the escaping reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1024
PART_KEY = ["conv_id", "section", "piece"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        suffixes = {
            control[n:] for control in self.controls for n in range(1, len(control))
        }
        if any(
            m.startswith(suffix) or suffix.startswith(m)
            for m in self.markers
            for suffix in suffixes
        ):
            raise ValueError(
                "the end of a text and a marker could together form a control string"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, text: Column | str) -> Column:
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation from ``normalize_turns`` as ``text`` with ``loss_spans`` to train on.

    Each span covers the escaped text of one turn from a trained role, with a zero-based ``start``
    and an exclusive ``end`` in code points. A conversation produces one row unless it is very long.
    Long conversations are split into one ``section`` per ``part_turns`` sequence numbers, which are
    distributed across tasks, and each section into one ``piece`` per ``part_turns`` turns.
    Concatenating the parts by section and piece gives the full text.

    Turns are ordered by sequence (nulls last), then position, role and text; duplicates are kept.
    Null roles and texts are treated as empty, rows with a null ``conv_id`` form one conversation,
    and rows from unparseable records are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    turn_start, text_start, turn_end = map(F.lit, template.markers)
    rendered = turns.filter("position IS NOT NULL").select(
        "conv_id",
        "sequence",
        "position",
        F.expr(f"sequence div {part_turns}").alias("section"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(turn_start, template.escape("role"), text_start).alias("head"),
        template.escape("text").alias("body"),
    )
    sort_keys = "sequence", "position", "role", "body"
    section_window = Window.partitionBy("conv_id", "section").orderBy(*sort_keys)
    part_window = Window.partitionBy(*PART_KEY).orderBy("number")
    body_end = F.sum(F.length("turn")).over(part_window) - len(template.turn_end)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    loss_span = F.when(F.col("role").isin(*template.trained_roles), span)
    return (
        rendered.withColumn("number", F.row_number().over(section_window) - 1)
        .withColumn("piece", F.expr(f"number div {part_turns}"))
        .withColumn("turn", F.concat("head", "body", turn_end))
        .withColumn("end", body_end.cast("int"))
        .groupBy(*PART_KEY)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(number, turn))).turn, '') AS text"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )


def parse_turns(
    text: Column | str, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""
    turn_start, text_start, turn_end = map(re.escape, template.markers)
    pattern = F.lit(f"(?s){turn_start}(.*?){text_start}(.*?){turn_end}")
    roles, bodies = (F.regexp_extract_all(text, pattern, group) for group in (1, 2))
    return F.zip_with(
        roles,
        bodies,
        lambda role, body: F.struct(
            template.unescape(role).alias("role"), template.unescape(body).alias("text")
        ),
    )


def extract_loss_texts(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped substring of the formatted ``text`` for each of its ``loss_spans``."""
    return F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        ),
    )
