"""Build chat training examples from multi-speaker dialogues, one example per speaker in the assistant role.

Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.ordering import with_row_number
from shelfscout.operators.skew import lookup_join
from shelfscout.workspace import materialize_with_total

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, the role header, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    user_header: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by adding a space after their first character, so they cannot delimit a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def render(self, turn: Column, assistant: Column) -> Column:
        header = (
            F.when(turn.speaker == assistant, self.assistant_header)
            .when(turn.speaker == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit(self.user_header), turn.speaker))
        )
        return F.concat(
            F.lit(self.opening),
            header,
            F.lit("\n"),
            turn.text,
            F.lit(f"{self.closing}\n"),
        )


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each dialogue of (conv_id, turn, ``speaker_col``, text) rows once per participant.

    Returns conv_id, part, perspective, n_turns, text, loss_spans and loss_chars. The participant named in
    ``perspective`` is the assistant, and the others are named users. The "system" speaker is not a participant and
    keeps its role. ``loss_spans`` is the loss mask: the character ranges (0-based, end-exclusive) of the assistant's
    messages, including their closing markers.

    A dialogue longer than ``part_turns`` turns is split, without truncation, into consecutive parts of that size, each
    rendered for its own participants. A part with no participants appears once, with a null perspective and empty mask.

    Turns are sorted by turn number (nulls first), speaker and text; duplicate rows are all rendered. Null text is
    treated as empty and a null speaker as "unknown". Line breaks in speaker names become spaces. Rows with a null
    conv_id form one dialogue. Other columns are ignored.
    """
    speaker = F.regexp_replace(
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)),
        r"\R",
        " ",
    )
    text = template.defused(F.coalesce("text", F.lit("")))
    turns = turns.select(
        "conv_id",
        "turn",
        template.defused(speaker).alias("speaker"),
        text.alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "speaker", "text"))
    ).alias("turns")
    dialogues = (
        _with_parts(turns, part_turns).groupBy("conv_id", "part").agg(sorted_turns)
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    examples = dialogues.withColumn("perspective", F.explode_outer(participants))
    examples = examples.withColumn(
        "rendered",
        F.transform("turns", lambda turn: template.render(turn, F.col("perspective"))),
    )
    return examples.select(
        "conv_id",
        "part",
        "perspective",
        F.size("turns").alias("n_turns"),
        F.array_join("rendered", "").alias("text"),
        _loss_spans(len(template.closing)).alias("loss_spans"),
    ).withColumn(
        "loss_chars",
        F.expr(
            "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
    )


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` index to each turn. Only dialogues longer than ``part_turns`` need a distributed sort."""
    keyed = turns.withColumn("dialogue", F.struct("conv_id"))
    long_dialogues = (
        keyed.groupBy("dialogue")
        .count()
        .where(F.col("count") > part_turns)
        .select("dialogue")
    )
    long_dialogues, count = materialize_with_total(long_dialogues, F.lit(1))
    if not count:
        return turns.withColumn("part", F.lit(0))
    short_df = lookup_join(keyed, long_dialogues, "dialogue", "left_anti").withColumn(
        "position", F.lit(1)
    )
    long_df = lookup_join(keyed, long_dialogues, "dialogue", "left_semi")
    numbered = short_df.unionByName(
        with_row_number(long_df, ["turn", "speaker", "text"], "position", ["conv_id"])
    )
    return numbered.select(
        *turns.columns, F.expr(f"int((position - 1) DIV {part_turns}) AS part")
    )


def _loss_spans(closing_length: int) -> Column:
    """Compute loss mask spans over the rendered turns. Each span ends just before its turn's trailing newline."""

    def get_lengths(turn: Column, rendered: Column) -> Column:
        loss_length = F.when(
            turn.speaker == F.col("perspective"), F.length(turn.text) + closing_length
        )
        return F.struct(F.length(rendered).alias("whole"), loss_length.alias("trained"))

    def accumulate_spans(acc: Column, lengths: Column) -> Column:
        end = acc.chars + lengths.whole - 1
        span = F.struct((end - lengths.trained).alias("start"), end.alias("end"))
        spans = F.when(lengths.trained.isNull(), acc.spans).otherwise(
            F.concat(acc.spans, F.array(span))
        )
        return F.struct((end + 1).alias("chars"), spans.alias("spans"))

    initial = F.expr(
        "struct(0 AS chars, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(
        F.zip_with("turns", "rendered", get_lengths),
        initial,
        accumulate_spans,
        lambda acc: acc.spans,
    )
