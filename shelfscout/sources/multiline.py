"""Merge records with line breaks in quoted fields, without processing a whole file in a single task.

Whether a line starts inside quotes depends on all preceding lines. Each chunk of lines is
therefore parsed speculatively for both start states: outside quotes and inside quotes. A prefix scan
over one summary row per chunk then resolves the actual start state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.sources.delimited import QUOTED_BODY

LINES_PER_CHUNK = 10_000

# A record must fit in a single task. Anything larger than this indicates an unclosed quote.
MAX_RECORD_BYTES = 128 << 20

_CLOSED_FIELD = rf'(?:"{QUOTED_BODY}"|(?!"))[^\t]*+'
_ENDS_INSIDE_QUOTES = rf'^(?:{_CLOSED_FIELD}\t)*+"{QUOTED_BODY}\z'


def merge_multiline_records(
    lines_df: DataFrame,
    lines_per_chunk: int = LINES_PER_CHUNK,
    most_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one (file_id, line_no, line_text) row per record, where line_no is the record's first line.

    Line endings inside quotes are normalized to line feeds. An unclosed quote extends to the end of its file. Records
    are never truncated: one larger than ``most_bytes`` fails the job with an error identifying its file and line.
    """
    transitions_df = lines_df.selectExpr(
        "file_id",
        "line_no",
        "line_text",
        f"line_no DIV {lines_per_chunk} AS stretch",
        f"int(line_text RLIKE r'{_ENDS_INSIDE_QUOTES}') AS exit_if_outside",
        f"""int(concat('"', line_text) RLIKE r'{_ENDS_INSIDE_QUOTES}') AS exit_if_inside""",
    )
    chunk_window = "PARTITION BY file_id, stretch ORDER BY line_no"
    line_states_df = _with_entry_states(transitions_df, chunk_window).selectExpr(
        "*",
        f"max(if(entry_if_outside = 0, line_no, NULL)) OVER ({chunk_window}) AS start_if_outside",
        f"max(if(entry_if_inside = 0, line_no, NULL)) OVER ({chunk_window}) AS start_if_inside",
    )
    keyed_df = line_states_df.join(
        _chunk_start_states(line_states_df), ["file_id", "stretch"]
    ).selectExpr(
        "file_id",
        "coalesce(if(opens_inside, start_if_inside, start_if_outside), earlier_start) AS first_line",
        "struct(line_no, line_text) AS line",
    )
    size = F.expr(
        "sum(octet_length(line.line_text) + 1) OVER (PARTITION BY file_id, first_line)"
    )
    error_msg = F.format_string(
        f"The record at line %d of file %s exceeds {most_bytes} bytes",
        "first_line",
        "file_id",
    )
    keyed_df = keyed_df.withColumn("size", size).where(
        F.isnull(F.assert_true(F.col("size") <= most_bytes, error_msg))
    )
    records_df = keyed_df.groupBy("file_id", "first_line").agg(
        F.expr("sort_array(collect_list(line)) AS lines")
    )
    return records_df.selectExpr(
        "file_id",
        "first_line AS line_no",
        r"array_join(lines.line_text, '\n') AS line_text",
    )


def _chunk_start_states(line_states_df: DataFrame) -> DataFrame:
    """Return, for each chunk, whether it starts inside quotes and the first line of the last record begun before it."""
    chunks_df = line_states_df.groupBy("file_id", "stretch").agg(
        *(
            F.expr(
                f"max_by(if(entry_if_{state} = 1, exit_if_inside, exit_if_outside), line_no) AS exit_if_{state}"
            )
            for state in ("outside", "inside")
        ),
        F.expr("max(start_if_outside) AS start_if_outside"),
        F.expr("max(start_if_inside) AS start_if_inside"),
    )
    file_window = "PARTITION BY file_id ORDER BY stretch"
    return _with_entry_states(chunks_df, file_window).selectExpr(
        "file_id",
        "stretch",
        "entry_if_outside = 1 AS opens_inside",
        f"max(if(entry_if_outside = 1, start_if_inside, start_if_outside)) {_over_preceding_rows(file_window)} AS earlier_start",
    )


def _with_entry_states(transitions_df: DataFrame, window: str) -> DataFrame:
    """Add each row's entry state (1: inside quotes) for both possible initial states of its window partition.

    Each transition preserves, toggles or resets the state. The entry state therefore follows from the parity
    of the toggles since the last reset, or since the first row if there has been no reset.
    """
    toggle_count = (
        f"coalesce(sum(exit_if_outside) {_over_preceding_rows(window)}, 0) AS flips"
    )
    count_at_reset = f"max(if(exit_if_outside = exit_if_inside, flips, NULL)) {_over_preceding_rows(window)} AS forgotten"
    return (
        transitions_df.selectExpr("*", toggle_count)
        .selectExpr("*", count_at_reset)
        .selectExpr(
            "* EXCEPT (flips, forgotten)",
            "coalesce(flips - forgotten, flips) % 2 AS entry_if_outside",
            "coalesce(flips - forgotten, flips + 1) % 2 AS entry_if_inside",
        )
    )


def _over_preceding_rows(window: str) -> str:
    return f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
