"""Tests for per-speaker conversation rendering against a reference renderer. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from itertools import batched, groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfscout.llm import jobs
from shelfscout.llm.perspectives import ChatTemplate, render_perspectives
from shelfscout.sources.tables import table_path
from tests.helpers import frame, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def build_expected_examples(rows: list[tuple], turns_per_part: int = 512) -> dict:
    normalized_rows = [
        (conv_id, turn, role or "unknown", text or "")
        for conv_id, turn, role, text in rows
    ]
    normalized_rows.sort(
        key=lambda row: (str(row[0]), -1 if row[1] is None else row[1], *row[2:])
    )
    examples = {}
    for conv_id, conversation in groupby(normalized_rows, key=lambda row: row[0]):
        for part, turns in enumerate(batched(conversation, turns_per_part)):
            for perspective in {role for _, _, role, _ in turns} - {"system"} or [None]:
                rendered, loss_spans = "", []
                for _, _, role, text in turns:
                    header = {perspective: "assistant", "system": "system"}.get(
                        role, f"user name={role}"
                    )
                    start = len(rendered := f"{rendered}<|im_start|>{header}\n")
                    rendered += f"{text}<|im_end|>\n"
                    loss_spans += [{"start": start, "end": len(rendered) - 1}] * (
                        role == perspective
                    )
                num_loss_chars = sum(span["end"] - span["start"] for span in loss_spans)
                examples[conv_id, part, perspective] = (
                    len(turns),
                    rendered,
                    loss_spans,
                    num_loss_chars,
                )
    return examples


def assert_examples(result, expected: dict) -> None:
    rows = collect_sorted_rows(result)
    assert len(rows) == len(expected) and {row[:3]: row[3:] for row in rows} == expected


def test_renders_three_speakers_with_custom_template(spark):
    rows = [(1, 2, "bo", "Hi"), (1, 0, "system", "Rules"), (1, 1, "al", "Hey <<x")]
    rows += [(1, 3, "c\ny", "Yo"), (1, 4, "bo", "")]
    examples = render_perspectives(
        frame(spark, TURNS_SCHEMA, rows),
        template=ChatTemplate("<<", ">>", "me", "from "),
    )
    by_speaker = {row.perspective: row for row in examples.collect()}
    assert by_speaker.keys() == {"al", "bo", "c y"}
    example = by_speaker["bo"]
    assert (
        example.text
        == "<<system\nRules>>\n<<from al\nHey < <x>>\n<<me\nHi>>\n<<from c y\nYo>>\n<<me\n>>\n"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "Hi>>",
        ">>",
    ]


def test_handles_edge_case_turns_and_splits_long_conversations(spark):
    rng = random.Random(0)
    rows = [
        (1, rng.randrange(40), rng.choice("abcde"), f"line {i}") for i in range(300)
    ]
    rows += [
        (2, turn, ("a", None, "system")[turn % 3], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 0, "system", "alone"),
        (4, None, "a", "first"),
        (4, 0, "b", "twice"),
        (4, 0, "b", "twice"),
    ]
    rows += [(None, turn, "a", "stray") for turn in range(20)]
    turns = (
        frame(spark, TURNS_SCHEMA, rows)
        .withColumns({"part": F.lit("clash"), "speaker": F.lit("clash")})
        .repartition(3)
    )
    assert_examples(
        render_perspectives(turns, part_turns=16), build_expected_examples(rows, 16)
    )


def test_empty_input_returns_no_examples(spark):
    assert render_perspectives(frame(spark, TURNS_SCHEMA, [])).collect() == []


def test_job_renders_all_conversations_without_python_udfs(spark, small_tables):
    examples = jobs.chat_perspectives(spark, small_tables)
    assert_examples(
        examples,
        build_expected_examples(
            collect_sorted_rows(
                pq.read_table(table_path(small_tables, "conversations"))
            )
        ),
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(examples))
