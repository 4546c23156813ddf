"""Tests for raw file ingestion. The malformed lines in these tests are synthetic."""

from __future__ import annotations

import gzip
import logging
import random

import pytest

from shelfscout.operators.ingest import RawDataset
from shelfscout.plans import ingest
from shelfscout.sources.delimited import LABELS, PRODUCTS, QUERIES, with_fields
from shelfscout.sources.delivery import export_files, read_feed_lines
from shelfscout.sources.multiline import merge_multiline_records
from shelfscout.sources.tables import load_table, load_published_table
from tests.helpers import frame, collect_sorted_rows


def create_feed_lines_df(spark, file_spec, *files: list[str]):
    rows = [
        (file_id, line_no, file_spec.file_name, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    return frame(spark, "feed_lines", rows)


def parse_records_by_character(text: str) -> list[tuple[int, list[str]]]:
    """Parse tab-delimited text and return (starting line number, fields) for each record."""
    records, line_no, state = [(1, [""])], 1, "start"
    for character in text:
        fields = records[-1][1]
        line_no += character == "\n"
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif state == "start" and character == '"':
            state = "quoted"
        elif character == "\n":
            records = [*records, (line_no, [""])]
            state = "start"
        elif character == "\t":
            fields.append("")
            state = "start"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return records


def generate_random_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices('""\t\tab é\\', k=rng.randrange(7))) for _ in range(count)
    ]


def test_fields_match_reference_parser(spark):
    lines = generate_random_lines(0, 3000)
    parsed_df = with_fields(create_feed_lines_df(spark, QUERIES, lines)).select(
        "line_no", "fields"
    )
    assert collect_sorted_rows(parsed_df) == [
        (line_no, parse_records_by_character(line)[0][1])
        for line_no, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("stretch_lines", [1, 3, 1000])
def test_multiline_parsing_is_independent_of_chunk_size(spark, stretch_lines):
    files = [generate_random_lines(seed, 150) for seed in range(12)]
    records = with_fields(
        merge_multiline_records(
            create_feed_lines_df(spark, QUERIES, *files), stretch_lines
        )
    )
    expected = [
        (file_id, *record)
        for file_id, lines in enumerate(files)
        for record in parse_records_by_character("\n".join(lines))
    ]
    assert (
        collect_sorted_rows(records.select("file_id", "line_no", "fields")) == expected
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_long_quoted_field_is_not_truncated(spark, multiline):
    lines = create_feed_lines_df(
        spark, QUERIES, [QUERIES.header, '1\t"' + '5"" wide ' * 100_000 + '"\tShelf']
    )
    assert (
        RawDataset(lines).records(QUERIES, multiline).first().query
        == '5" wide ' * 100_000
    )


def test_labels_are_cast_scored_and_flagged_when_malformed(spark):
    expected = {
        "1\t2\t3\tExact": (1, 2, 3, "Exact", None, 1.0),
        '"2"\t-2\t9223372036854775807\t"PARTIAL"': (
            2,
            -2,
            2**63 - 1,
            "PARTIAL",
            None,
            0.75,
        ),
        '3\t""\t\t exact': (3, None, None, " exact", None, 0.0),
        "4\t2.0\t9223372036854775808\tother": (
            4,
            None,
            None,
            "other",
            "bad_number",
            0.0,
        ),
        "5\tabc": (5, None, None, None, "too_few_fields", 0.0),
        "6\t1\t1\tirrelevant\t": (6, 1, 1, "irrelevant", "too_many_fields", 0.0),
    }
    records = RawDataset(
        create_feed_lines_df(spark, LABELS, [LABELS.header, "", " \t", *expected])
    ).records(LABELS)
    assert collect_sorted_rows(records.drop("file_id", "line_no")) == list(
        expected.values()
    )


def test_files_with_invalid_header_are_rejected_and_reported(spark, caplog, tmp_path):
    invalid_files = [["query\tquery_id\tquery_class", "lamp\t1\tLamp"]] * 25
    with caplog.at_level(logging.WARNING):
        dataset = RawDataset(
            create_feed_lines_df(
                spark, QUERIES, [QUERIES.header, "1\toak\tTable"], *invalid_files
            )
        )
    assert "Refused 25 file(s)" in caplog.text
    assert collect_sorted_rows(dataset.records(QUERIES).select("file_id", "query")) == [
        (0, "oak")
    ]
    dataset.store(str(tmp_path))
    rejected_df = load_published_table(spark, str(tmp_path), "refused_files")
    assert collect_sorted_rows(rejected_df) == [
        (file_id, QUERIES.file_name, 1) for file_id in range(1, 26)
    ]


def test_oversized_record_error_reports_file_and_line(spark):
    lines = create_feed_lines_df(
        spark,
        QUERIES,
        [QUERIES.header, "1\toak", '2\t"never closed', *["3\tlamp"] * 50],
    )
    assert merge_multiline_records(lines, most_bytes=400).count() == 3
    with pytest.raises(Exception, match="line 3 of file 0"):
        merge_multiline_records(lines, most_bytes=300).collect()


def test_ingest_is_idempotent(spark, awkward_tables, tmp_path):
    def run_ingest() -> list:
        report = collect_sorted_rows(
            ingest.catalog_ingest(spark, awkward_tables, str(tmp_path))
        )
        return [
            report,
            *(
                collect_sorted_rows(load_table(spark, str(tmp_path), file_spec.table))
                for file_spec in (PRODUCTS, QUERIES, LABELS)
            ),
        ]

    assert run_ingest() == run_ingest()


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    label_lines = [
        LABELS.header,
        *(f"{i}\t1\t2\tExact" if i % 9 else "" for i in range(300)),
    ]
    (tmp_path / "label-2024.csv").write_bytes("\r\n".join(label_lines).encode())
    (tmp_path / "query.csv.gz").write_bytes(
        gzip.compress(f"{QUERIES.header}\n1\tcafé\t\n".encode())
    )
    (tmp_path / "product.csv").mkdir()
    (tmp_path / "product.csv" / "part-0").write_text(PRODUCTS.header)
    (tmp_path / "notes.txt").write_text("not a delivery")

    lines = read_feed_lines(spark, str(tmp_path)).select(
        "file_name", "line_no", "line_text"
    )
    assert collect_sorted_rows(lines) == [
        *(("label.csv", line_no, line) for line_no, line in enumerate(label_lines, 1)),
        ("product.csv", 1, PRODUCTS.header),
        ("query.csv", 1, QUERIES.header),
        ("query.csv", 2, "1\tcafé\t"),
    ]


def test_export_splits_large_file_and_repeats_header(spark, tmp_path):
    export_files(
        create_feed_lines_df(
            spark, LABELS, ["head", "a", "", "c", "d", "e"], ["alone"]
        ),
        str(tmp_path / "out"),
        lines_per_file=2,
    )
    part_contents = [
        path.read_text() for path in sorted((tmp_path / "out").rglob("part-*.txt"))
    ]
    assert part_contents == ["head\na\n\n", "head\nc\nd\n", "head\ne\n", "alone\n"]
