"""Tests for point-in-time URL filtering against a per-capture replay of list entries. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfscout.bounded import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from shelfscout.llm.url_lists import (
    classify_captures,
    join_candidate_rules,
    validity_intervals,
)
from tests.helpers import frame, get_physical_plan, collect_sorted_rows

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, dated_at timestamp_ntz"
)
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 2),
        ("block", 3),
        ("remove", 5),
        ("remove", 6),
        (" Block", 8),
        ("allow", 8),
        ("allow", 9),
    ]
    rows = [
        ("spam", "HTTP://Shop.example.com./", action, day(day_of_month))
        for action, day_of_month in history * 2
    ]
    rows += [
        (None, "example.org/a/", "block", None),
        ("spam", None, "block", day(1)),
        ("spam", "", "block", day(1)),
    ]
    rows += [
        ("spam", "example.net", None, day(1)),
        ("spam", "example.net", "unheard of", day(1)),
    ]
    assert collect_sorted_rows(
        validity_intervals(
            frame(spark, ENTRIES_SCHEMA, rows).withColumn("valid_to", F.lit("clash"))
        )
    ) == [
        ("spam", "shop.example.com", "allow", day(9), None),
        ("spam", "shop.example.com", "block", day(2), day(5)),
        ("spam", "shop.example.com", "block", day(8), day(9)),
        (None, "example.org/a", "block", None, None),
    ]


def test_rules_match_by_host_path_and_fetch_time(spark):
    entries = [
        ("spam", "example.com", "block", day(2)),
        ("spam", "example.com", "remove", day(9)),
        ("own", "example.com/docs", "allow", None),
        ("own", "[2001:db8::1]", "block", day(1)),
    ]
    cases = [
        ("https://example.com", day(1), False),
        ("https://example.com", day(2), True),
        ("https://example.com", day(9), False),
        ("https://example.com", None, False),
        (" HTTPS://someone@WWW.Example.COM.:8080/x?to=/docs#/docs", day(3), True),
        ("example.com/docs2", day(3), True),
        ("//a.example.com//docs/b/c", day(3), False),
        ("http://notexample.com", day(3), False),
        ("http://example.com.example.org/example.com?@example.com", day(3), False),
        ("http://[2001:DB8::1]:80/", None, True),
        (f"http://{'a.' * 20_000}example.com{'/b' * 20_000}", day(3), True),
        *((url, day(3), False) for url in (None, "", "://", "not a url")),
    ]
    rows = [
        (page_id or None, url, time) for page_id, (url, time, _) in enumerate(cases)
    ]
    captures = frame(spark, CAPTURES_SCHEMA, rows * 2).withColumns(
        {"pattern": F.lit("clash"), "blocked": F.lit(1)}
    )
    classified = classify_captures(
        captures, validity_intervals(frame(spark, ENTRIES_SCHEMA, entries))
    )
    actual = sorted((row.page_id or 0, row.blocked) for row in classified.collect())
    assert actual == list(enumerate(blocked for _, _, blocked in cases))
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(classified)
    )


@pytest.mark.parametrize(
    "budgets", [{}, {BROADCAST_BYTES_SETTING: 1, HOT_KEY_ROWS_SETTING: 50}]
)
def test_classification_matches_replay_of_list_entries(spark, configure, budgets):
    configure(budgets)
    choice = random.Random(0).choice
    actions = ["remove", "allow", "block"]
    hosts = ["example.com", "a.example.com", "b.a.example.com", "example.org"]
    paths = ["", "/x", "/x/y", "/z"]
    entries = [
        (
            choice("pq"),
            choice(hosts),
            choice(paths),
            choice(actions),
            day(choice(range(1, 29))),
        )
        for _ in range(80)
    ]
    captures = [
        (page_id, choice(hosts), choice(paths), day(choice(range(1, 29))))
        for page_id in range(600)
    ]

    def is_blocked(host: str, path: str, fetched_at: datetime) -> bool:
        history = sorted(
            (entry for entry in entries if entry[4] <= fetched_at),
            key=lambda e: (e[4], actions.index(e[3])),
        )
        latest_actions = {entry[:3]: entry[3] for entry in history}
        matching_rules = [
            (len(suffix), len(prefix), action == "block")
            for (_, suffix, prefix), action in latest_actions.items()
            if action != "remove"
            and f".{host}".endswith(f".{suffix}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        return max(matching_rules, default=[False])[-1]

    entries_df = frame(
        spark,
        ENTRIES_SCHEMA,
        [
            (name, host + path, action, time)
            for name, host, path, action, time in entries
        ],
    )
    captures_df = frame(
        spark,
        CAPTURES_SCHEMA,
        [
            (page_id, f"http://{host}{path}", time)
            for page_id, host, path, time in captures
        ],
    )
    classified = classify_captures(
        captures_df.repartition(3), validity_intervals(entries_df)
    )
    assert collect_sorted_rows(classified.select("page_id", "blocked")) == [
        (page_id, is_blocked(*fields)) for page_id, *fields in captures
    ]


@pytest.mark.parametrize(
    ("time_type", "settings"),
    [
        ("timestamp_ntz", {"spark.sql.session.timeZone": "Europe/Berlin"}),
        ("timestamp", {BROADCAST_BYTES_SETTING: 1, HOT_KEY_ROWS_SETTING: 500}),
    ],
)
def test_long_history_matches_replay_across_dst_transition(
    spark, configure, time_type, settings
):
    configure(settings)
    choice = random.Random(0).choice
    tick = timedelta(microseconds=1)
    gaps = [tick * 7 ** choice(range(11 if i < 500 else 16)) for i in range(900)]
    entry_times = list(accumulate(gaps, initial=datetime(2024, 3, 31, 1)))
    actions = [choice(["block", "allow", "remove"]) for _ in entry_times]
    fetch_times = [
        *(time + offset * tick for time in entry_times for offset in (-1, 0, 1)),
        None,
    ]

    def is_blocked(fetched_at: datetime | None) -> bool:
        num_applied = bisect_right(entry_times, fetched_at or datetime.max)
        return num_applied > 0 and actions[num_applied - 1] == "block"

    entries_df = frame(
        spark,
        ENTRIES_SCHEMA,
        [("spam", "example.com", *entry) for entry in zip(actions, entry_times)],
    )
    captures_df = frame(
        spark,
        CAPTURES_SCHEMA,
        [(page_id, "example.com", time) for page_id, time in enumerate(fetch_times)],
    )
    intervals = validity_intervals(
        entries_df.withColumn("dated_at", F.col("dated_at").cast(time_type))
    )
    classified = classify_captures(
        captures_df.withColumn("fetched_at", F.col("fetched_at").cast(time_type)),
        intervals,
    )
    assert collect_sorted_rows(classified.select("page_id", "blocked")) == list(
        enumerate(map(is_blocked, fetch_times))
    )


def test_candidate_join_fan_out_is_bounded_for_long_history(spark):
    days = spark.range(20_000).selectExpr(
        "'example.com' AS pattern", "DATE '1960-01-01' + int(id) AS day"
    )
    rules = days.selectExpr(
        "pattern", "struct(day AS valid_from, day + 1 AS valid_to) AS rule"
    )
    candidates = join_candidate_rules(
        days.withColumnRenamed("day", "fetched_at"), rules
    )
    num_matches, num_candidates = candidates.selectExpr(
        "count_if(rule.valid_from = fetched_at)", "count(*)"
    ).first()
    assert num_matches == 20_000 and num_candidates <= 18 * num_matches


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    empty_intervals = validity_intervals(frame(spark, ENTRIES_SCHEMA, []))
    assert (
        not classify_captures(
            frame(spark, CAPTURES_SCHEMA, [(1, "example.com", day(1))]), empty_intervals
        )
        .first()
        .blocked
    )
    assert (
        classify_captures(frame(spark, CAPTURES_SCHEMA, []), empty_intervals).collect()
        == []
    )
