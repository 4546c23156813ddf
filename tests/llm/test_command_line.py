"""Test the corpus jobs through the command-line interface, using synthetic tables."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd

from shelfscout.llm.__main__ import JOBS, main
from shelfscout.sources.tables import table_path
from tests.llm.corpus import token_ids


def run_job_and_read_result(
    data_dir, job: str, *settings: str, **tables: dict
) -> pd.DataFrame:
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(table_path(str(data_dir), name))
    main(["run", job, str(data_dir), *settings, "--save", f"{data_dir}/result"])
    return pd.read_parquet(f"{data_dir}/result")


def test_every_job_is_listed(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        job.__name__ for job in JOBS
    ]


def test_saved_sequences_contain_token_ids_of_every_document(spark, tmp_path):
    texts = ["a short text", None, "and a somewhat longer one"]
    documents = {"doc_id": range(3), "text": texts}
    [sequence] = run_job_and_read_result(
        tmp_path, "training_sequences", "end_id=7", documents=documents
    ).itertuples()
    segments = map(
        list, np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    )
    assert dict(zip(sequence.doc_ids, segments)) == {
        key: [*token_ids(text)[:-1], 7] for key, text in enumerate(texts)
    }


def test_blocklists_apply_from_their_effective_date(spark, tmp_path):
    captures = {
        "page_id": [1, 2],
        "url": "http://a.example/x",
        "fetched_at": [date(2024, 1, 1), date(2024, 3, 1)],
    }
    entries = {
        "list_name": ["spam"],
        "pattern": "a.example",
        "action": "block",
        "dated_at": date(2024, 2, 1),
    }
    verdicts = run_job_and_read_result(
        tmp_path, "url_verdicts", captures=captures, url_lists=entries
    )
    assert dict(zip(verdicts.page_id, verdicts.blocked)) == {1: False, 2: True}
