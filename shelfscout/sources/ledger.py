"""Append-only commit log of small JSON records. A commit makes completed writes visible to readers."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import SparkSession

from shelfscout.sources import files


class CommitLog:
    """Stores one file per commit, numbered consecutively from 1. Designed for one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if the log is empty. Binary search keeps this cheap for long logs."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_missing
            )
            - 1
        )

    def read(self, commit_number: int) -> dict:
        return files.read_json(self._spark, self._path(commit_number))

    def newest(self) -> dict:
        """Return the latest record, or raise FileNotFoundError if the log is empty."""
        return self.read(max(self.last_number(), 1))

    def read_all(self) -> list[dict]:
        return [
            self.read(commit_number)
            for commit_number in range(1, self.last_number() + 1)
        ]

    def append(self, record: dict, after: int | None = None) -> int:
        """Append a record and return its commit number.

        Pass ``after`` for optimistic concurrency control: FileExistsError is raised if a later commit exists.
        """
        commit_number = (self.last_number() if after is None else after) + 1
        files.write_json(self._spark, self._path(commit_number), record)
        return commit_number

    def _is_missing(self, commit_number: int) -> bool:
        return not files.exists(self._spark, self._path(commit_number))

    def _path(self, commit_number: int) -> str:
        return f"{self._folder}/{commit_number:08d}.json"
