"""A sequentially numbered commit log for atomic updates to a directory.

Data is always written to new paths first, then referenced by a small JSON commit record. Readers use the
latest record, so a run that fails partway has no visible effect. Nothing is overwritten or deleted.
Assumes a single writer per directory at a time.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from aislewise.sources.folders import create_file, list_names, read_text


@dataclass(frozen=True)
class Commit:
    """A snapshot of a directory's state. Number 0 with an empty record means nothing has been committed."""

    number: int
    record: dict[str, Any]


def _record_file(folder: str, number: int) -> str:
    return f"{folder}/_commits/{number:010d}.json"


def _commit_numbers(spark: SparkSession, folder: str) -> list[int]:
    file_names = list_names(spark, f"{folder}/_commits")
    return [
        int(name.removesuffix(".json")) for name in file_names if name.endswith(".json")
    ]


def latest_commit(spark: SparkSession, folder: str) -> Commit:
    """Return the latest commit under `folder`, or an empty commit 0 if there is none."""
    number = max(_commit_numbers(spark, folder), default=0)
    return Commit(
        number,
        json.loads(read_text(spark, _record_file(folder, number))) if number else {},
    )


def write_commit(
    spark: SparkSession, folder: str, previous: Commit, record: dict[str, Any]
) -> Commit:
    """Write `record` as the next commit. Raise `FileExistsError` if another run has committed since `previous`."""
    create_file(
        spark,
        _record_file(folder, previous.number + 1),
        json.dumps(record, indent=1, default=str).encode(),
    )
    return Commit(previous.number + 1, record)


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the editions, loads and commit records not referenced by the latest commit, for retention cleanup.

    Call this only while nothing is writing to `folder`, since uncommitted data also appears unreferenced.
    """
    commit = latest_commit(spark, folder)
    in_use = {commit.record.get("edition"), *commit.record.get("parts", ())}
    stale_dirs = [
        name
        for name in list_names(spark, folder)
        if name.startswith(("edition-", "load-")) and name not in in_use
    ]
    stale_records = [
        _record_file(folder, number)
        for number in _commit_numbers(spark, folder)
        if number < commit.number
    ]
    return sorted([f"{folder}/{name}" for name in stale_dirs] + stale_records)
