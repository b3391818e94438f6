"""Run a pipeline of corpus stages, checkpointing to an output folder so that an interrupted run can resume.

Each stage writes to a new folder and is then committed, so nothing is overwritten and partial output is
never read. `commits.list_superseded_paths` lists the folders that are no longer needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import total
from aislewise.sources.commits import write_commit, latest_commit
from aislewise.sources.folders import unique_name

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """A stage's output metrics and output subfolder (`part`). `text_bytes` is None if there is no `text` column."""

    name: str
    part: str
    rows: int
    text_bytes: int | None = None


def _hash_file_metadata(df: DataFrame) -> int | None:
    """Fingerprint a DataFrame's source files by hashing their paths, sizes and modification times."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        df.select(file_hash.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
    )


def _write(df: DataFrame, stage_name: str, folder: str) -> StageResult:
    subfolder = unique_name(f"load-{stage_name}")
    observation = Observation()
    metrics = [F.count("*").alias("rows")]
    if "text" in df.columns:
        metrics.append(total(F.octet_length("text")).alias("text_bytes"))
    df.observe(observation, *metrics).write.parquet(f"{folder}/{subfolder}")
    return StageResult(stage_name, subfolder, **observation.get)


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], folder: str, full_refresh: bool = False
) -> list[StageResult]:
    """Run named stages in order on a file-backed DataFrame, each reading the previous stage's persisted output.

    Leading stages completed by a previous run are skipped if their names and the input files are unchanged.
    Changes to a stage's logic are not detected: rename the stage, or set `full_refresh` to rerun all stages.
    """
    spark = docs.sparkSession
    commit = latest_commit(spark, folder)
    input_hash = _hash_file_metadata(docs)
    previous_stages = (
        commit.record.get("stages", [])
        if commit.record.get("input") == input_hash and not full_refresh
        else []
    )
    reusable_stages = takewhile(
        lambda pair: pair[0]["name"] == pair[1][0], zip(previous_stages, stages)
    )
    results = [StageResult(**result) for result, _ in reusable_stages]

    def build_commit_record(published_part: str | None) -> dict:
        parts = [result.part for result in results]
        return {
            "input": input_hash,
            "stages": list(map(asdict, results)),
            "parts": parts,
            "edition": published_part,
        }

    for stage_name, transform in stages[len(results) :]:
        input_df = (
            spark.read.parquet(f"{folder}/{results[-1].part}") if results else docs
        )
        results.append(_write(transform(input_df), stage_name, folder))
        commit = write_commit(
            spark, folder, commit, build_commit_record(commit.record.get("edition"))
        )
    if results and commit.record["edition"] != results[-1].part:
        write_commit(spark, folder, commit, build_commit_record(results[-1].part))
    return results


def read_final_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read the final stage's output from the latest completed run. Raises `FileNotFoundError` if there is none."""
    published_part = latest_commit(spark, folder).record.get("edition")
    if published_part is None:
        raise FileNotFoundError(f"no run has finished under {folder}")
    return spark.read.parquet(f"{folder}/{published_part}")
