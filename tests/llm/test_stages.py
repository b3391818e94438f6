from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aislewise.llm.stages import read_final_result, run_stages
from aislewise.sources.commits import list_superseded_paths
from tests.llm.support import to_multiset, documents

STAGE_TRANSFORMS = {
    "filter": lambda df: df.where("doc_id <> 1"),
    "double": lambda df: df.withColumn("text", F.repeat("text", 2)),
    "measure": lambda df: df.select("doc_id", F.length("text").alias("length")),
}


class RecordingPipeline:
    """A three-stage test pipeline that records which stages run and can inject a write failure into one of them."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.input = str(folder / "input")
        self.output = str(folder / "output")
        self.ran = []

    def add(self, *rows: tuple) -> None:
        documents(self.spark, rows).withColumn("_metadata", F.lit("mine")).write.mode(
            "append"
        ).parquet(self.input)

    def run(
        self,
        stage_names=tuple(STAGE_TRANSFORMS),
        failing: str | None = None,
        fresh: bool = False,
    ) -> list[tuple]:
        def make_stage(name: str):
            def transform(df):
                self.ran.append(name)
                return (
                    df.select(F.raise_error("stop").cast("int"))
                    if name == failing
                    else STAGE_TRANSFORMS[name](df)
                )

            return name, transform

        self.ran.clear()
        results = run_stages(
            self.spark.read.parquet(self.input),
            list(map(make_stage, stage_names)),
            self.output,
            fresh,
        )
        return [(result.name, result.rows, result.text_bytes) for result in results]

    def published(self):
        return to_multiset(read_final_result(self.spark, self.output))


@pytest.fixture
def chain(spark, tmp_path) -> RecordingPipeline:
    return RecordingPipeline(spark, tmp_path)


def test_failed_run_resumes_after_last_completed_stage(spark, chain):
    chain.add((0, "é"), (1, "gone"), (2, None))
    with pytest.raises(PySparkException):
        chain.run(failing="double")
    with pytest.raises(FileNotFoundError):
        chain.published()

    expected_metrics = [("filter", 2, 2), ("double", 2, 4), ("measure", 2, None)]
    assert (chain.run(), chain.ran) == (expected_metrics, ["double", "measure"])
    assert chain.published() == {(0, 2): 1, (2, None): 1}
    orphaned_dirs = [
        Path(path).name
        for path in list_superseded_paths(spark, chain.output)
        if "_commits" not in path
    ]
    assert [name.split("-")[1] for name in orphaned_dirs] == ["double"]

    assert (chain.run(), chain.ran) == (expected_metrics, [])
    assert (chain.run(fresh=True), chain.ran) == (
        expected_metrics,
        list(STAGE_TRANSFORMS),
    )


def test_new_input_restarts_pipeline_and_keeps_previous_result_until_completion(chain):
    chain.add((0, "a"))
    chain.run()
    chain.add((3, "bc"))
    with pytest.raises(PySparkException):
        chain.run(failing="measure")
    assert (chain.ran, chain.published()) == (list(STAGE_TRANSFORMS), {(0, 2): 1})
    chain.run()
    assert (chain.ran, chain.published()) == (["measure"], {(0, 2): 1, (3, 4): 1})


def test_modified_pipeline_reruns_from_first_changed_stage(chain):
    chain.add((0, "a"))
    chain.run()
    chain.run(["filter", "measure"])
    assert (chain.ran, chain.published()) == (["measure"], {(0, 1): 1})
    chain.run(["filter"])
    assert (chain.ran, chain.published()) == ([], {(0, "a", "mine"): 1})


def test_empty_input(chain):
    chain.add()
    assert chain.run() == [("filter", 0, 0), ("double", 0, 0), ("measure", 0, None)]
    assert not chain.published()
