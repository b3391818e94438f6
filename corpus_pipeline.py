"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output, and all but the last preserve the input columns.
Null text is treated as empty, repeated rows are treated as duplicates, and empty input produces no sequences.
"""

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm.line_dedup import drop_repeated_lines
from aislewise.llm.packing import pack_pieces
from aislewise.llm.quality_rules import drop_rejected
from aislewise.llm.queries import read_table, build_training_chunks
from aislewise.llm.secret_scan import redact_secrets
from aislewise.llm.stages import StageResult, run_stages
from aislewise.llm.text_duplicates import drop_near_duplicates
from aislewise.session import build_session
from aislewise.sources.scratch import materialize, scratch_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty ones."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are kept, even if their text becomes empty."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and texts without credentials are unchanged."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks into sequences. An empty text yields one end-of-document token."""
    return pack_pieces(build_training_chunks(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str, force_rerun: bool = False
) -> list[StageResult]:
    """Like `run`, but checkpoint each stage's result under `output_dir` so an interrupted run can resume."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        read_table(spark, sf_dir, "documents"), stages, output_dir, force_rerun
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's output statistics and location as JSON."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        metavar="FOLDER",
        help="folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the stages' results are kept",
    )
    parser.add_argument(
        "--fresh",
        action="store_true",
        help="also run the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    results = run_with_checkpoints(
        build_session("aislewise corpus"), args.corpus, args.output, args.fresh
    )
    print(json.dumps(list(map(asdict, results)), indent=2))


if __name__ == "__main__":
    main()
