"""Readers for manually maintained CSV lists and directories of CSV exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.sources.warehouse import SchemaMismatch

ListInput = DataFrame | str | Sequence[str]

CSV_NAME_PATTERN = r"\.csv\z"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a CSV file, matching them by header name.

    Types are not inferred, so codes keep their leading zeros. Extra columns and column order are ignored.
    A missing column or a value that cannot be cast raises an error.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    missing = [name for name in schema.names if name not in raw_df.columns]
    if missing:
        raise SchemaMismatch(f"{path} lacks the columns {missing}")
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def resolve_list_input(
    spark: SparkSession, source: ListInput, schema: StructType
) -> DataFrame:
    """Resolve a job's list argument from a DataFrame, a CSV path or, for a single column, a sequence of values."""
    if isinstance(source, DataFrame):
        return source.select(*schema.names)
    if isinstance(source, str):
        return read_csv(spark, source, schema)
    (column_name,) = schema.names
    return spark.tvf.explode(F.lit(list(source)).cast("array<string>")).toDF(
        column_name
    )


def filter_by_file_name(
    lines: DataFrame, pattern: str = CSV_NAME_PATTERN, exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep lines whose file name matches the regex `pattern` and is not in `exclude`."""
    return lines.where(
        F.col("file_name").rlike(pattern) & ~F.col("file_name").isin(list(exclude))
    )


def _path_segment(index: int) -> Column:
    """Extract and decode one file path segment. Spark percent-encodes paths but leaves plus signs unescaped."""
    segment = F.element_at(F.split("file_path", "/"), index)
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def read_folder_lines(
    spark: SparkSession, folders: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """Read text files into the `audience_files` schema, pairing each data line with its file's header.

    Large files are read in splits. A line number is the split's byte offset plus the line's position in the
    split, so line numbers increase within a file but may have gaps.
    """
    raw_df = spark.read.text(
        [folders] if isinstance(folders, str) else list(folders), pathGlobFilter=glob
    )
    lines = raw_df.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
    )
    splits = (
        lines.groupBy("file_path", "file_block_start")
        .agg(
            F.min("serial").alias("first_serial"),
            F.min_by("value", "serial").alias("first_line"),
        )
        .withColumns(
            {
                "header_text": F.first("first_line").over(
                    Window.partitionBy("file_path").orderBy("file_block_start")
                ),
                "folder": _path_segment(-2),
                "file_name": _path_segment(-1),
            }
        )
    )
    line_no = F.col("file_block_start") + F.col("serial") - F.col("first_serial") + 1
    return (
        lines.join(splits, ["file_path", "file_block_start"])
        .select(
            "folder",
            "file_name",
            line_no.alias("line_no"),
            "header_text",
            F.col("value").alias("line_text"),
        )
        .where("line_no > 1")
    )
