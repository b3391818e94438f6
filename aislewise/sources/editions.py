"""Atomic report publishing. An edition is a version of a report's tables that replaces the previous one."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StructField, StructType

from aislewise.parallel import run_concurrently
from aislewise.sources.commits import write_commit, latest_commit
from aislewise.sources.folders import unique_name

log = logging.getLogger(__name__)

# Use standard quoting and disable whitespace trimming so that values round-trip unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT}

# Nulls are written as empty fields and empty strings as "". Spark needs a null sentinel to distinguish them on read.
READ_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT | {"nullValue": "\0null\0"}}


@dataclass(frozen=True)
class Output:
    """A table to publish, with its file format and partition columns."""

    frame: DataFrame
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Edition:
    """One version of a report, with its tables and run metadata (`notes`)."""

    spark: SparkSession
    folder: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def row_counts(self) -> dict[str, int]:
        """Row count per table, recorded at write time."""
        return {name: self.tables[name]["rows"] for name in sorted(self.tables)}

    def path(self, name: str) -> str:
        """Return the path to a table's data files."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.load(
            self.path(name),
            metadata["format"],
            schema,
            **READ_OPTIONS[metadata["format"]],
        )
        return df.select(*schema.names)

    def add(self, tables: Mapping[str, DataFrame | Output]) -> None:
        """Write tables concurrently to a staged edition. They can be read back immediately."""
        run_concurrently(
            self.spark,
            *(partial(self._write, name, table) for name, table in tables.items()),
        )

    def _write(self, name: str, table: DataFrame | Output) -> None:
        output = table if isinstance(table, Output) else Output(table)
        observation = Observation()
        writer = output.frame.observe(
            observation, F.count("*").alias("rows")
        ).write.partitionBy(*output.partition_by)
        writer.save(self.path(name), output.format, **WRITE_OPTIONS[output.format])
        self.tables[name] = {
            "format": output.format,
            "rows": observation.get["rows"],
            "schema": output.frame.schema.jsonValue(),
        }


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[Edition]:
    """Stage an edition under `folder` and commit it only if the block exits without an error."""
    name = unique_name("edition")
    edition = Edition(spark, f"{folder}/{name}")
    yield edition
    record = {"edition": name, "notes": edition.notes, "tables": edition.tables}
    write_commit(spark, folder, latest_commit(spark, folder), record)
    log.info(
        "Published %s: rows %s, notes %s",
        edition.folder,
        edition.row_counts,
        edition.notes,
    )


def publish_edition(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame | Output]
) -> Edition:
    """Publish the tables as the current edition under `folder`."""
    with new_edition(spark, folder) as edition:
        edition.add(tables)
    return edition


def current_edition(spark: SparkSession, folder: str) -> Edition:
    """Return the latest edition published under `folder`."""
    record = latest_commit(spark, folder).record
    if not record:
        raise FileNotFoundError(f"nothing has been published under {folder}")
    return Edition(
        spark, f"{folder}/{record['edition']}", record["tables"], record["notes"]
    )


def sanitize_for_export(df: DataFrame, refreshed_on: date) -> DataFrame:
    """Prepare a spreadsheet export: format dates as yyyy-MM-dd, null out NaN and infinity, and add a refresh date."""

    def sanitize_column(column: StructField) -> Column | str:
        if isinstance(column.dataType, DateType):
            return F.date_format(column.name, "yyyy-MM-dd").alias(column.name)
        if isinstance(column.dataType, DoubleType | FloatType):
            return F.when(F.abs(column.name) < float("inf"), F.col(column.name)).alias(
                column.name
            )
        return column.name

    return df.select(
        *map(sanitize_column, df.schema),
        F.lit(refreshed_on.isoformat()).alias("refreshed_on"),
    )
