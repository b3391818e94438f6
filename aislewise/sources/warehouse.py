"""Lazy access to the thirteen warehouse tables, each with a declared schema."""

from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import cache, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.dates import Month, timestamp_ntz_lit
from aislewise.sources.schemas import DATE, TABLE_SCHEMAS

# The event date or timestamp column of each table that grows over time.
DATE_COLUMN_BY_TABLE = {
    "ticket_lines": "sale_day",
    "loyalty_moves": "move_day",
    "baselines": "baseline_at",
}

# These tables may be partitioned by the month or day of that column: period=2024-02 or day=2024-02-25.
PARTITION_VALUE_FUNCTIONS = {"period": Month.of, "day": lambda day: day}

FILE_COLUMN = "file"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns and any partition columns. Raise `SchemaMismatch` on a missing or mistyped field."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{name}: " + "; ".join(errors))
    return df.select(
        *schema.names,
        *(column for column in PARTITION_VALUE_FUNCTIONS if column in actual_types),
    )


def read_parquet_table(
    spark: SparkSession, path: str, schema: StructType, check: bool = False
) -> DataFrame:
    """Read a Parquet table with a declared schema.

    Spark fills missing columns with nulls. With `check`, the stored schema is validated first
    and a missing or mistyped column raises `SchemaMismatch`.
    """
    if check:
        return enforce_schema(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


class Warehouse:
    """Source tables exposed as lazily loaded attributes, such as `warehouse.ticket_lines`."""

    ticket_lines: DataFrame
    loyalty_moves: DataFrame
    stock_days: DataFrame
    promotions: DataFrame
    baselines: DataFrame
    articles: DataFrame
    stores: DataFrame
    members: DataFrame
    affinity_scores: DataFrame
    campaign_items: DataFrame
    audience_log: DataFrame
    audience_files: DataFrame

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._stored = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(f"the warehouse has no table {name!r}")
        df = self._stored(name).drop(*PARTITION_VALUE_FUNCTIONS, FILE_COLUMN)
        setattr(self, name, df)
        return df

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, check: bool = False
    ) -> "Warehouse":
        """Create a warehouse from tables stored at `<folder>/<table>.parquet`, each a file or a directory."""

        def load_table(name: str) -> DataFrame:
            df = read_parquet_table(
                spark, f"{folder}/{name}.parquet", TABLE_SCHEMAS[name], check
            )
            file_metadata = "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
            return (
                df.selectExpr("*", f"xxhash64({file_metadata}) AS {FILE_COLUMN}")
                if name in DATE_COLUMN_BY_TABLE
                else df
            )

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        """Create a warehouse from the tables or views of a database in the session's catalog."""
        return cls(
            spark,
            lambda name: enforce_schema(
                spark.table(f"{database}.{name}"), TABLE_SCHEMAS[name], name
            ),
        )

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy with the given tables overridden, for example to use model scores instead of stored ones."""
        overrides = {
            name: enforce_schema(df, TABLE_SCHEMAS[name], name)
            for name, df in tables.items()
        }
        return Warehouse(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._stored(name),
        )

    def until(self, cutoff_date: date) -> "Warehouse":
        """Return a view of the warehouse that excludes sales and visits after `cutoff_date`.

        Lookback windows such as "since a month ago" have no upper bound, which is fine for current runs.
        Use this view to replay a historical run without leaking later data.
        """

        def load_table(name: str) -> DataFrame:
            needs_cutoff = name in ("ticket_lines", "loyalty_moves")
            return (
                self._within(name, None, cutoff_date).drop(FILE_COLUMN)
                if needs_cutoff
                else self._stored(name)
            )

        return Warehouse(self.spark, load_table)

    def dated(
        self, name: str, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return a table's rows dated from `first` to `last` inclusive, with partition pruning where available."""
        return self._within(name, first, last).drop(
            *PARTITION_VALUE_FUNCTIONS, FILE_COLUMN
        )

    def outside_files(self, name: str, excluded_ids: Collection[int]) -> DataFrame:
        """Read a dated table with a `file` ID column, skipping the files in `excluded_ids` without opening them.

        A rewritten file gets a new ID. If the table is not a plain scan of its files, as with a view or a replay,
        `file` is null and nothing is skipped.
        """
        df = self._stored(name).drop(*PARTITION_VALUE_FUNCTIONS)
        if FILE_COLUMN not in df.columns:
            return df.withColumn(FILE_COLUMN, F.lit(None).cast("long"))
        return (
            df.where(
                f"{FILE_COLUMN} NOT IN ({', '.join(f'{file_id}L' for file_id in excluded_ids)})"
            )
            if excluded_ids
            else df
        )

    def _within(self, name: str, first: date | None, last: date | None) -> DataFrame:
        df = self._stored(name)
        column = DATE_COLUMN_BY_TABLE[name]
        # Parquet predicate pushdown does not support TIMESTAMP_NTZ, so such tables rely on partition pruning.
        is_date = TABLE_SCHEMAS[name][column].dataType == DATE
        partition_fns = {
            partition: fn
            for partition, fn in PARTITION_VALUE_FUNCTIONS.items()
            if partition in df.columns
        }
        conditions = []
        if first:
            conditions += [
                F.col(column) >= (first if is_date else timestamp_ntz_lit(first))
            ]
            conditions += [
                F.col(partition) >= str(fn(first))
                for partition, fn in partition_fns.items()
            ]
        if last:
            conditions += [
                (
                    F.col(column) <= last
                    if is_date
                    else F.col(column) < timestamp_ntz_lit(last + timedelta(1))
                )
            ]
            conditions += [
                F.col(partition) <= str(fn(last))
                for partition, fn in partition_fns.items()
            ]
        return df.where(reduce(and_, conditions)) if conditions else df
