"""Parquet tables with exactly-once append, merge and upsert operations."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.sources.commits import Commit, write_commit, latest_commit
from aislewise.sources.folders import list_names, unique_name

PARTITION_COLUMN = "part"

# Once a partition spans this many loads, it is compacted into one to limit its file count.
LOADS_PER_PART = 64

Transform = Callable[[DataFrame], DataFrame]
Inputs = Mapping[str, str]


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash keys that have no natural order to a partition ID in the range [0, `num_buckets`)."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def _has_reached_position(commit: Commit, position: int | None) -> bool:
    committed_position = commit.record.get("position")
    return (
        position is not None
        and committed_position is not None
        and position <= committed_position
    )


def _get_partitions_by_load(commit: Commit) -> dict[str, list[int]]:
    return commit.record.get("parts", {})


class PartitionedTable:
    """A partitioned Parquet table where merges rewrite only the affected partitions.

    `partition` computes a row's integer partition ID, such as its month or a hash bucket. It must have low
    cardinality and depend only on the merge key. A partition may hold any number of rows and files.

    A load can specify a `position`, a monotonically increasing offset into the input. The position is committed
    atomically with the rows, and a load that does not advance it is skipped. Write methods return whether the
    load was applied. For unordered sources, a load passes `inputs` instead, mapping each input name to a metadata
    string. These are also committed with the rows, and are retained even if the rows later change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = F.lit(0) if partition is None else partition
        self._spread_by = [] if partition is None else [PARTITION_COLUMN]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._state().number > 0

    def position(self) -> int | None:
        """Return the last committed input position, or None if no load has specified one."""
        return self._state().record.get("position")

    def inputs(self) -> Inputs:
        """Return the inputs recorded by all committed loads."""
        return self._state().record.get("inputs", {})

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or all by default. Later loads do not affect the result."""
        return self._read(self._state(), partitions)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def append(
        self,
        df: DataFrame,
        position: int | None = None,
        fold: Transform = lambda existing_df: existing_df,
        inputs: Inputs | None = None,
    ) -> bool:
        """Append rows without a shuffle. When a partition is due for compaction, `fold` can reduce its rows."""
        commit = self._state()
        if _has_reached_position(commit, position):
            return False
        commit = self._commit(commit, self._with_part(df), set(), position, inputs)
        load_counts = Counter(
            partition
            for ids in _get_partitions_by_load(commit).values()
            for partition in ids
        )
        partitions_to_compact = {
            partition
            for partition, count in load_counts.items()
            if count >= LOADS_PER_PART
        }
        if partitions_to_compact:
            self._replace(commit, partitions_to_compact, fold, position, inputs)
        return True

    def rewrite(
        self,
        df: DataFrame,
        transform: Transform,
        position: int | None = None,
        inputs: Inputs | None = None,
    ) -> bool:
        """Overwrite the partitions that `df` maps to with the result of applying `transform` to their existing rows.

        Finding those partitions scans `df`, so materialize it first if it is expensive to compute.
        """
        commit = self._state()
        if _has_reached_position(commit, position):
            return False
        self._replace(
            commit,
            self.parts_of(df) if _get_partitions_by_load(commit) else set(),
            transform,
            position,
            inputs,
        )
        return True

    def merge(
        self, df: DataFrame, combine: Transform, position: int | None = None
    ) -> bool:
        """Upsert rows. `combine` reduces the union of existing and new rows to one row per key."""
        return self.rewrite(
            df, lambda existing_df: combine(existing_df.unionByName(df)), position
        )

    def accumulate(
        self, totals: DataFrame, key_columns: Sequence[str], position: int
    ) -> bool:
        """Add `totals`, which must have one row per key, to the stored totals by summing all non-key columns."""
        if not self.exists():
            return self.rewrite(totals, lambda _: totals, position)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in key_columns
        ]
        return self.merge(
            totals,
            lambda combined_df: combined_df.groupBy(*key_columns).agg(*sum_exprs),
            position,
        )

    def _state(self) -> Commit:
        return latest_commit(self.spark, self.folder)

    def _read(self, commit: Commit, partitions: Collection[int] | None) -> DataFrame:
        paths = [
            f"{self.folder}/{load}/{PARTITION_COLUMN}={partition}"
            for load, load_partitions in _get_partitions_by_load(commit).items()
            for partition in load_partitions
            if partitions is None or partition in partitions
        ]
        if not paths:
            return self.spark.range(0).drop("id").to(self.schema).where(F.lit(False))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _with_part(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        return typed_df.withColumn(PARTITION_COLUMN, self._partition)

    def _replace(
        self,
        commit: Commit,
        partitions: set[int],
        transform: Transform,
        position: int | None,
        inputs: Inputs | None,
    ) -> None:
        # Rebalance to avoid small files while still splitting very large partitions across tasks.
        df = self._with_part(transform(self._read(commit, partitions))).hint(
            "rebalance", *self._spread_by
        )
        self._commit(commit, df, partitions, position, inputs)

    def _commit(
        self,
        previous: Commit,
        df: DataFrame,
        replaced_ids: set[int],
        position: int | None,
        inputs: Inputs | None,
    ) -> Commit:
        load = unique_name("load")
        df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.folder}/{load}")
        entries = list_names(self.spark, f"{self.folder}/{load}")
        manifest = {
            name: sorted(set(ids) - replaced_ids)
            for name, ids in _get_partitions_by_load(previous).items()
        }
        manifest[load] = sorted(
            int(name.removeprefix(f"{PARTITION_COLUMN}="))
            for name in entries
            if name.startswith(PARTITION_COLUMN)
        )
        record = {
            "position": (
                previous.record.get("position") if position is None else position
            ),
            "inputs": {**previous.record.get("inputs", {}), **(inputs or {})},
            "parts": {name: ids for name, ids in manifest.items() if ids},
        }
        return write_commit(self.spark, self.folder, previous, record)


class UpsertTable:
    """A keyed merge-on-read table for sparse updates that would otherwise rewrite every partition.

    Upserts append only changed rows. Reads return the latest row per key, and periodic compaction drops older ones.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key_columns: Sequence[str]
    ):
        self._versions = PartitionedTable(spark, folder, f"{schema}, version bigint")
        self._keys = key_columns

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions.read()).drop("version")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows, superseding earlier versions of the same keys. This operation is idempotent."""
        self._versions.append(
            df.withColumn("version", F.lit(version)), fold=self._newest
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys)
            .agg(F.max_by(F.struct(*df.columns), "version").alias("row"))
            .select("row.*")
        )
