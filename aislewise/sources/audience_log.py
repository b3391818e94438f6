"""Persistent audience log recording which members were contacted about each subclass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.schemas import AUDIENCE_LOG_SCHEMA, TEXT, build_schema
from aislewise.sources.stored_table import Inputs, PartitionedTable, hash_bucket

# Campaigns are hashed into this many partitions so that updating one rarely rewrites another.
CAMPAIGN_BUCKETS = 1024

# `source` holds the file name for rows loaded from a legacy audience file.
STORED_SCHEMA = build_schema(
    **{field.name: field.dataType for field in AUDIENCE_LOG_SCHEMA}, source=TEXT
)

UPSERT_KEY = ["campaign", "profile", "member_id", "subclass_id"]


class AudienceChangedError(ValueError):
    """Raised when an already logged campaign is rebuilt with different offers."""


def _message_key() -> Column:
    return F.struct(
        F.upper("campaign").alias("campaign"), "launch_date", "member_id", "subclass_id"
    )


def _latest_per_key(df: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in STORED_SCHEMA.names
        if name not in UPSERT_KEY and name != "launch_date"
    ]
    latest = F.max(F.struct("launch_date", *value_columns)).alias("latest")
    return (
        df.withColumn("campaign", F.upper("campaign"))
        .groupBy(*UPSERT_KEY)
        .agg(latest)
        .select("*", "latest.*")
    )


class AudienceLog:
    """Audience log stored under `folder`. All writes are atomic and idempotent.

    Writes match campaign names case-insensitively.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(
            spark,
            folder,
            STORED_SCHEMA,
            hash_bucket(CAMPAIGN_BUCKETS, F.upper("campaign")),
        )

    def read(self) -> DataFrame:
        """Return the log with the nine columns of `AUDIENCE_LOG_SCHEMA`."""
        return self.table.read().select(*AUDIENCE_LOG_SCHEMA.names)

    def start_from(self, existing_df: DataFrame) -> None:
        """Seed this log from an existing one. No-op if this log has already been written to."""
        if not self.table.exists():
            self.table.append(existing_df.to(STORED_SCHEMA))

    def append(self, df: DataFrame, inputs: Inputs | None = None) -> None:
        """Append messages that are not already logged. Missing columns are stored as null."""
        df = df.to(STORED_SCHEMA)
        logged_keys = (
            self.table.read(self.table.parts_of(df))
            .select(_message_key().alias("message"))
            .distinct()
        )
        self.table.append(
            df.join(logged_keys, _message_key() == F.col("message"), "left_anti"),
            inputs=inputs,
        )

    def append_files(self, df: DataFrame) -> None:
        """Append all rows, including duplicates, from each `source` file not yet loaded for its campaign.

        Loaded files are tracked in the commit, so they are skipped even if their rows were later changed or removed.
        """
        file_key = F.concat_ws("/", F.lit("file"), F.upper("campaign"), "source")
        new_file_keys = {
            key for (key,) in df.select(file_key).distinct().collect()
        } - set(self.table.inputs())
        if new_file_keys:
            self.table.append(
                df.where(file_key.isin(new_file_keys)),
                inputs=dict.fromkeys(new_file_keys, "loaded"),
            )

    def record_audience(
        self, campaign: str, offers: DataFrame, replace: bool = False
    ) -> None:
        """Log a campaign's offers. With `replace`, overwrite all existing rows for the campaign.

        Otherwise, raise `AudienceChangedError` if different offers were already recorded for it.
        """
        count, digest = offers.agg(
            F.count("*"), F.bit_xor(F.xxhash64(_message_key(), "profile"))
        ).first()
        name = f"audience/{campaign.upper()}"
        version = f"{count} offers with digest {digest}"
        recorded = self.table.inputs().get(name, version)
        if replace:
            campaign_df = offers.sparkSession.range(1).select(
                F.lit(campaign).alias("campaign")
            )
            self.replace_campaigns(offers, campaign_df, {name: version})
        elif recorded == version:
            self.append(offers, {name: version})
        else:
            raise AudienceChangedError(
                f"{campaign} is logged as {recorded}, not {version}; replace it or use another name"
            )

    def rows_from_files(self) -> DataFrame:
        """Return the rows loaded by `append_files`."""
        return (
            self.table.read()
            .where("source IS NOT NULL")
            .select(*AUDIENCE_LOG_SCHEMA.names)
        )

    def replace_campaigns(
        self,
        df: DataFrame,
        campaigns: DataFrame | None = None,
        inputs: Inputs | None = None,
    ) -> None:
        """Overwrite the campaigns in `df` with its rows. Pass `campaigns` to overwrite a superset of those."""
        df = df.to(STORED_SCHEMA)
        campaigns = df if campaigns is None else campaigns

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            return self._by_campaign(existing_df, campaigns, "left_anti").unionByName(
                df
            )

        self.table.rewrite(campaigns, replace_rows, inputs=inputs)

    def upsert(self, uploads: DataFrame) -> None:
        """Upsert uploads, deduplicating their campaigns by upper-cased name, profile, member and subclass.

        The row with the latest launch date is kept, so the upsert is idempotent and order-independent,
        and any number of uploads can be merged in one pass. Other campaigns are unchanged.
        """
        updates_df = uploads.to(STORED_SCHEMA)

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            merged_df = _latest_per_key(
                self._by_campaign(existing_df, updates_df, "left_semi").unionByName(
                    updates_df
                )
            )
            return self._by_campaign(existing_df, updates_df, "left_anti").unionByName(
                merged_df.drop("latest")
            )

        self.table.rewrite(updates_df, merge_updates)

    @staticmethod
    def _by_campaign(
        existing_df: DataFrame, campaigns: DataFrame, how: str
    ) -> DataFrame:
        campaign_names = campaigns.select(F.upper("campaign").alias("name")).distinct()
        return existing_df.join(
            campaign_names, F.upper("campaign") == F.col("name"), how
        )
