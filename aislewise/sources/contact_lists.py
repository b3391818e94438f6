"""Contact list exports for the campaign delivery team, with one directory of CSV files per list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.sources.editions import Edition, Output

MAX_LABEL_LENGTH = 80


def contact_list_folder_name(key_columns: Sequence[str]) -> Column:
    """Build a contact list's directory name from its key values.

    The name is a readable label followed by a hash of the exact values. This avoids collisions on any file
    system, even when keys differ only in case, punctuation, or null versus empty string.
    """
    label = F.regexp_replace(F.concat_ws("-", *key_columns), "[^A-Za-z0-9-]+", "_")
    digest = F.md5(F.to_json(F.struct(*key_columns)))
    return F.concat_ws(
        "-", F.substring(label, 1, MAX_LABEL_LENGTH), F.substring(digest, 1, 16)
    )


def partitioned_export(
    name: str, df: DataFrame, partition_by: Sequence[str], columns: Sequence[str]
) -> dict[str, Output]:
    """Build outputs that export `columns` as one CSV list per `partition_by` key, or one list if it is empty.

    Partitioned exports include a `<name>_index` table that maps each directory to its key values.
    """
    if not partition_by:
        return {name: Output(df.select(*columns).hint("rebalance"), "csv")}
    folder_name = contact_list_folder_name(partition_by).alias("list")
    return {
        # Rebalance to avoid small files while still splitting very large lists across tasks.
        name: Output(
            df.hint("rebalance", *partition_by).select(*columns, folder_name),
            "csv",
            ("list",),
        ),
        f"{name}_index": Output(
            df.select(*partition_by).distinct().select(folder_name, *partition_by)
        ),
    }


def read_contact_lists(edition: Edition, name: str) -> DataFrame:
    """Read a partitioned export and join each record to its list's key values."""
    records_df = edition.read(name)
    index_df = edition.read(f"{name}_index")
    return records_df.join(
        index_df.drop(*(set(records_df.columns) - {"list"})), "list"
    ).drop("list")
