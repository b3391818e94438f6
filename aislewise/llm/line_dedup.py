"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and licence notices.

Duplicates are detected by sorting line hashes, never the text itself. The result is a small run-length encoded bitmap
per document, which can be stored and applied whenever the texts are next read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.frames import (
    WHITE_SPACE,
    document_key,
    apply_text_edits,
    text_or_empty,
    bind_once,
)
from aislewise.sources.scratch import materialize, scratch_tables

MIN_DOCUMENTS = 10

# Lines are identified by a 128-bit hash, since 64-bit hashes would collide in a very large corpus.
HASH_COLUMNS = ("hash_high", "hash_low")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the hashed deduplication key, `doc` and `line_no` of every non-blank line."""
    lines = (
        docs.select(document_key(), text_or_empty())
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where("line <> ''")
    )
    # `lower` is much faster than `translate`, but it would also lowercase non-ASCII letters.
    is_ascii = F.length("line") == F.octet_length("line")
    key = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    hash_exprs = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(HASH_COLUMNS)
    )
    return lines.withColumn("key", key).select(*hash_exprs, "doc", "line_no")


def _range_partition_by_hash(line_hashes: DataFrame) -> DataFrame:
    """Range-partition lines into similarly sized partitions, sorted by hash, document and line number.

    The partition key includes the document to avoid skew: a very common line can span multiple partitions.
    """
    doc_window = Window.partitionBy(*HASH_COLUMNS, "doc").orderBy("line_no")
    return (
        line_hashes.repartitionByRange(*HASH_COLUMNS, "doc")
        .withColumn("first_in_document", F.row_number().over(doc_window) == 1)
        .withColumn("range_no", F.spark_partition_id())
    )


def _with_occurrence_stats(lines: DataFrame) -> DataFrame:
    """Return each line with its key's document frequency (`documents`) and a global first-occurrence flag (`first`).

    Each (hash, partition) group is streamed independently. Only a partition's first and last hash can span
    partitions, so the broadcast table of their totals has at most two rows per partition.
    """
    line_hash = F.struct(*HASH_COLUMNS)
    boundary_hashes = lines.groupBy("range_no").agg(
        F.array(F.min(line_hash), F.max(line_hash)).alias("ends")
    )
    boundary_totals = (
        lines.join(
            F.broadcast(boundary_hashes.select(F.inline("ends"))),
            list(HASH_COLUMNS),
            "left_semi",
        )
        .groupBy(*HASH_COLUMNS)
        .agg(
            F.count_if("first_in_document").alias("in_all_ranges"),
            F.min("range_no").alias("first_range"),
        )
    )
    window = Window.partitionBy(*HASH_COLUMNS, "range_no").orderBy("doc", "line_no")
    local_count = F.count_if("first_in_document").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_first_partition = F.coalesce("first_range", "range_no") == F.col("range_no")
    return lines.join(F.broadcast(boundary_totals), list(HASH_COLUMNS), "left").select(
        "doc",
        "line_no",
        F.coalesce("in_all_ranges", local_count).alias("documents"),
        (is_first_partition & (F.row_number().over(window) == 1)).alias("first"),
    )


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Build a run-length encoded bitmap (`flips`) of the lines to keep for each document (`doc`) with lines to drop.

    The bitmap starts as "keep" at line 0 and toggles at each line number in `flips`: [2, 4] drops lines 2 and 3.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key appears in at least `min_documents` documents, all its occurrences are dropped; `keep_first`
    retains the earliest one in the document with the smallest id (nulls first). Blank lines are always kept, so null
    and empty texts are unaffected. Rows with the same id and text count as one document. Empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as persist:
        # Spark samples the input to pick range bounds, which may change on recomputation. Persist input and output.
        lines = _with_occurrence_stats(
            persist(_range_partition_by_hash(persist(_hash_lines(docs))))
        )
        duplicates = lines.where(
            (F.col("documents") >= min_documents)
            & ~(F.lit(keep_first) & F.col("first"))
        )
        dropped_lines = duplicates.groupBy("doc").agg(
            F.collect_list("line_no").alias("dropped")
        )
        next_line_nos = F.transform("dropped", lambda line_no: line_no + 1)
        flips = F.concat(
            F.array_except("dropped", next_line_nos),
            F.array_except(next_line_nos, "dropped"),
        )
        return materialize(
            dropped_lines.select("doc", F.sort_array(flips).alias("flips"))
        )


def kept_text(text: Column, flips: Column) -> Column:
    """Apply a keep bitmap to a text and join the remaining lines with line feeds."""

    def filter_lines(lines: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = F.coalesce(F.get(flips, 2 * run_index - 1), F.lit(0))
            stop = F.coalesce(F.get(flips, 2 * run_index), F.size(lines))
            return F.when(
                start < stop,
                F.transform(
                    F.sequence(start, stop - 1), lambda line_no: lines[line_no]
                ),
            )

        return F.flatten(
            F.array_compact(
                F.transform(
                    F.sequence(F.lit(0), F.shiftright(F.size(flips), 1)), slice_run
                )
            )
        )

    return F.array_join(bind_once(F.split(text, "\n"), filter_lines), "\n")


def count_dropped_lines(flips: Column) -> Column:
    """Return the number of lines that a keep bitmap drops."""
    signed_bounds = F.transform(
        flips,
        lambda line_no, index: F.when(index % 2 == 0, -line_no).otherwise(line_no),
    )
    return F.aggregate(signed_bounds, F.lit(0), lambda acc, line_no: acc + line_no)


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps`, preserving all rows and columns of `docs`.

    A text becomes empty if all its lines are dropped, and a null text stays null.
    """
    return apply_text_edits(
        docs, build_keep_bitmaps(docs, min_documents, keep_first), kept_text
    )
