"""Helpers for document DataFrames that may have null or duplicate ids and arbitrarily named extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import union_by_name

# Word delimiters: space and the control characters from tab to carriage return. Equivalent to Java's \s.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Maximum size of a broadcast Bloom filter, in 64-bit words. It stays selective up to tens of millions of documents.
FILTER_WORDS = 1 << 21


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Build the join key `doc`. Rows with the same id and text are treated as the same document.

    The key is a struct, so it matches even when the id is null, and it sorts by id.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Unpack the struct built by `pack_row`. Each of `updates` replaces the column of the same name or is appended."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but evaluate expensive expressions only once per row.

    Catalyst inlines a column's expression into the filters and lambdas that use it, re-evaluating it for every
    reference or array element. A single-row generator acts as an optimisation barrier.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as one expression that evaluates `value` once, even if many array elements reference it."""
    return F.transform(F.array(value), func)[0]


def split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with `listed` on `doc`, without shuffling `rows`.

    The Bloom filter has a bounded size, so its false positive rate grows with the size of `listed`.
    """
    word_index = F.pmod(F.xxhash64("doc"), FILTER_WORDS)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(doc), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = listed.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    joined = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    might_match = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(might_match).select(rows.columns), joined.where(
        ~might_match
    ).select(rows.columns)


def left_join_on_doc(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join text rows on `doc` to a materialised table that annotates a subset of them.

    Rows ruled out by the Bloom filter skip the shuffle. The rest use a shuffle hash join to avoid a sort.
    """
    candidates, unmatched = split_by_bloom_filter(rows, annotations)
    return union_by_name(
        candidates.join(annotations.hint("shuffle_hash"), "doc", "left"), unmatched
    )


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, apply_edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text with `apply_edit(text, edit)` for each document that has a (`doc`, edit) row in `edits`.

    All rows and columns of `docs` are preserved. If `n_chars` is present, it is recomputed for edited texts.
    """
    edit, old_text = F.col("edit"), F.col("row.text")
    rows = left_join_on_doc(
        docs.select(pack_row(), document_key()), edits.toDF("doc", "edit")
    )
    rows = with_columns_once(
        rows, text=F.when(edit.isNull(), old_text).otherwise(apply_edit(old_text, edit))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(edit.isNull(), F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unpack_row(rows, **updates)
