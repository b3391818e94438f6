"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split.

The packing plan is built from the length histogram, which has at most `capacity` rows regardless of corpus size.
Each chunk (`piece`) is then assigned a slot in the plan by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aislewise.llm.batches import (
    to_binary_array,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)
from aislewise.llm.frames import text_or_empty, unpack_row, pack_row
from aislewise.llm.word_memo import CACHE_SLICE_BYTES, WordTokenCache
from aislewise.operators.ranking import with_row_numbers
from aislewise.sources.scratch import materialize, scratch_tables

MAX_SEQUENCE_LENGTH = 4096


class SlotRange(NamedTuple):
    """Slots for consecutively ranked chunks of one length, in consecutive sequences with `each` adjacent slots."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    each: int
    first_offset: int


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    strings = [
        word.decode(errors="replace")
        for word in words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
    return to_list_array(np.array(encoding.ids, np.int32), lengths_to_offsets(lengths))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks of `capacity` tokens; the last may be shorter.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). A null or empty text produces one chunk containing only `end_id`.
    Duplicate rows and rows with null ids get their own chunks, other columns are ignored, and empty input returns
    no rows.

    Set `word_by_word` if the tokenizer splits on whitespace and discards it. Each distinct word is then encoded once.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        WordTokenCache(partial(_encode_words, tokenizer))
    )

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        segments = (
            split_words(batch["text"])
            if word_by_word
            else (batch["text"], np.arange(len(batch) + 1))
        )
        ids, offsets = broadcast_cache.value.encode_texts(*segments)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        doc_chunk_offsets = lengths_to_offsets(
            (np.diff(offsets) + capacity - 1) // capacity
        )
        row_indices = offsets_to_parent_indices(doc_chunk_offsets)
        chunk_indices = np.arange(len(row_indices)) - doc_chunk_offsets[row_indices]
        bounds = np.append(offsets[row_indices] + chunk_indices * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
        }

    texts = docs.select("doc_id", text_or_empty())
    return map_text_batches(
        texts,
        chunk_batch,
        "piece int, start long, length long, ids binary",
        CACHE_SLICE_BYTES,
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a length histogram, treating identically filled sequences as a group.

    Each length splits at most one group and opens at most two, and a sequence holds fewer than sqrt(2 * capacity)
    distinct lengths. The number of slot ranges therefore has a bound that depends on capacity, not on the counts.
    """
    slot_ranges: list[SlotRange] = []
    open_groups: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while (n_remaining := n_chunks - n_placed) > 0:
            best_fit_index = bisect_left(open_groups, (length,))
            if best_fit_index < len(open_groups):
                free_space, first_sequence, n_sequences = open_groups.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = next_sequence
                n_sequences = max(1, n_remaining // (capacity // length))
                next_sequence += n_sequences
            # A sequence that receives a chunk becomes the best fit, so it keeps being filled until no more fit.
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            slot_ranges.append(
                SlotRange(
                    length,
                    n_placed + 1,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_sequence
            insort(
                open_groups,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    open_groups,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return slot_ranges


def pack_pieces(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add `sequence_id` and `offset`, both zero-based and without gaps, to every row from `tokenize_and_chunk`.

    Planning uses only `doc_id`, `piece` and `length`, so the token ids are shuffled at most once. Chunks of the same
    length are assigned slots in seeded random order, and duplicate rows get separate slots. Existing `sequence_id`
    and `offset` columns are overwritten. Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    spark = chunks.sparkSession
    indexed_chunks = materialize(
        chunks.select(pack_row(), F.monotonically_increasing_id().alias("row_no"))
    )
    sort_keys = indexed_chunks.select(
        "row.length",
        F.xxhash64(F.lit(seed), "row.doc_id", "row.piece").alias("lot"),
        "row_no",
    )
    histogram = dict(
        sort_keys.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slot_ranges = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = spark.createDataFrame(pa.table(list(slot_ranges.T), names=SlotRange._fields))

    with scratch_tables(spark) as persist:
        assignments = materialize(
            with_row_numbers(
                sort_keys,
                [F.col(name) for name in sort_keys.columns],
                {"rank": "length"},
                persist,
            )
            .join(F.broadcast(plan), "length")
            .withColumn("slot", F.col("rank") - F.col("first_rank"))
            .where("slot >= 0 AND slot < slots")
            .withColumn("sequence_id", F.expr("first_sequence + slot DIV each"))
            .selectExpr(
                "row_no", "sequence_id", "first_offset + slot % each * length AS offset"
            )
        )
    return unpack_row(
        indexed_chunks.join(assignments, "row_no"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output by `sequence_id` into unpadded `ids` and the chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, chunk_ids: F.concat(acc, chunk_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
