"""Sparse document-level features: hashed words, text structure statistics and hashed metadata."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import (
    count_values,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_bytes_and_offsets,
    concat_ranges,
    hash_words,
)

WORD_HASH_BITS = 16
METADATA_BUCKETS = 1 << 10

# Each byte class contributes one statistic: the fraction of a text's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&@^~=+_\\",
    "|<>[]{}/",
    "!?",
    ".,;:",
    " \t",
    "\n",
)
# Each statistic (0 to 1) activates one feature per threshold it exceeds, so its effect can be non-linear.
_STAT_THRESHOLDS = np.array(
    [0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.9]
)
_THRESHOLD_FEATURE_VALUE = 0.25
_N_STATISTICS = len(_BYTE_CLASSES) + 4

_THRESHOLD_OFFSET = 1 << WORD_HASH_BITS
_METADATA_OFFSET = _THRESHOLD_OFFSET + _N_STATISTICS * len(_STAT_THRESHOLDS)
# The last feature is always 1, so its weight is the model's bias and every text has at least one feature.
_BIAS_INDEX = _METADATA_OFFSET + METADATA_BUCKETS
N_FEATURES = _BIAS_INDEX + 1


class Features(NamedTuple):
    """A sparse feature matrix in CSR format: consecutive `offsets` delimit each row's `indexes` and `values`."""

    offsets: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return Features(
            lengths_to_offsets(lengths), self.indexes[entries], self.values[entries]
        )


def _count_buckets_per_text(
    row_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Bucket hashes by their top `bits` bits and return the row index, bucket and count of each distinct pair."""
    keys, counts = count_values(
        row_indices << bits | (hashes >> 64 - bits).astype(np.int64)
    )
    return keys >> bits, keys & (1 << bits) - 1, counts


def _compute_text_statistics(
    texts: pa.Array, word_hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return each text's ratios of each byte class, consecutive duplicate words and repeated word n-grams (n = 1-3)."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(_BYTE_CLASSES) + 1
    byte_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    byte_ratios = (
        byte_counts.reshape(-1, n_classes)[:, :-1]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    word_rows = offsets_to_parent_indices(word_offsets)
    positions = np.arange(len(word_hashes)) - word_offsets[word_rows]
    repeat_counts = [
        np.bincount(
            word_rows[(word_hashes == np.roll(word_hashes, 1)) & (positions > 0)],
            minlength=len(texts),
        )
    ]
    ngram_hashes = np.zeros_like(word_hashes)
    for lag in range(3):
        ngram_hashes = mix64(ngram_hashes + np.roll(word_hashes, lag))
        ngram_rows, _, counts = _count_buckets_per_text(
            word_rows[positions >= lag], ngram_hashes[positions >= lag], 40
        )
        repeat_counts.append(np.bincount(ngram_rows, counts - 1, len(texts)))
    return np.hstack(
        [
            byte_ratios,
            np.column_stack(repeat_counts)
            / np.maximum(np.diff(word_offsets), 1)[:, None],
        ]
    )


def extract_text_features(texts: pa.Array, metadata: pa.ListArray) -> Features:
    """Extract sparse features from non-null texts and their metadata hash buckets.

    Word features are log-scaled term frequencies, L2-normalised per text.
    """
    word_hashes, word_offsets = hash_words(texts)
    word_rows, buckets, counts = _count_buckets_per_text(
        offsets_to_parent_indices(word_offsets), word_hashes, WORD_HASH_BITS
    )
    weights = np.log1p(counts)
    weights /= np.sqrt(np.bincount(word_rows, weights**2))[word_rows]
    exceeds_threshold = (
        _compute_text_statistics(texts, word_hashes, word_offsets)[:, :, None]
        > _STAT_THRESHOLDS
    )
    threshold_rows, threshold_indices = exceeds_threshold.reshape(
        len(texts), -1
    ).nonzero()
    metadata_rows = offsets_to_parent_indices(
        lengths_to_offsets(metadata.value_lengths().to_numpy())
    )

    groups = [
        (word_rows, buckets, weights),
        (
            threshold_rows,
            _THRESHOLD_OFFSET + threshold_indices,
            _THRESHOLD_FEATURE_VALUE,
        ),
        (
            metadata_rows,
            _METADATA_OFFSET + metadata.flatten().to_numpy(),
            _THRESHOLD_FEATURE_VALUE,
        ),
        (np.arange(len(texts)), _BIAS_INDEX, 1.0),
    ]
    rows, indexes, values = (
        np.concatenate(column)
        for column in zip(*(np.broadcast_arrays(*g) for g in groups))
    )
    order = np.argsort(rows, kind="stable")
    return Features(
        lengths_to_offsets(np.bincount(rows)),
        indexes[order].astype(np.int32),
        values[order].astype(np.float32),
    )
