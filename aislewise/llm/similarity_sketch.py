"""Vectorized word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import (
    count_values,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    hash_words,
)

_EMPTY = np.iinfo(np.uint64).max
# Each sketch value stores a hash in this many low bits, and the index of the pass that filled it in the high bits.
_VALUE_BITS = 48
_HASH_BATCH_SIZE = 1 << 17


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, in a flat array with per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    word_hashes, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    widths = np.minimum(word_counts, shingle_size).repeat(shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes) + word_hashes.take(starts + offset, mode="clip") * (
            offset < widths
        )
    shingle_sets = [
        count_values(hashes[start:stop])[0]
        for start, stop in pairwise(lengths_to_offsets(shingle_counts))
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )


def sketch_sets(shingles: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Return a sketch of `num_bins` values per set.

    Two sketches match in each bin with probability equal to the Jaccard similarity of their sets.

    Each pass hashes every element to a bin and a value. A bin keeps the minimum value from the earliest pass that
    hit it, and a set is done once all its bins are filled. From pass `num_bins` on, each pass sends all elements to
    the next bin in turn, so even a singleton set fills every bin within `2 * num_bins` passes. Large sets need only one
    pass, yet the fraction of matching bins satisfies the same Chernoff bounds as `num_bins` independent MinHashes.
    """
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY)
    set_indices = offsets_to_parent_indices(offsets)
    completed_passes = 0
    while len(shingles):
        # Later passes never overwrite a filled bin, so extra passes in a batch do not affect the result.
        passes = np.arange(
            completed_passes,
            completed_passes
            + max(1, min(completed_passes, _HASH_BATCH_SIZE // len(shingles))),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(shingles + mix64(passes + 1))
        bins = np.where(
            passes < num_bins, (hashes & 0xFFFFFFFF) * num_bins >> 32, passes % num_bins
        ).astype(np.int64)
        values = passes << _VALUE_BITS | hashes >> 64 - _VALUE_BITS
        np.minimum.at(
            sketches.reshape(-1),
            (set_indices * num_bins + bins).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY)[set_indices]
        shingles = shingles[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        completed_passes = completed_passes + len(passes)
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into `num_bands` equal-sized LSH bands and hash each band together with its index."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for band_values in np.hsplit(sketches, sketches.shape[1] // num_bands):
        keys = mix64(keys) + band_values
    return mix64(keys)
