"""Helpers for processing embeddings as matrices in size-bounded batches inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.batches import iter_slice_bounds

_COORDINATES_PER_BATCH = 1 << 17


def normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalised matrix rows. They must be finite, non-zero and of the same dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def batch_by_dimensions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(dimensions, batch)` pairs in which all rows of the batch have that `dimensions` value."""
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for start, stop in iter_slice_bounds(lengths, _COORDINATES_PER_BATCH):
            for dimensions in np.unique(lengths[start:stop]).tolist():
                yield dimensions, batch[start:stop].filter(
                    lengths[start:stop] == dimensions
                )
