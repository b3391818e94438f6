"""Cache token ids so that each distinct word is tokenised once. Most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.batches import iter_slice_bounds

# Each slice of text requires a scan of the whole cache, so slices are larger here than elsewhere.
CACHE_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20
NEW_WORD_BYTES = 128 << 10


class WordTokenCache:
    """Cache of the token ids that `encode` returns for each word, cleared when it exceeds `limit` bytes.

    Broadcast it empty: each Python worker then populates its own copy and reuses it across the tasks of a stage.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], limit: int = MAX_CACHE_BYTES
    ):
        self._encode = encode
        self._limit = limit
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def encode_texts(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them, given its offset into `words`."""
        if not len(words):
            return np.empty(0, np.int32), offsets
        dict_encoded = words.dictionary_encode()
        token_ids = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            offsets
        ].astype(np.int64)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if (
            sum(
                cached_words.nbytes + token_ids.nbytes
                for cached_words, token_ids in self._known
            )
            > self._limit
        ):
            self._known.clear()
        positions, token_chunks = [], []
        is_new = np.ones(len(words), bool)
        matches = pc.index_in(
            pa.chunked_array(
                [cached_words for cached_words, _ in self._known], words.type
            ),
            words,
        )
        for _, token_ids in self._known:
            chunk_matches = matches[: len(token_ids)].combine_chunks()
            matches = matches[len(token_ids) :]
            positions.append(chunk_matches.drop_null().to_numpy())
            token_chunks.append(token_ids.filter(chunk_matches.is_valid()))
            is_new[positions[-1]] = False

        new_words = words.filter(is_new)
        positions.append(np.flatnonzero(is_new))
        bounds = iter_slice_bounds(
            pc.binary_length(new_words).to_numpy(), NEW_WORD_BYTES
        )
        if encoded := [self._encode(new_words[start:stop]) for start, stop in bounds]:
            token_chunks.append(pa.concat_arrays(encoded))
            self._known.append((new_words, token_chunks[-1]))
        return pa.concat_arrays(token_chunks).take(
            np.argsort(np.concatenate(positions))
        )
