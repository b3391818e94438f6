"""SentencePiece encoding as the shortest path through a weighted transducer, and decoding as its inverse.

A trie maps each piece's bytes to its id, and byte-fallback arcs cover out-of-vocabulary characters. Composing these
with a normalised text gives a lattice over the tropical semiring: weights are summed along a path and minimised
across paths. For a unigram model, an arc's weight is the negated score of its piece.

A BPE model's scores are merge priorities and are not additive. However, a sequence of pieces is a valid BPE encoding
if and only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023). The state
therefore also tracks the previous piece, and an arc has weight 0 if the pair is valid and infinity otherwise. The
only finite-weight path is the model's encoding.

User-defined pieces, such as chat markers, are never split and are matched leftmost-longest.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    get_bytes_and_offsets,
    ship_library,
    iter_slice_bounds,
)
from aislewise.llm.frames import text_or_empty
from aislewise.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    build_symbol_pattern,
)
from aislewise.llm.word_memo import CACHE_SLICE_BYTES, WordTokenCache

# In a unigram model, an out-of-vocabulary character gets the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_SPACE = ord(" ")


class _BpePairValidator:
    """Validates adjacent pieces in a BPE model. Pairs are too many to precompute, so they are cached on first use."""

    SLOTS = 2_000_003

    def __init__(self, model: PieceModel):
        self._texts = [
            piece.text if piece.kind == NORMAL else "" for piece in model.pieces
        ]
        self._priority = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._pairs = np.full(self.SLOTS, -1)
        self._allowed = np.zeros(self.SLOTS, bool)

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) * len(self._texts) + right_ids
        slots = pairs % self.SLOTS
        allowed = self._allowed[slots]
        is_cache_miss = self._pairs[slots] != pairs
        if is_cache_miss.any():
            new_pairs, inverse = np.unique(pairs[is_cache_miss], return_inverse=True)
            is_valid = np.array(
                [
                    self._may_follow(*divmod(pair, len(self._texts)))
                    for pair in new_pairs.tolist()
                ]
            )
            allowed[is_cache_miss] = is_valid[inverse]
            (
                self._pairs[new_pairs % self.SLOTS],
                self._allowed[new_pairs % self.SLOTS],
            ) = (new_pairs, is_valid)
        return np.where(allowed, 0.0, np.inf)

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Check that BPE merges (highest priority first, then leftmost) reproduce both pieces from their characters."""
        expected = [
            text for text in (self._texts[left_id], self._texts[right_id]) if text
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            priorities = [
                self._priority.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -np.inf:
                break
            pos = priorities.index(max_priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected


class PieceTransducer:
    """A SentencePiece model compiled to arrays for vectorised encoding and decoding."""

    def __init__(self, model: PieceModel):
        self.normaliser = model.normaliser
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._fallback = np.full(256, self._unknown, np.int32)
        transitions: dict[int, int] = {}
        outputs: dict[int, int] = {}
        vocab_bytes = []
        for piece_id, piece in enumerate(model.pieces):
            piece_bytes = (
                {CONTROL: "", UNKNOWN: model.unknown_text}
                .get(piece.kind, piece.text)
                .encode()
            )
            if piece.kind == BYTE:
                piece_bytes = bytes.fromhex(
                    piece.text.removeprefix("<0x").removesuffix(">")
                )
                self._fallback[piece_bytes[0]] = piece_id
            elif piece.kind in (NORMAL, USER_DEFINED):
                state = 0
                for byte in piece_bytes:
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                outputs[state] = piece_id
            vocab_bytes.append(piece_bytes)

        # The trie's n-th transition (one-based) leads to state n.
        self._moves = pd.Index(list(transitions))
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(transitions) + 1)], np.int32
        )
        self._spellings = pa.array(vocab_bytes, pa.large_binary())
        is_normal = np.array([piece.kind == NORMAL for piece in model.pieces])
        is_user_defined = np.array(
            [piece.kind == USER_DEFINED for piece in model.pieces]
        )
        self._symbols = build_symbol_pattern(model.pieces)
        self._opens_with_space = (is_normal | is_user_defined) & [
            piece.text.startswith(" ") for piece in model.pieces
        ]
        self._is_blank = np.array(
            [piece.kind == CONTROL or piece.text == " " for piece in model.pieces]
        )
        self._spans_words = any(" " in piece.text.lstrip(" ") for piece in model.pieces)
        scores = np.array([piece.score for piece in model.pieces])
        self._weights = (
            np.where(is_normal, -scores, UNKNOWN_PENALTY - scores[is_normal].min())
            * ~is_user_defined
        )
        self._merge_order = _BpePairValidator(model) if model.kind == BPE else None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and return independently encodable segments, with each text's offset into the segments.

        Splits around user-defined pieces, and before each run of spaces if no piece spans a word boundary.
        """
        data, offsets = get_bytes_and_offsets(self.normaliser.apply(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        if self._symbols:
            for start, stop in pairwise(offsets):
                is_boundary[
                    [
                        pos
                        for match in self._symbols.finditer(data, start, stop)
                        for pos in match.span()
                    ]
                ] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), boundaries.searchsorted(offsets)

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece ids on the shortest path for each segment produced by `split`."""
        data, offsets = get_bytes_and_offsets(segments)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_char_start = is_boundary[:-1] | (data & 0xC0 != 0x80)
        starts, pieces = self._shortest_path(
            *self._compose(data, is_boundary, is_char_start), is_char_start
        )
        # Without byte fallback, consecutive unknown characters collapse into a single piece.
        is_unknown = pieces == self._unknown
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1) & ~is_boundary[starts])
        return to_list_array(pieces[keep_mask], starts[keep_mask].searchsorted(offsets))

    def _compose(
        self, data: np.ndarray, is_boundary: np.ndarray, is_char_start: np.ndarray
    ) -> list[np.ndarray]:
        """Walk the trie from every character and return each lattice arc's start, end and piece, shortest first."""
        char_indices = lengths_to_offsets(is_char_start)
        has_piece = np.zeros(char_indices[-1], bool)
        arcs = []
        start = end = np.flatnonzero(is_char_start)
        state = np.zeros_like(start)
        while len(start):
            state, end = self._moves.get_indexer(state << 8 | data[end]) + 1, end + 1
            piece = self._outputs[state]
            arcs.append([column[piece >= 0] for column in (start, end, piece)])
            start_char = char_indices[arcs[-1][0]]
            end_char = char_indices[arcs[-1][1]]
            has_piece[start_char[end_char == start_char + 1]] = True
            is_active = (state > 0) & ~is_boundary[end]
            start, end, state = start[is_active], end[is_active], state[is_active]

        oov_positions = np.flatnonzero(~has_piece[char_indices[1:] - 1])
        return [
            np.concatenate(column)
            for column in zip(
                [oov_positions, oov_positions + 1, self._fallback[data[oov_positions]]],
                *arcs,
            )
        ]

    def _shortest_path(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        is_char_start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece of each arc on the shortest path. Ties at a node go to the longest incoming arc.

        Every path passes through the cut points (nodes no arc spans), so the spans between them are relaxed in parallel.
        """
        n_nodes = len(is_char_start) + 1
        is_cut_point = (
            np.cumsum(
                np.bincount(starts + 1, minlength=n_nodes)
                - np.bincount(ends, minlength=n_nodes)
            )
            == 0
        )
        depths = (
            ends
            - np.maximum.accumulate(np.where(is_cut_point, np.arange(n_nodes), 0))[
                starts
            ]
        )
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]

        # Node 0 has zero distance and no previous piece, so it serves as the source node of every span.
        distance = np.full(n_nodes, np.inf)
        last_piece = np.full(n_nodes, self._unknown)
        last_start = np.zeros(n_nodes, int)
        distance[0] = 0
        sources = np.where(is_cut_point[starts], 0, starts)
        for low, high in pairwise(lengths_to_offsets(np.bincount(depths))):
            start = starts[low:high]
            source = sources[low:high]
            end = ends[low:high]
            piece = pieces[low:high]
            if self._merge_order:
                weight = self._merge_order.weights(last_piece[source], piece)
            else:
                weight = self._weights[piece] * is_char_start[start]
            candidate_distance = distance[source] + weight
            np.minimum.at(distance, end, candidate_distance)
            is_best = candidate_distance == distance[end]
            last_piece[end[is_best]], last_start[end[is_best]] = (
                piece[is_best],
                start[is_best],
            )

        on_path = np.zeros(n_nodes, bool)
        nodes = np.flatnonzero(is_cut_point)[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = last_start[nodes]
            nodes = nodes[~is_cut_point[nodes]]
        return last_start[on_path], last_piece[on_path].astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by `offsets`, removing the prefix space added by the normaliser."""
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        if self.normaliser.squeezes_spaces:
            # Models that collapse repeated spaces also drop all leading standalone space pieces.
            non_blank_counts = lengths_to_offsets(~self._is_blank[ids])
            keep_mask = non_blank_counts[1:] > non_blank_counts[offsets[:-1]].repeat(
                np.diff(offsets)
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        data, piece_offsets = get_bytes_and_offsets(self._spellings.take(ids))
        # A multi-byte character must not span a control piece.
        boundaries = np.union1d(offsets, np.flatnonzero(np.diff(piece_offsets) == 0))
        data, segment_offsets = get_bytes_and_offsets(
            _decode_utf8_lossy(to_binary_array(data, piece_offsets[boundaries]))
        )
        texts = to_binary_array(data, segment_offsets[boundaries.searchsorted(offsets)])
        if len(data) and (
            self.normaliser.adds_prefix or self.normaliser.squeezes_spaces
        ):
            first_nonempty_ids = ids[
                piece_offsets[:-1].searchsorted(piece_offsets[offsets[:-1]], "right")
                - 1
            ]
            texts = pc.if_else(
                self._opens_with_space[first_nonempty_ids],
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return texts.cast(pa.string())


def _decode_utf8_lossy(texts: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [
                re.sub("[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ]
        )


def _compile_transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(Path(model_file).read_bytes()))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row's full text and return `doc_id`, `ids` and `lossless` (whether decoding restores the text).

    No BOS or EOS token is added. A null text is treated as empty and has no ids. Encoding is lossy if the normaliser
    changes the text or if it contains U+2581, SentencePiece's whitespace marker. Duplicate rows and rows with null
    ids are preserved, other columns are ignored, and empty input returns no rows. Requires no shuffle.
    """
    transducer = _compile_transducer(model_file)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        (transducer, WordTokenCache(transducer.encode))
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        worker_transducer, cache = broadcast_encoder.value
        ids, offsets = cache.encode_texts(*worker_transducer.split(batch["text"]))
        return {
            "ids": to_list_array(ids, offsets),
            "lossless": pc.equal(worker_transducer.decode(ids, offsets), batch["text"]),
        }

    texts = docs.select("doc_id", text_or_empty())
    return map_text_batches(
        texts, encode_batch, "ids array<int>, lossless boolean", CACHE_SLICE_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    A null or empty `ids` array decodes to an empty string. Control pieces produce no output, null or
    out-of-vocabulary ids decode to the model's unknown-token text, and invalid UTF-8 bytes become U+FFFD.
    """
    ship_library(encoded.sparkSession)
    broadcast_transducer = encoded.sparkSession.sparkContext.broadcast(
        _compile_transducer(model_file)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, stop in iter_slice_bounds(lengths, SLICE_BYTES):
                ids = batch["ids"][start:stop].flatten().fill_null(-1).to_numpy()
                texts = broadcast_transducer.value.decode(
                    ids, lengths_to_offsets(lengths[start:stop])
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    schema = encoded.select("doc_id", F.lit("").alias("text")).schema
    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, schema)
