import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm import queries
from aislewise.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
    tokenize_and_chunk,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    add_conflicting_columns,
)


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time using best-fit decreasing and return the sorted sequence lengths."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) tuples, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def reference_pieces(rows: list[tuple], vocabulary: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(vocabulary))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_reference_best_fit(histogram):
    runs = plan_best_fit(histogram, 30)
    slots = [(run, slot) for run in runs for slot in range(run.slots)]
    placements = [
        (
            run.first_sequence + slot // run.each,
            run.first_offset + slot % run.each * run.length,
            run.length,
        )
        for run, slot in slots
    ]
    assert get_sequence_lengths(placements) == reference_sequence_lengths(
        list(Counter(histogram).elements()), 30
    )
    ranks = sorted((run.length, run.first_rank + slot) for run, slot in slots)
    assert ranks == [
        (length, rank + 1)
        for length, count in sorted(histogram.items())
        for rank in range(count)
    ]


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            plan_best_fit(
                {length: 10**12 // length + length for length in range(1, 4097)}, 4096
            )
        )
        < 40_000
    )


def test_full_corpus_matches_reference(spark, folder, corpus):
    layout = queries.sequence_layout(spark, folder)
    chunks = reference_pieces(
        [(row.doc_id, row.text) for row in corpus], "word_bpe_49k.json", 4096
    )
    assert to_multiset(layout.drop("sequence_id", "offset")) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    placements = layout.select("sequence_id", "offset", "length").collect()
    assert get_sequence_lengths(placements) == reference_sequence_lengths(
        [row.length for row in placements], 4096
    )


@pytest.mark.parametrize(
    "vocabulary, word_by_word",
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_handles_edge_case_duplicate_and_long_rows(spark, vocabulary, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's x<|endoftext|>y ΟΔΟΣ 'll",
        "a " * 15,
        "a " * 16,
        " ".join(generate_words(20_000, seed=1)),
    ]
    rows = [*enumerate(texts), *[(None, "no id"), (4, "one")] * 20]
    docs = add_conflicting_columns(documents(spark, rows))
    chunks = tokenize_and_chunk(
        docs, queries.get_tokenizer_path(vocabulary), 1, 16, word_by_word
    )
    packed = pack_pieces(add_conflicting_columns(chunks), 16)
    assert to_multiset(packed, *chunks.columns) == Counter(
        reference_pieces(rows, vocabulary, 16)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 16
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_empty_input_and_invalid_lengths(spark):
    assert pack_pieces(queries.build_training_chunks(documents(spark, []))).isEmpty()
    chunks = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(chunks, 8)
