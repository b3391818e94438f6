"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks character n-grams by descending frequency. Each document is assigned the language whose profile has
the smallest out-of-place distance from its own. Training uses every labelled text; prediction needs no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.batches import (
    count_values,
    map_text_batches,
    ship_library,
    concat_ranges,
    iter_text_slices,
)
from aislewise.llm.frames import text_or_empty

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2000
DOCUMENT_PROFILE_SIZE = 300
# Profiles are broadcast, so their size is capped. This limit allows for a thousand languages.
MAX_PROFILE_ROWS = 2_000_000

# An n-gram of one to three code points is packed into one integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_BLOCK_CHARACTERS = 1 << 18
_NGRAMS_PER_FLUSH = 1 << 20

NgramCounts = tuple[np.ndarray, np.ndarray]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks and maps all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.int32)
    # Unicode planes 4 and above contain no letters.
    code_points = [
        cp for cp in range(4 << 16) if unicodedata.category(chr(cp))[0] in "LM"
    ]
    table[code_points] = [ord(chr(cp).lower()[0]) for cp in code_points]
    return table


def _merge_counts(some: NgramCounts, more: NgramCounts) -> NgramCounts:
    grams, inverse_indices = np.unique(
        np.concatenate([some[0], more[0]]), return_inverse=True
    )
    return grams, np.bincount(
        inverse_indices, np.concatenate([some[1], more[1]])
    ).astype(np.int64)


def _count_block_ngrams(block: str) -> NgramCounts:
    """Count the n-grams that start before the block's last two characters. Spaces may only begin or end an n-gram."""
    code_points = _build_case_fold_table()[
        np.frombuffer(block.encode("utf-32-le"), np.uint32)
    ].astype(np.int64)
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    is_letter = code_points != _SPACE
    bigrams = first << _CODE_POINT_BITS | second
    trigrams = bigrams << _CODE_POINT_BITS | third
    grams = [
        first[is_letter[:-2]],
        bigrams[is_letter[:-2] | is_letter[1:-1]],
        trigrams[is_letter[1:-1]],
    ]
    return count_values(np.concatenate(grams))


def _count_ngrams(text: str) -> NgramCounts:
    padded = f" {text}  "
    blocks = (
        padded[start : start + _BLOCK_CHARACTERS + 2]
        for start in range(0, len(text) + 1, _BLOCK_CHARACTERS)
    )
    return reduce(_merge_counts, map(_count_block_ngrams, blocks))


def _decode_ngram(gram: int) -> str:
    return "".join(
        chr(gram >> shift & (1 << _CODE_POINT_BITS) - 1)
        for shift in (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
    ).lstrip("\0")


def _encode_ngram(gram: str) -> int:
    return reduce(lambda acc, char: acc << _CODE_POINT_BITS | ord(char), gram, 0)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, flushing when the buffer fills and at the end of the partition."""
    totals: dict[str, NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, (grams, counts) = totals.popitem()
            decoded_grams = pa.array(map(_decode_ngram, grams.tolist()), pa.string())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": decoded_grams,
                    "count": counts,
                }
            )

    for batch in iter_text_slices(batches):
        for language in batch["lang"].unique().to_pylist():
            counts = _count_ngrams(
                " ".join(
                    _decode_texts(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                )
            )
            totals[language] = (
                _merge_counts(totals[language], counts)
                if language in totals
                else counts
            )
        if sum(len(grams) for grams, _ in totals.values()) > _NGRAMS_PER_FLUSH:
            yield from flush()
    yield from flush()


def train_profiles(
    labelled_docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return the `size` most frequent n-grams per language as (`lang`, `gram`, zero-based `rank`) rows.

    Reads `lang` and `text`, skipping rows where either is null. Rows are not deduplicated. N-grams are one to three
    characters long and come from lowercased, space-padded words. Frequency ties are broken by ascending length,
    then by code point order.
    """
    ship_library(labelled_docs.sparkSession)
    texts = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram string, count long"
    )
    # Spark applies the rank limit within each task before shuffling by language.
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.length("gram"), "gram"
    )
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("rank"))
        .where(F.col("rank") <= size)
        .withColumn("rank", F.col("rank") - 1)
    )


class _ProfileIndex:
    """An inverted index from each n-gram to the language profiles that contain it and its rank in each."""

    def __init__(self, rows: pa.Table):
        self.languages = sorted(rows["lang"].unique().to_pylist())
        grams = np.array(
            [_encode_ngram(gram) for gram in rows["gram"].to_pylist()], np.int64
        )
        order = np.argsort(grams)
        self.grams = grams[order]
        self.language_no = pc.index_in(
            rows["lang"], pa.array(self.languages, pa.string())
        ).to_numpy()[order]
        self.ranks = rows["rank"].to_numpy()[order]
        self.size = int(self.ranks.max(initial=0)) + 1

    def closest(self, text: str, document_grams: int) -> tuple[str, float, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        grams, counts = _count_ngrams(text)
        top_grams = grams[np.argsort(-counts, kind="stable")[:document_grams]]
        starts = self.grams.searchsorted(top_grams)
        match_counts = self.grams.searchsorted(top_grams, "right") - starts
        postings = concat_ranges(starts, match_counts)
        # The penalty for an n-gram missing from a profile exceeds any possible rank difference.
        penalty = max(self.size, document_grams)
        weights = penalty - np.abs(
            self.ranks[postings] - np.arange(len(top_grams)).repeat(match_counts)
        )
        scores = np.bincount(
            self.language_no[postings], weights, len(self.languages) + 1
        ) / (penalty * len(top_grams))
        best, second_best = np.argsort(-scores, kind="stable")[:2]
        return self.languages[best], scores[best], scores[best] - scores[second_best]


def identify_languages(
    docs: DataFrame, profiles: DataFrame, document_grams: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and the `margin` over the runner-up.

    The score is 1 minus the full text's out-of-place distance, normalised by the maximum possible distance. Ties
    are broken alphabetically. Texts that are null or have no letters get `und` with score 0, as do all texts if
    `profiles` is empty. Duplicate rows and rows with null ids each get a result, other columns are ignored, and
    empty input produces empty output.
    """
    profile_table = (
        profiles.select("lang", "gram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(profile_table) > MAX_PROFILE_ROWS:
        raise ValueError(f"the profiles have more than {MAX_PROFILE_ROWS} rows")
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _ProfileIndex(profile_table)
    )

    def predict(batch: pa.RecordBatch) -> dict:
        predictions = [
            broadcast_index.value.closest(text, document_grams)
            for text in _decode_texts(batch["text"])
        ]
        return dict(zip(("lang_pred", "score", "margin"), zip(*predictions)))

    return map_text_batches(
        docs.select("doc_id", text_or_empty()),
        predict,
        "lang_pred string, score double, margin double",
    )
