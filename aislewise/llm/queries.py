"""Queries that run each corpus operator with its production settings on a full table from a data directory."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import line_dedup, quality_rules
from aislewise.llm.frames import document_key, left_join_on_doc, text_or_empty
from aislewise.llm.language import identify_languages, train_profiles
from aislewise.llm.packing import pack_pieces, tokenize_and_chunk
from aislewise.llm.piece_transducer import encode_pieces
from aislewise.llm.quality_model import score_quality, train_quality_model
from aislewise.llm.secret_scan import scan_secrets
from aislewise.llm.sharding import assign_shards
from aislewise.llm.text_duplicates import find_near_duplicate_groups
from aislewise.llm.vector_duplicates import find_near_duplicate_vectors
from aislewise.sources.scratch import materialize

SHARDS = 24
# Per-document storage overhead in a shard, excluding the text.
RECORD_HEADER_BYTES = 8
END_OF_DOCUMENT = 1
MIN_QUALITY_SCORE = 0.7
# Secret kinds that get their own count column.
BASE_SECRETS = ("assign", "access", "hex")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a `held_out` flag that is true when `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions_df = identify_languages(docs, train_profiles(docs.where(~held_out)))
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "margin")


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, sf_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "lossless"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize each document's quality rule results, then apply the minimal and standard policies."""
    rule_results = materialize(
        quality_rules.evaluate_quality_rules(read_table(spark, sf_dir, "documents"))
    )
    base_failed = ~quality_rules.MINIMAL_POLICY.keeps(F.col("failures"))
    decisions_df = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return decisions_df.select(*leading_cols, *decisions_df.drop(*leading_cols).columns)


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard assignment, size and checksum, with shards balanced by row count.

    Adding a shard would shift every shard boundary, so `grown_shard` is always null.
    """
    records_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(records_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component within its label."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE one <> other AND if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS one FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links USING (one)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links, min(one) AS component_id,
       vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

DOCUMENT_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), held AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, {", ".join(f"lead(word, {n}) OVER next" for n in range(1, 5))}) shingle
    FROM words WINDOW next AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN held USING (doc_id) GROUP BY 1
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id one, b.doc_id other, count(*) common FROM held a JOIN held b USING (shingle) GROUP BY 1, 2)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its text after line deduplication."""
    docs = read_table(spark, sf_dir, "documents")
    text = F.col("text")
    flips = F.coalesce("flips", F.array())
    return left_join_on_doc(
        docs.select(document_key(), text_or_empty()),
        line_dedup.build_keep_bitmaps(docs),
    ).select(
        "doc.doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        line_dedup.count_dropped_lines(flips).cast("long").alias("n_dropped"),
        F.sha2(line_dedup.kept_text(text, flips), 256).alias("kept_sha256"),
    )


REPEATED_LINE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS parts, split({_LOWERED}, chr(10)) AS lowered
          FROM documents)
), marked AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all credential spans per document, with counts and a SHA-256 digest for the `BASE_SECRETS` kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        F.sha2(format_spans(filter_spans(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Run `tokenize_and_chunk` with the production tokenizer and add an `ids_crc32` checksum to each chunk."""
    chunks_df = tokenize_and_chunk(
        docs,
        get_tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT,
        word_by_word=True,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def sequence_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_pieces(
        build_training_chunks(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels for at most three quarters of the corpus."""
    held_out = _in_fold(2, 4)
    size_class = F.floor(F.log2(F.octet_length(text_or_empty()) + 1)).alias(
        "size_class"
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", size_class)
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out), ["size_class"]
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)
