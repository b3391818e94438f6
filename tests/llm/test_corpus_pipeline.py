import json

from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm.stages import read_final_result
from aislewise.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    add_conflicting_columns,
)

FOOTER = "\nAll rights reserved."
# Fake credential for testing.
SECRET = "api_key=notARealKey123"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        n: " ".join(generate_words(60_000 if n == 9 else 60, seed=n)) for n in range(12)
    }
    rows = [(n, text + FOOTER) for n, text in clean_texts.items()]
    rows += [
        (20, clean_texts[0] + " more"),
        (1, clean_texts[1] + FOOTER),
        (None, clean_texts[2]),
        (21, "spam " * 99),
    ]
    rows += [
        (22, " ".join([*generate_words(60, seed=22), SECRET])),
        *enumerate(EDGE_CASE_TEXTS, 30),
    ]
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    add_conflicting_columns(documents(spark, rows)).withColumns(
        extra_columns
    ).write.parquet(str(tmp_path / "documents.parquet"))

    results = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    original, filtered, line_deduped, near_deduped, redacted, packed = results
    assert all(result.dtypes == original.dtypes for result in results[:-1])
    assert [result.count() for result in (filtered, line_deduped, near_deduped)] == [
        16,
        16,
        13,
    ]
    expected = clean_texts | {
        22: " ".join([*generate_words(60, seed=22), "api_key=[REDACTED]"])
    }
    assert to_multiset(redacted, "doc_id", "text", "n_chars") == {
        (n, text, len(text)): 1 for n, text in expected.items()
    }
    assert {row.doc_id for row in packed.collect()} == set(expected)
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(packed)


def test_cli_writes_sequences_and_reports_stage_stats(spark, tmp_path, capsys):
    text = " ".join(generate_words(60, seed=1))
    documents(spark, [text, text, "short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(
        ["--corpus", str(tmp_path), "--output", str(tmp_path / "output")]
    )

    report = [
        (stage["rows"], stage["text_bytes"])
        for stage in json.loads(capsys.readouterr().out)
    ]
    assert report == [
        (2, 2 * len(text)),
        (2, 2 * len(text)),
        (1, len(text)),
        (1, len(text)),
        (1, None),
    ]
    assert to_multiset(
        read_final_result(spark, str(tmp_path / "output")),
        "doc_id",
        "sequence_id",
        "offset",
    ) == {(0, 0, 0): 1}


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
