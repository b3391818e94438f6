import pytest

from aislewise.llm import frames
from tests.llm.support import to_multiset, documents


@pytest.mark.parametrize(
    "words, most_concerned", [(frames.FILTER_WORDS, 101), (1, 1001)]
)
def test_left_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words, most_concerned
):
    monkeypatch.setattr(frames, "FILTER_WORDS", words)
    docs = documents(spark, [*map(str, range(1000)), (None, None)]).select(
        frames.document_key(), "text"
    )
    findings = docs.where("text IS NULL OR text LIKE '%7'").selectExpr(
        "doc", "'found' AS finding"
    )
    assert to_multiset(frames.left_join_on_doc(docs, findings)) == to_multiset(
        docs.join(findings, "doc", "left")
    )
    assert (
        101 <= frames.split_by_bloom_filter(docs, findings)[0].count() <= most_concerned
    )
