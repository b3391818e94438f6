import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import queries
from aislewise.llm.batches import to_list_array
from aislewise.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from aislewise.llm.piece_transducer import PieceTransducer, decode_pieces, encode_pieces
from aislewise.llm.word_memo import WordTokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def transducer(model_file):
    return PieceTransducer(PieceModel.parse(Path(model_file).read_bytes()))


def encode_to_lists(
    transducer: PieceTransducer, texts: list[str], cache: WordTokenCache | None = None
) -> list[list[int]]:
    cache = cache or WordTokenCache(transducer.encode)
    return to_list_array(
        *cache.encode_texts(*transducer.split(pa.array(texts)))
    ).to_pylist()


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_fake_model(
    model_type: int, pieces: list[tuple[str, float, int]], normalizer_spec: bytes = b""
) -> bytes:
    all_pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        *pieces,
    ]
    piece_fields = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in all_pieces
    )
    return (
        b"".join(piece_fields)
        + encode_protobuf_field(2, encode_protobuf_field(3, model_type))
        + encode_protobuf_field(3, normalizer_spec)
    )


def test_full_corpus_matches_sentencepiece_and_round_trips(
    spark, folder, corpus, library
):
    encoded = queries.sentencepiece_ids(spark, folder).orderBy("doc_id").collect()
    assert [row.ids for row in encoded] == library.encode([row.text for row in corpus])
    assert all(row.lossless for row in encoded)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁=-.aeht\n", max_size=80), min_size=1, max_size=6
    )
)
def test_arbitrary_text_matches_sentencepiece(transducer, library, texts):
    assert encode_to_lists(transducer, texts) == library.encode(texts)


def test_full_cache_does_not_change_encoding(transducer, library):
    cache = WordTokenCache(transducer.encode, limit=2000)
    for seed in (1, 2, 1, 3, 4, 5, 1):
        texts = [" ".join(generate_words(30, seed)), " ".join(generate_words(10, 1))]
        assert encode_to_lists(transducer, texts, cache) == library.encode(texts)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_model_with_normalization_rules_and_no_byte_fallback(kind):
    rng = random.Random(kind)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    pieces = [
        (text, -rng.randint(64, 640) / 64, NORMAL)
        for text in sorted(texts | {*"▁abcfi", "a▁b"})
    ]
    normalizer_spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    flags = (
        encode_protobuf_field(3, 1)
        + encode_protobuf_field(4, 1)
        + encode_protobuf_field(5, 1)
    )
    model_proto = build_fake_model(kind, pieces, normalizer_spec + flags)
    samples = [
        "".join(rng.choices("aaabbbccc  \t\nxéａﬁ語", k=rng.randint(0, 40)))
        for _ in range(500)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        samples
    )
    assert (
        encode_to_lists(PieceTransducer(PieceModel.parse(model_proto)), samples)
        == expected
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_user_defined_pieces_are_not_split_or_normalized(kind):
    rng = random.Random(kind)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 3)))
        for _ in range(40)
    }
    pieces = [
        (text, -rng.randint(64, 640) / 64, NORMAL)
        for text in sorted(texts | {*"▁abcfi<"})
    ]
    symbols = ["<ab>", "<ab>>", "<ﬁ>", "▁[c]", "語"]
    normalizer_spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    flags = (
        encode_protobuf_field(3, 1)
        + encode_protobuf_field(4, 1)
        + encode_protobuf_field(5, 1)
    )
    model_proto = build_fake_model(
        kind,
        pieces + [(text, 0.0, USER_DEFINED) for text in symbols],
        normalizer_spec + flags,
    )
    samples = [
        "".join(rng.choices([*"aabbcc  <>ﬁx", "[c]", *symbols], k=rng.randint(0, 20)))
        for _ in range(500)
    ]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    expected = processor.encode(samples)
    assert encode_to_lists(transducer, samples) == expected
    id_lists = pa.array(expected)
    assert transducer.decode(
        id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
    ).to_pylist() == processor.decode(expected)


def test_vocabulary_extended_with_chat_tokens(spark, model_file, tmp_path):
    chat_token_fields = (
        encode_protobuf_field(
            1, encode_protobuf_field(1, text) + encode_protobuf_field(3, USER_DEFINED)
        )
        for text in (b"<|user|>", b"<|end|>", b"\n\n")
    )
    extended_path = tmp_path / "extended.model"
    extended_path.write_bytes(
        Path(model_file).read_bytes() + b"".join(chat_token_fields)
    )
    # Synthetic test data.
    texts = [
        "<|user|>Hello there<|end|>\n\n\n<|user|> again <|end",
        "<|end|><|end|>",
        "no marker",
        "",
    ]
    encoded = (
        encode_pieces(documents(spark, texts), str(extended_path))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in encoded] == sentencepiece.SentencePieceProcessor(
        model_file=str(extended_path)
    ).encode(texts)
    assert all(row.lossless for row in encoded)


def test_handles_edge_case_duplicate_and_long_rows(spark, model_file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(100_000, seed=1)),
        "a" * 20_000,
        " " * 1000,
        "<s> <0x41>",
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    encoded = encode_pieces(
        add_conflicting_columns(documents(spark, rows)), model_file
    ).cache()
    expected = Counter(
        (doc_id, tuple(library.encode(text or "")), True) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.lossless) for row in encoded.collect())
        == expected
    )
    assert to_multiset(decode_pieces(encoded, model_file)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    encoded.unpersist()
    assert not encode_pieces(documents(spark, ["a▁b"]), model_file).first().lossless


def test_decodes_arbitrary_token_ids(spark, model_file, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randint(0, 8))]
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None], [-1, 32_000]])),
        "doc_id long, ids array<int>",
    )
    expected = [*library.decode(id_lists), "", " ⁇ ", " ⁇  ⁇ "]
    assert [
        row.text for row in decode_pieces(df, model_file).orderBy("doc_id").collect()
    ] == expected


def test_empty_input(spark, model_file):
    assert decode_pieces(
        encode_pieces(documents(spark, []), model_file), model_file
    ).isEmpty()


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(build_fake_model(BPE, [("ab", 0.0, UNUSED)]))
