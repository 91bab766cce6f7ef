import random
import struct
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from celltally.llm.corpus import read_documents
from celltally.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    document_pieces,
    encode_pieces,
    get_default_model_path,
)
from tests.llm.support import document, documents, edge_case_rows
from tests.support.rows import collect_multiset, make_df, collect_tuples

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


@cache
def opened(model: bytes | None = None) -> tuple[PieceCodec, SentencePieceProcessor]:
    model = model or get_default_model_path().read_bytes()
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def build_fake_model(model_type: int, pieces: list[tuple[str, float, int]]) -> bytes:
    """Serialize a minimal SentencePiece model protobuf field by field."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in [("<unk>", 0, UNKNOWN), *pieces]
    )
    return (
        b"".join(entries)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@many_examples
@given(
    st.lists(st.text() | st.text("ehtn .=-\n▁é", max_size=80), min_size=1, max_size=6)
)
def test_encode_matches_sentencepiece(texts):
    codec, reference = opened()
    batches = [pa.array(batch, pa.string()) for batch in (texts[:1], texts)]
    assert list(codec.encode(batches))[1].to_pylist() == reference.encode(texts)


@many_examples
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decode_matches_sentencepiece(rows):
    codec, reference = opened()
    decoded = codec.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [reference.decode(ids) for ids in rows]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_encode_without_byte_fallback_matches_sentencepiece(kind):
    rng = random.Random(kind)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("abc", repeat=size)
    ]
    pieces = [*"▁abc", "▁a", "▁bc", *ngrams[:7], *rng.sample(ngrams[9:], 40)]
    sample_score = (
        (lambda: -rng.uniform(1, 9))
        if kind == UNIGRAM
        else (lambda: -rng.randint(1, 20))
    )
    codec, reference = opened(
        build_fake_model(kind, [(piece, sample_score(), NORMAL) for piece in pieces])
    )
    texts = [
        "".join(rng.choices("aaabbbccc  xy", k=rng.randrange(25))) for _ in range(300)
    ]
    actual = next(codec.encode([pa.array(texts)])).to_pylist()
    expected = reference.encode(texts)
    if kind == UNIGRAM:
        # Ignore order: permutations of the same pieces have equal scores, and SentencePiece
        # breaks the tie only through floating-point error.
        actual = list(map(sorted, actual))
        expected = list(map(sorted, expected))
    assert actual == expected


def test_rejects_model_whose_user_defined_symbols_would_be_split():
    model = build_fake_model(
        BPE, [("▁", -1, NORMAL), ("a", -2, NORMAL), ("<sep>", 0, USER_DEFINED)]
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(model).check_support()


def test_edge_case_rows_round_trip_losslessly():
    encoded_df = encode_pieces(documents(edge_case_rows()), get_default_model_path())
    assert collect_multiset(encoded_df, "lossless") == {(True,): len(edge_case_rows())}
    expected = [(doc_id, text or "") for doc_id, text, *_ in edge_case_rows()]
    assert collect_multiset(
        decode_pieces(encoded_df, get_default_model_path())
    ) == collect_multiset(expected)


def test_text_containing_word_boundary_marker_is_reported_as_lossy():
    encoded_df = encode_pieces(
        documents([document(1, "a▁b")]), get_default_model_path()
    )
    assert collect_tuples(encoded_df, "lossless") == [(False,)]


def test_decode_handles_null_and_out_of_vocabulary_ids():
    tokens_df = make_df(
        "doc_id long, token_ids array<int>", [(1, None), (2, [None, 264]), (3, [-1])]
    )
    assert collect_multiset(
        decode_pieces(tokens_df, get_default_model_path())
    ) == collect_multiset([(1, ""), (2, "a"), (3, " ⁇ ")])


def test_sample_corpus_token_ids_match_sentencepiece(spark, data_dir):
    corpus_dir, (_, reference) = str(data_dir / "sf0.01"), opened()
    texts = collect_tuples(read_documents(spark, corpus_dir), "doc_id", "text")
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, text in texts
        for ids in [reference.encode(text)]
    ]
    assert sorted(collect_tuples(document_pieces(spark, corpus_dir))) == sorted(
        expected
    )


def test_empty_input_returns_no_rows():
    assert decode_pieces(
        encode_pieces(documents([]), get_default_model_path()), get_default_model_path()
    ).isEmpty()
