import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from celltally.llm.token_counts import TokenCounter, count_tokens, document_token_counts
from celltally.llm.tokenizer_files import resolve_tokenizer_file
from tests.llm.support import (
    documents,
    make_document_rows,
    edge_case_rows,
    write_corpus,
)
from tests.support.rows import collect_multiset

BYTE_BPE = "byte_bpe_50k.json"


def library_encoder(filename: str):
    path = str(resolve_tokenizer_file(filename))
    if filename.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_tokenizers_sharing_a_cache_match_reference_counts(folder):
    for filename in (BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"):
        encode = library_encoder(filename)
        texts = [(row[0], row[1] or "") for row in edge_case_rows()]
        expected = [
            (doc_id, len(text.encode()), len(encode(text)), False)
            for doc_id, text in texts
        ]
        counts_df = count_tokens(
            documents(edge_case_rows()), resolve_tokenizer_file(filename), folder
        )
        assert collect_multiset(counts_df) == collect_multiset(expected)


def test_per_word_counting_matches_full_text_encoding():
    rng = random.Random(0)
    encode = library_encoder(BYTE_BPE)
    parts = [
        *"     \n\t\r\xa0\u2028\x1f\x7f.'sé7",
        "the",
        "'ll",
        "<|endoftext|>",
        "😀",
        "...",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    batch = pa.record_batch({"digest": [b""] * len(texts), "text": texts})
    (result_batch,) = TokenCounter.load(resolve_tokenizer_file(BYTE_BPE)).count_batches(
        iter([batch])
    )
    assert result_batch["n_tokens"].to_pylist() == [len(encode(text)) for text in texts]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, folder):
    def get_counts_and_cache_size(*texts: str):
        counts_df = count_tokens(
            documents(make_document_rows(texts)),
            resolve_tokenizer_file(BYTE_BPE),
            folder,
        )
        return (
            collect_multiset(counts_df, "n_tokens", "cached"),
            spark.read.parquet(folder).count(),
        )

    assert get_counts_and_cache_size(*["a b"] * 200, "a") == (
        {(2, False): 200, (1, False): 1},
        2,
    )
    assert get_counts_and_cache_size("a b", "a b c", "a b c") == (
        {(2, True): 1, (3, False): 2},
        3,
    )
    assert get_counts_and_cache_size("a", "a b c") == ({(1, True): 1, (3, True): 1}, 3)


def test_uses_cached_counts_even_with_duplicate_entries(spark, folder):
    path = resolve_tokenizer_file(BYTE_BPE)
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('a', 256)) AS digest", "77L AS n_tokens"
    )
    cache_df.write.parquet(
        f"{folder}/tokenizer={TokenCounter.load(path).version_digest()}"
    )
    assert collect_multiset(
        count_tokens(documents(make_document_rows("a")), path, folder)
    ) == collect_multiset([(0, 1, 77, True)])


def test_ignores_truncation_and_padding_in_tokenizer_file(tmp_path, folder):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(BYTE_BPE)))
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=3)
    tokenizer.save(path := str(tmp_path / "fixed_length.json"))
    counts_df = count_tokens(
        documents(make_document_rows(["a", "a b c d e"])), path, folder
    )
    assert collect_multiset(counts_df, "n_tokens") == collect_multiset([(1,), (5,)])


def test_text_at_exact_context_length_is_not_over_limit(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=documents(make_document_rows([" a" * 1024, " a" * 1025]))
    )
    expected = [(0, 2048, 1024, False), (1, 2050, 1025, True)]
    assert collect_multiset(
        document_token_counts(spark, corpus_dir)
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows(folder):
    assert count_tokens(
        documents([]), resolve_tokenizer_file(BYTE_BPE), folder
    ).isEmpty()


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenCounter.load("ranks.tiktoken")
