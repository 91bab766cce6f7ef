"""Token counting with a cache keyed by content and tokenizer digests."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from celltally.llm.arrays import (
    flatten_bytes,
    sum_by_group,
    sizes_to_offsets,
    split_texts,
    group_text_batches,
)
from celltally.llm.corpus import doc_id, read_documents, text_or_empty
from celltally.llm.sieve import deduplicate_by_key
from celltally.llm.tasks import map_batches
from celltally.llm.tokenizer_files import resolve_tokenizer_file
from celltally.operators.joins import salted_join
from celltally.storage.files import FileSystem
from celltally.storage.workspace import materialize, new_folder

_CACHE_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCounter:
    """A token counter that holds the tokenizer file's contents, so tasks need no file access."""

    library: str
    definition: bytes

    @classmethod
    def load(cls, path: Path | str) -> "TokenCounter":
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        path = Path(path)
        if path.suffix not in libraries:
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(libraries[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Hash everything that can affect a count: the tokenizer file, library and its version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    def count_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        count_fn, is_additive = self._open()
        for batch_group in group_text_batches(batches):
            if is_additive:
                counts = _count_tokens_by_word(batch_group, count_fn)
            else:
                counts = [
                    count_fn(text.as_py())
                    for batch in batch_group
                    for text in batch["text"]
                ]
            digests = pa.concat_arrays([batch["digest"] for batch in batch_group])
            yield pa.record_batch({"digest": digests, "n_tokens": np.int64(counts)})

    def _open(self) -> tuple[Callable[[str], int], bool]:
        """Return a token counting function and whether its counts are additive across words."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.definition)
            return lambda text: len(processor.encode(text)), False
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode, add_special_tokens=False)
        return lambda text: len(encode(text)), _splits_before_spaces(tokenizer)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Check if the tokenizer always splits before a space following a visible ASCII character."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _count_tokens_by_word(
    batches: list[pa.RecordBatch], count_fn: Callable[[str], int]
) -> np.ndarray:
    """Count tokens per text by summing over its words, encoding each distinct word only once.

    Texts are split before each space that follows a visible ASCII character.
    """
    words, word_counts = [], []
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        is_boundary = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        batch_words, word_offsets = split_texts(data, offsets, is_boundary)
        words.append(batch_words)
        word_counts.append(np.diff(word_offsets))
    dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    token_counts = np.array(
        [count_fn(word.as_py()) for word in dict_encoded.dictionary], np.int32
    )
    return sum_by_group(
        token_counts[dict_encoded.indices.to_numpy()],
        sizes_to_offsets(np.concatenate(word_counts)),
    )


def count_tokens(docs: DataFrame, tokenizer_path: Path | str, cache: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes`, `n_tokens` and cache hit flag `cached`.

    Counts match the tokenizer library's, with no special tokens added, truncation or padding. Each
    distinct text missing from the `cache` folder for this tokenizer is encoded once and its count
    appended. The only normalisation is treating null as empty text, which cannot change a count.

    Document ids are not used as keys, so rows with null ids and duplicate rows are counted
    normally. Duplicate cache entries from repeated or interrupted runs are harmless.
    """
    spark = docs.sparkSession
    counter = TokenCounter.load(tokenizer_path)
    cache_path = f"{cache}/tokenizer={counter.version_digest()}"
    FileSystem(spark, cache_path).make_folder(cache_path)

    def read_cache() -> DataFrame:
        entries = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
        return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", n_bytes, "digest"))
    digest_stats = materialize(
        digests.groupBy("digest")
        .agg(F.count("*").alias("copies"))
        .join(read_cache(), "digest", "left")
        .withColumn("wanted", F.isnull("n_tokens"))
    )
    counts = digest_stats.filter("NOT wanted").select(
        "digest", "n_tokens", F.lit(True).alias("cached")
    )
    if not digest_stats.filter("wanted").isEmpty():
        cache_misses = deduplicate_by_key(
            texts.select("digest", "text"), digest_stats, ["digest"]
        )
        new_counts = materialize(
            map_batches(cache_misses, counter.count_batches, _CACHE_SCHEMA)
        )
        new_counts.write.mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
    return salted_join(digests, counts, ["digest"]).drop("digest")


def document_token_counts(
    spark: SparkSession,
    corpus: str,
    tokenizer_folder: str | None = None,
    cache: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Count each document's byte-level BPE tokens and flag documents exceeding the context window.

    Pass a `cache` folder to reuse counts across runs. Otherwise each run starts with an empty cache.
    """
    counts = count_tokens(
        read_documents(spark, corpus),
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_folder),
        cache or new_folder(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > context_tokens).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
