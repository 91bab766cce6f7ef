"""SentencePiece encoding and decoding. The encoder reuses Viterbi state across shared prefixes.

For a unigram model, each lattice transition is scored by its piece's log-probability. For a BPE
model, a sequence of pieces is the correct encoding if and only if every adjacent pair, encoded in
isolation, yields the same two pieces (Berglund and van der Merwe, 2023). A transition scores zero
if that holds and -inf otherwise, so one algorithm reproduces the library's ids for both types.
"""

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from celltally.llm.arrays import (
    to_list_array,
    find_true_runs,
    flatten_bytes,
    split_texts,
    group_text_batches,
)
from celltally.llm.corpus import doc_id, read_documents, text_or_empty
from celltally.llm.tasks import map_batches
from celltally.llm.tokenizer_files import resolve_tokenizer_file

# SentencePiece's word-start marker. This module represents it internally as a single-byte space.
_SPACE_MARKER = "▁"
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_STEP_CACHE_SIZE = 2**17
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """A batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY

        # Flags ids whose leading space is the model's dummy prefix when they start a text.
        self._padded = np.zeros(len(surfaces), bool)
        word_start_ids = [
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        ]
        self._padded[word_start_ids] = processor.normalize("a").startswith(
            _SPACE_MARKER
        )
        # Maps every piece suffix to whether it is itself a piece.
        suffixes = (piece[start:] for piece in self._ids for start in range(len(piece)))
        self._endings = {suffix: suffix in self._ids for suffix in suffixes}
        # Byte pairs that can occur within a character or piece. Any other pair is a word boundary.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._joins[pair] = True
        # BPE scores are integer ranks, while unigram scores are log-probabilities.
        is_bpe = all(score.is_integer() for score in self._scores.values())
        self._step = lru_cache(_STEP_CACHE_SIZE)(
            self._bpe_step if is_bpe else self._unigram_step
        )

    def encode(self, chunks: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield token ids for each chunk of texts, segmenting each distinct word once overall."""
        words, word_offsets = zip(*map(self._marked_words, chunks))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = (word.as_py() for word in words.dictionary.take(order))
        pieces = self._segment(sorted_words).take(order.argsort())
        start = 0
        for offsets in word_offsets:
            encoded = pieces.take(words.indices[start : start + offsets[-1]])
            start += offsets[-1]
            id_offsets = encoded.offsets.to_numpy()[offsets]
            yield self._fuse_unknown(encoded.flatten().to_numpy(), id_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().to_numpy()
        ids = np.where(
            (0 <= ids) & (ids < len(self._padded)), ids, self._processor.unk_id()
        )
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        offsets = token_ids.offsets.to_numpy()
        texts = []
        for start, end in pairwise(piece_offsets[offsets - offsets[0]]):
            if start < end:
                start += self._padded[
                    ids[piece_offsets.searchsorted(start, "right") - 1]
                ]
            texts.append(_decode_utf8(data[start:end].tobytes()))
        return pa.array(texts, pa.string())

    def check_support(self) -> None:
        """Refuse a model whose user-defined symbols, which have no score, would be split."""
        symbols = ["a", *(piece for piece, score in self._scores.items() if score == 0)]
        if next(self.encode([pa.array(symbols)])).to_pylist() != self._processor.encode(
            symbols
        ):
            raise ValueError("this model's user-defined symbols are not supported")

    def close(self) -> None:
        """Break the cache's reference cycle so that the model is freed when the task ends."""
        del self._step

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece can span.

        Returns the words and the offset of each text's first word.
        """
        normalised = [
            self._processor.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalised, pa.string()))
        return split_texts(data, offsets, ~self._joins[data[:-1], data[1:]])

    def _segment(self, words: Iterable[str]) -> pa.ListArray:
        """Segment sorted words into token ids. Sorted order is a depth-first trie traversal.

        For each node on the current path, `best_scores` holds the best score and `best_pieces` the
        piece that reaches it. The next word reuses the entries for the shared prefix.
        """
        ids, offsets = array("i"), array("i", [0])
        best_scores = [0.0]
        best_pieces = [""]
        prev_word = ""
        suffixes, step = self._endings, self._step
        for word in words:
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del best_scores[prefix_len + 1 :], best_pieces[prefix_len + 1 :]
            for pos in range(prefix_len, len(word)):
                best_piece = word[pos]
                best_score = best_scores[pos] + step(best_pieces[pos], best_piece)
                for start in range(pos - 1, -1, -1):
                    piece = word[start : pos + 1]
                    if (is_piece := suffixes.get(piece)) is None:
                        break
                    if (
                        is_piece
                        and (
                            score := best_scores[start]
                            + step(best_pieces[start], piece)
                        )
                        >= best_score
                    ):
                        best_score, best_piece = score, piece
                best_scores.append(best_score)
                best_pieces.append(best_piece)
            ids.extend(self._trace_back(best_pieces))
            offsets.append(len(ids))
            prev_word = word
        return to_list_array(np.asarray(ids), np.asarray(offsets))

    def _trace_back(self, best_pieces: list[str]) -> list[int]:
        ids, end = [], len(best_pieces) - 1
        while end:
            piece = best_pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte]
                    for byte in piece.replace(" ", _SPACE_MARKER).encode()[::-1]
                ]
            else:
                ids.append(self._processor.unk_id())
            end -= len(piece)
        return ids[::-1]

    def _fuse_unknown(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one. These occur only without byte fallback."""
        keep_mask = ids != self._processor.unk_id()
        if keep_mask.all():
            return to_list_array(ids, offsets)
        keep_mask[find_true_runs(~keep_mask, offsets)[0]] = True
        return to_list_array(
            ids[keep_mask], np.searchsorted(np.flatnonzero(keep_mask), offsets)
        )

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _bpe_step(self, prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else -math.inf
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _encode_batches(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(PieceCodec(model)) as codec:
        for batch_group in group_text_batches(batches):
            for batch, ids in zip(
                batch_group, codec.encode([batch["text"] for batch in batch_group])
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "token_ids": ids,
                        "lossless": pc.equal(codec.decode(ids), batch["text"]),
                    }
                )


def _decode_batches(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(PieceCodec(model)) as codec:
        for batch in batches:
            texts = codec.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})


def encode_pieces(docs: DataFrame, model_file: Path | str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens` and `token_ids`, without BOS or EOS tokens.

    `lossless` is true if the ids decode to the original text. It is false if the model normalises
    or lacks a character, or if the text contains the word marker U+2581. Empty text has no tokens.
    Row order is preserved with no shuffle; null and duplicate document ids pass through.
    """
    model = Path(model_file).read_bytes()
    PieceCodec(model).check_support()
    schema = "doc_id long, n_tokens long, token_ids array<int>, lossless boolean"
    return map_batches(
        docs.select(doc_id(), text_or_empty()), partial(_encode_batches, model), schema
    )


def decode_pieces(df: DataFrame, model_file: Path | str) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`.

    Nulls and control tokens are skipped, out-of-vocabulary ids decode as the unknown token, and
    each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = F.coalesce(F.array_compact("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    decode = partial(_decode_batches, Path(model_file).read_bytes())
    return map_batches(df.select(doc_id(), ids), decode, "doc_id long, text string")


def get_default_model_path(tokenizer_folder: str | None = None) -> Path:
    return resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_folder)


def document_pieces(
    spark: SparkSession, corpus: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, with a round-trip decoding check."""
    return encode_pieces(
        read_documents(spark, corpus), get_default_model_path(tokenizer_folder)
    )
