"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert curve index.
The documents are concatenated in index order and the token stream is split into sequences. Offsets come
from token totals pre-aggregated by key range, so the token IDs are shuffled only once.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesflow.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from seriesflow.llm.columns import with_fields
from seriesflow.llm.hilbert import hilbert_keys
from seriesflow.llm.tasks import as_bytes, batch_column, map_batches
from seriesflow.llm.word_cache import (
    TRAILING_PUNCTUATION,
    WordCache,
    split_ids,
    split_words,
)
from seriesflow.operators.ordering import Series, with_unbounded_windows
from seriesflow.sources.scratch import materialize

VECTOR_BUCKETS = 1024
CURVE_DIMENSIONS = 4
CURVE_BITS = 15

WORDS_PER_CALL = 200

_PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint, token_ids array<int>, packed_ids binary"""


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Only the last sequence may be short.

    Each text is encoded in full with a `tokenizers` file, without special tokens, and `eos_id` is appended.
    A piece's `token_ids` are `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`. The piece
    is located at `offset` in `sequence_id`; both are zero-based and contiguous. `curve_key` is the document's
    Hilbert index. `packed_ids` holds the same IDs as little-endian 32-bit integers, for writing or hashing.

    A null or empty text yields only the EOS token. A long text spans as many sequences as needed. Ties on the
    key are broken by ID, nulls first, then by text hash. Duplicate rows are all packed. Other columns are
    ignored, and empty input gives empty output. Executors don't need access to the tokenizer file.
    """
    if sequence_length < 1 or eos_id < 0:
        raise ValueError(
            "sequence_length must be positive and end_id must not be negative"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    stored_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    index_fields = batch_column(
        docs.sparkSession,
        lambda: _HilbertIndexer(
            _get_cached_tokenizer(definition, stored_type), vocab_size, eos_id
        ),
        F.col("text"),
        "curve_key bigint, doc_tokens bigint, ids binary",
    )
    hashed_docs = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text"
    )
    tokenized = materialize(with_fields(hashed_docs, index_fields).drop("text"))
    with_offsets = with_unbounded_windows(
        tokenized,
        Series(("curve_key", "doc_id", "digest")),
        totals={"before": F.col("doc_tokens")},
    )
    return map_batches(
        with_offsets,
        lambda batch: _split_at_sequence_boundaries(
            batch, stored_type, sequence_length
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into `token_ids`, `n_tokens` and piece `offsets`.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padded = F.concat(
        F.flatten("parts.token_ids"),
        F.array_repeat(F.lit(pad_id), pad_length.cast("int")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )


class _CachingTokenizer:
    """Encodes texts as packed token IDs, caching per word when the tokenizer allows it.

    Some tokenizers use an end-of-word suffix, drop whitespace and split letters from punctuation, so a word's
    IDs are independent of context. For these, only uncached words are tokenized, which is several times faster.
    """

    def __init__(self, definition: str, stored_type: np.dtype) -> None:
        self.stored_type = stored_type
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        encoded_separately = b"".join(
            map(self._whole, (b"a", b"b", TRAILING_PUNCTUATION))
        )
        self._by_word = (
            suffix
            and self._whole(b" a \t\n\v\f\rb" + TRAILING_PUNCTUATION)
            == encoded_separately
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._cache = WordCache(self._encode_words)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        return (
            self._cache.spell(split_words(texts))
            if self._by_word
            else list(map(self._whole, texts))
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words, batching the alphabetic ones and splitting their IDs at end-of-word tokens."""
        stripped_words = list(map(bytes.strip, words))
        ids_by_word = {}
        alpha_words = [
            word
            for word in stripped_words
            if word.isalpha() or word.decode(errors="replace").isalpha()
        ]
        for start in range(0, len(alpha_words), WORDS_PER_CALL):
            batch = alpha_words[start : start + WORDS_PER_CALL]
            ids = np.frombuffer(self._whole(b" ".join(batch)), self.stored_type)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(batch):
                ids_by_word.update(zip(batch, split_ids(ids, word_ends)))
        return [ids_by_word.get(word) or self._whole(word) for word in stripped_words]

    def _whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self.stored_type).tobytes()


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str, stored_type: np.dtype) -> _CachingTokenizer:
    """Return one tokenizer per Python worker, so its word cache is reused across tasks."""
    return _CachingTokenizer(definition, stored_type)


class _HilbertIndexer:
    """Computes the Hilbert index, token count and packed token IDs of each text."""

    def __init__(
        self, tokenizer: _CachingTokenizer, vocab_size: int, eos_id: int
    ) -> None:
        self._speller = tokenizer
        self._end = np.array([eos_id], tokenizer.stored_type).tobytes()
        self._bucket_of = (
            splitmix64(np.arange(vocab_size, dtype=np.uint64)) % VECTOR_BUCKETS
        ).astype(np.intp)
        self._projection = np.random.default_rng(0).standard_normal(
            (VECTOR_BUCKETS, CURVE_DIMENSIONS)
        )

    def __call__(self, texts: pa.Array) -> list[tuple]:
        encoded_docs = [ids + self._end for ids in self._speller(as_bytes(texts))]
        points = np.array([self._point(ids) for ids in encoded_docs])
        # A projected unit vector is roughly standard normal, so this logistic function makes it roughly uniform.
        cells = ((2**CURVE_BITS - 1) / (1 + np.exp(-1.7 * points))).astype(np.int64)
        keys = hilbert_keys(cells, CURVE_BITS).tolist()
        return [
            (key, len(ids) // len(self._end), ids)
            for key, ids in zip(keys, encoded_docs)
        ]

    def _point(self, packed_ids: bytes) -> np.ndarray:
        ids = np.frombuffer(packed_ids, self._speller.stored_type)
        counts = np.bincount(self._bucket_of.take(ids), minlength=VECTOR_BUCKETS)
        return np.sqrt(counts / len(ids)) @ self._projection


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, stored_type: np.dtype, sequence_length: int
) -> dict:
    """Split documents at sequence boundaries. `before` is each document's offset in the token stream."""
    doc_starts = batch["before"].to_numpy()
    doc_lengths = batch["doc_tokens"].to_numpy()
    first_seq = doc_starts // sequence_length
    last_seq = (doc_starts + doc_lengths - 1) // sequence_length
    doc_indices = np.repeat(np.arange(batch.num_rows), last_seq - first_seq + 1)
    sequence_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_ends = np.minimum(
        (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * sequence_length
    )
    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), stored_type).astype("<i4")
    list_offsets = lengths_to_offsets(piece_ends - piece_starts).astype(np.int32)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": piece_ends - piece_starts,
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": piece_starts - sequence_ids * sequence_length,
        "curve_key": batch["curve_key"].take(doc_indices),
        "token_ids": pa.ListArray.from_arrays(list_offsets, ids),
        "packed_ids": list(split_ids(ids, list_offsets[1:])),
    }
