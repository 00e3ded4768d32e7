"""Byte-level byte-pair encoding (BPE), run as DuckDB queries inside each Spark partition.

Text is pre-tokenized into words, and each uncached word is expanded to one row per byte. A recursive query
joins those rows to the merge table and merges each word's leftmost lowest-rank pair until none remain.
Decoding joins token ids to the vocabulary and concatenates their bytes in order. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.arrays import list_lengths, lengths_to_offsets, concat_ranges
from seriesflow.llm.columns import with_fields
from seriesflow.llm.tasks import as_bytes, batch_column
from seriesflow.llm.word_cache import WordCache, split_ids, split_words

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_SQL_WORD_LENGTH = 256
ROWS_PER_QUERY = 400_000

# Each row holds a token spanning bytes `start` to `stop` of its word, plus the next token. `seam` is the boundary
# within a word's best pair: the left row is dropped, the right row becomes the merged token, and the preceding
# row's `next_token` is updated. A word with no mergeable pair is emitted once more as `settled`, ending its recursion.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM letters
    UNION ALL
    SELECT
        word,
        CASE WHEN start = seam THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = seam THEN merged ELSE token END,
        CASE WHEN stop = pair_start THEN merged ELSE next_token END,
        merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (best >> 32)::INT AS merged, ((best >> 16) & 65535)::INT AS pair_start,
            (best & 65535)::INT AS seam
        FROM (
            SELECT word, min((merged::BIGINT << 32) | (start << 16) | stop) AS best
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND stop IS DISTINCT FROM seam
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

JOIN_TOKENS_SQL = """
SELECT text, bool_and(hex IS NOT NULL) AS known, unhex(string_agg(hex, '' ORDER BY place)) AS content
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int] = field(hash=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a `.tiktoken` file with one base64 token and its rank per line. Executors don't need the file."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def merges(self) -> pa.Table:
        """The merge table: every token pair whose concatenation is a token, with the merged token's rank."""
        ranks = self.ranks
        pairs = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        columns = np.array(pairs, np.int32).reshape(-1, 3).T
        return pa.table(dict(zip(("token", "next_token", "merged"), columns)))

    @property
    def spellings(self) -> pa.Table:
        """A lookup table from token id to bytes, hex-encoded because SQL concatenates strings rather than bytes."""
        token_ids = pa.array(self.ranks.values(), pa.int32())
        return pa.table(
            {"token": token_ids, "hex": [token.hex() for token in self.ranks]}
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, without truncation or special tokens.

    Null or empty text yields no tokens. Rows are encoded independently, so document ids may be null or duplicated.
    Other columns are preserved and an existing `token_ids` is replaced. Empty input yields empty output.
    """
    token_ids = batch_column(
        docs.sparkSession,
        lambda: _get_cached_encoder(vocabulary),
        F.col("text"),
        "array<int>",
    )
    return with_fields(docs, F.struct(token_ids.alias("token_ids")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A null list or a null or unknown id yields null."""
    decoded = batch_column(
        df.sparkSession,
        lambda: _get_cached_decoder(vocabulary),
        F.col("token_ids"),
        "binary",
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `text` into `packed_ids` (little-endian uint32 token ids) and decode them back into `decoded`.

    Equivalent to `encode` followed by `decode`, including edge cases, but uses one Python worker per task
    instead of two and avoids serializing the token ids to the JVM and back.
    """

    def encode_and_decode(texts: pa.Array) -> list[tuple]:
        token_ids = _get_cached_encoder(vocabulary)(texts)
        packed = split_ids(
            token_ids.flatten().to_numpy().astype("<u4"),
            np.cumsum(list_lengths(token_ids)),
        )
        return list(zip(packed, _get_cached_decoder(vocabulary)(token_ids)))

    schema_ddl = "packed_ids binary, decoded binary"
    return with_fields(
        docs,
        batch_column(
            docs.sparkSession, lambda: encode_and_decode, F.col("text"), schema_ddl
        ),
    )


class Encoder:
    """Encodes batches of texts, with a bounded word cache shared across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._byte_ids = np.array(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = _database("merges", vocabulary.merges)
        self._cache = WordCache(self._encode)

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Only the default pattern is guaranteed to split at every boundary that `split_words` does.
        use_cache = self._pattern.pattern == SPLIT_PATTERN
        packed = (
            self._cache.spell(split_words(as_bytes(texts)))
            if use_cache
            else self._encode(as_bytes(texts))
        )
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        words_per_text = [
            self._pattern.findall(text.decode(errors="replace")) for text in texts
        ]
        encoded_words = {}
        pending_words = {}
        pending_rows = 0
        for word in set().union(*words_per_text):
            word_bytes = word.encode()
            if word_bytes in self._ranks:
                encoded_words[word] = np.int32(self._ranks[word_bytes]).tobytes()
            elif len(word_bytes) > MAX_SQL_WORD_LENGTH:
                encoded_words[word] = np.array(
                    _encode_long_word(word_bytes, self._ranks), np.int32
                ).tobytes()
            else:
                pending_words[word] = word_bytes
                pending_rows += len(word_bytes)
            if pending_rows >= ROWS_PER_QUERY:
                encoded_words.update(self._contract(pending_words))
                pending_words, pending_rows = {}, 0
        if pending_words:
            encoded_words.update(self._contract(pending_words))
        return [
            b"".join(map(encoded_words.__getitem__, words)) for words in words_per_text
        ]

    def _contract(self, words: Mapping[str, bytes]) -> Iterator[tuple[str, bytes]]:
        lengths = np.fromiter(map(len, words.values()), np.int64)
        token = self._byte_ids[np.frombuffer(b"".join(words.values()), np.uint8)]
        next_token = np.roll(token, -1)
        next_token[np.cumsum(lengths) - 1] = -1
        byte_tokens = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32),
            "token": token,
            "next_token": next_token,
        }
        merged = (
            self._database.register("letters", pa.table(byte_tokens))
            .execute(BPE_MERGE_SQL)
            .fetchnumpy()
        )
        return zip(
            words, split_ids(merged["token"], np.cumsum(np.bincount(merged["word"])))
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return Encoder(vocabulary)


class Decoder:
    """Decodes batches of token id lists, limiting the number of ids per query."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._database = _database("vocabulary", vocabulary.spellings)

    def __call__(self, id_lists: pa.Array) -> list[bytes | None]:
        tokens = id_lists.flatten()
        row_indices = np.repeat(
            np.arange(len(id_lists), dtype=np.int32), list_lengths(id_lists)
        )
        token_table = pa.table(
            {
                "text": row_indices,
                "place": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        valid_mask = id_lists.is_valid().to_pylist()
        chunks = [[] for _ in range(len(id_lists))]
        for start in range(0, len(token_table), ROWS_PER_QUERY):
            self._database.register("ids", token_table.slice(start, ROWS_PER_QUERY))
            for row_index, all_ids_known, chunk in self._database.execute(
                JOIN_TOKENS_SQL
            ).fetchall():
                valid_mask[row_index] &= all_ids_known
                chunks[row_index].append(chunk)
        return [
            b"".join(row_chunks) if is_valid else None
            for row_chunks, is_valid in zip(chunks, valid_mask)
        ]


@lru_cache(maxsize=1)
def _get_cached_decoder(vocabulary: Vocabulary) -> Decoder:
    return Decoder(vocabulary)


def _database(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load a table into an in-memory database. It uses one thread to match the task's core and never spills."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(table).create(name)
    return connection


def _encode_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a long word using a heap, applying the same merges in the same order as `BPE_MERGE_SQL`.

    The query rewrites the entire word on every merge, which would take hours for a word of a
    million characters.
    """
    stops = {start: start + 1 for start in range(len(word))}
    starts = {stop: start for start, stop in stops.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if (
            boundary in starts
            and boundary in stops
            and (merged := word[starts[boundary] : stops[boundary]]) in ranks
        ):
            heapq.heappush(
                merge_heap, (ranks[merged], starts[boundary], boundary, stops[boundary])
            )

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, stop = heapq.heappop(merge_heap)
        if starts.get(boundary) == start and stops.get(boundary) == stop:
            del starts[boundary], stops[boundary]
            stops[start], starts[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stops.items()]
