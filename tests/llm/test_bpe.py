"""Test that byte-pair encoding matches tiktoken and that decoding round-trips losslessly."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from seriesflow.llm import bpe, queries, word_cache
from tests.llm.support import documents, make_prose, tokenizer_path, with_edge_case_rows
from tests.support import get_executed_plan, collect_rows, stored


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(tokenizer_path(queries.BYTE_VOCABULARY))


def make_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_edge_case_rows_match_tiktoken_and_decode_losslessly(spark, vocabulary):
    rows = with_edge_case_rows(
        [
            "He's  done;\n\n they'LL pay 1234567.  ",
            "<|endoftext|>",
            make_prose(1, 30_000),
            "a" * 20_001,
        ]
    )
    actual = collect_rows(
        bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    reference_encode = make_reference_encoder(vocabulary)
    for row in actual:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_edge_case_rows_round_trip_in_single_udf_pass(spark, vocabulary):
    rows = with_edge_case_rows(["<|endoftext|>", make_prose(1, 30_000), "a" * 20_001])
    result = bpe.round_trip(
        documents(spark, rows).withColumn("decoded", F.lit(1)), vocabulary
    )
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    actual = collect_rows(result)
    reference_encode = make_reference_encoder(vocabulary)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        ids = reference_encode(row["text"] or "")
        assert row["packed_ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert (
            row["decoded"] == (row["text"] or "").encode()
            and row["token_ids"] == "extra"
        )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_text_matches_tiktoken_with_small_query_and_cache_limits(
    name, monkeypatch
):
    monkeypatch.setattr(bpe, "ROWS_PER_QUERY", 5_000)
    monkeypatch.setattr(word_cache, "REMEMBERED_BYTES", 40_000)
    vocabulary = bpe.Vocabulary.read(tokenizer_path(name))
    rng = random.Random(2)
    alphabets = ["ab", "theinr", "=-", "aé漢🙂'.,×sdl1٣ \n\t\x1c\x85  ́"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(320)))
        for alphabet in alphabets * 40
    ]
    encoder = bpe.Encoder(vocabulary)
    reference_encode = make_reference_encoder(vocabulary)
    for batch in (texts[:20], texts[:80], texts[60:], [""], texts):
        ids = encoder(pa.array(batch))
        assert ids.to_pylist() == list(map(reference_encode, batch))
        assert bpe.Decoder(vocabulary)(ids) == [text.encode() for text in batch]


def test_pre_splitting_matches_tiktoken_across_unicode_characters(vocabulary):
    characters = map(chr, [*range(0x880), 0x1680, *range(0x2000, 0x2070), 0x3000])
    texts = [f"a{c}. {c}b\n{c} {c}\t{c}, {c}" for c in characters]
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_supports_custom_split_pattern(vocabulary):
    line_vocabulary = bpe.Vocabulary(vocabulary.ranks, r"[^\n]+|\n")
    text = make_prose(3)
    assert bpe.Encoder(line_vocabulary)(pa.array([text])).to_pylist() == [
        make_reference_encoder(line_vocabulary)(text)
    ]


def test_merges_leftmost_pair_on_rank_tie():
    small_vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    )
    assert bpe.Encoder(small_vocabulary)(pa.array(["aaa"])).to_pylist() == [
        [256, ord("a")]
    ]


def test_unknown_and_null_ids_decode_to_null(vocabulary):
    token_ids = pa.array([None, [], [0, 10**6], [None], [0]], pa.list_(pa.int32()))
    assert bpe.Decoder(vocabulary)(token_ids) == [None, b"", None, None, b"!"]


def test_empty_table(spark, vocabulary):
    assert (
        collect_rows(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )
    assert collect_rows(bpe.round_trip(documents(spark, []), vocabulary)) == []


def test_query_digests_match_reference_on_sample_data(spark, sample_dir, vocabulary):
    result = queries.bpe_round_trip(spark, sample_dir)
    reference_encode = make_reference_encoder(vocabulary)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("compute(text") == 1
    )
    actual = {row.pop("doc_id"): row for row in collect_rows(result)}
    for doc in stored(sample_dir, "documents"):
        ids = reference_encode(doc["text"])
        assert actual[doc["doc_id"]] == {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
