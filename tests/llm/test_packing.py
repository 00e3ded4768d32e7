"""Test Hilbert curve ordering and that sequence packing round-trips token IDs exactly."""

import struct
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesflow.llm import packing, queries
from seriesflow.llm.hilbert import hilbert_keys
from tests.llm.support import documents, make_prose, tokenizer_path, with_edge_case_rows
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    collect_rows,
    settings,
    stored,
)

EOS_TOKEN_ID = 2


def make_encoder(name: str):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    )


def validate_and_sort_pieces(pieces: list[dict], sequence_length: int) -> list[dict]:
    """Assert that pieces fill their sequences in curve order without gaps or overlaps, and return them sorted."""
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    global_offset = 0
    for piece in sorted_pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        global_offset += piece["length"]
    assert all(a["curve_key"] <= b["curve_key"] for a, b in pairwise(sorted_pieces))
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_edge_case_rows_regardless_of_partitioning(spark, name):
    unicode_text = "ΟΔΟΣ İt's é ́x <|endoftext|>y 12.5\x1cz w"
    unicode_text += "".join(f" a{c}. {c}b\n{c}," for c in map(chr, range(0x880)))
    rows = with_edge_case_rows(
        [
            unicode_text,
            make_prose(1, 20_000),
            *["a flood of copies"] * 30,
            *(make_prose(i, i) for i in range(30)),
        ]
    )
    docs_df = documents(spark, rows)
    pieces = validate_and_sort_pieces(
        collect_rows(
            packing.pack_documents(docs_df, tokenizer_path(name), EOS_TOKEN_ID, 100)
        ),
        100,
    )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            validate_and_sort_pieces(
                collect_rows(
                    packing.pack_documents(
                        docs_df, tokenizer_path(name), EOS_TOKEN_ID, 100
                    )
                ),
                100,
            )
            == pieces
        )

    unpacked, token_ids = [], []
    for piece in pieces:
        assert piece["start"] == len(token_ids)
        token_ids += piece["token_ids"]
        if len(token_ids) == piece["doc_tokens"]:
            unpacked.append((piece["doc_id"], tuple(token_ids)))
            token_ids = []
    encode = make_encoder(name)
    assert Counter(unpacked) == Counter((doc_id, encode(text)) for doc_id, text in rows)


def test_packs_same_topic_documents_together(spark):
    topics = [
        "river boat fish water net",
        "engine wheel road fuel brake",
        "bread flour oven salt yeast",
    ]
    rows = [
        (doc_id, f"{topics[doc_id % 3]} " * (200 + doc_id) + str(doc_id))
        for doc_id in range(60)
    ]
    pieces = collect_rows(
        packing.pack_documents(
            documents(spark, rows), tokenizer_path(queries.WORD_TOKENIZER), EOS_TOKEN_ID
        )
    )
    topic_order = [
        piece["doc_id"] % 3 for piece in validate_and_sort_pieces(pieces, 4096)
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) <= 6


@pytest.mark.parametrize(("count", "lengths"), [(10, [8, 8]), (11, [8, 4]), (7, [8])])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, count, lengths):
    pieces_df = packing.pack_documents(
        documents(spark, [(1, "a " * count)]),
        tokenizer_path(queries.WORD_TOKENIZER),
        EOS_TOKEN_ID,
        8,
    )
    sequences = collect_rows(
        packing.assemble_sequences(pieces_df, pad_id=0, sequence_length=8).orderBy(
            "sequence_id"
        )
    )
    assert [len(sequence["token_ids"]) for sequence in sequences] == lengths
    unpadded_tokens = [
        token
        for sequence in sequences
        for token in sequence["token_ids"][: sequence["n_tokens"]]
    ]
    assert tuple(unpadded_tokens) == make_encoder(queries.WORD_TOKENIZER)("a " * count)


def test_empty_table(spark):
    assert collect_rows(queries.packed_pieces(documents(spark, []))) == []


def test_query_checksums_match_on_sample_data(spark, sample_dir):
    encode = make_encoder(queries.WORD_TOKENIZER)
    token_ids_by_doc = {
        doc["doc_id"]: encode(doc["text"]) for doc in stored(sample_dir, "documents")
    }
    pieces = validate_and_sort_pieces(
        collect_rows(queries.curve_packing(spark, sample_dir)), 4096
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{piece['length']}I", *expected_ids)
        )


def test_splitting_and_checksums_share_one_python_worker(spark):
    plan = get_executed_plan(queries.packed_pieces(documents(spark, [(1, "a b c")])))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
