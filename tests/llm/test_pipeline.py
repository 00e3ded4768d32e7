"""Test each pipeline stage on a synthetic corpus with known outcomes."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seriesflow.sources.scratch import new_scratch_path, materialize_result
from tests.llm.support import documents, make_prose, with_edge_case_rows
from tests.support import collect_rows

JUNK, SHORT, WITH_MENU, COPY, QUOTING, EXCERPT = range(40, 46)


def corpus(spark, rows: list[tuple], clashing: bool = True):
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    null_strings = pa.nulls(len(rows), pa.string())
    return documents(
        spark, rows, clashing, lang=null_strings, source=null_strings, n_chars=lengths
    )


def make_pipeline_rows() -> list[tuple]:
    texts = [
        make_prose(i).upper().replace(" ", "!! ") if i % 2 == 0 else make_prose(i)
        for i in range(JUNK + 1)
    ]
    passage = make_prose(3, 80)
    special_cases = [
        make_prose(41, 40),
        f"Home | News | Shop\n{make_prose(42, 300)}",
        make_prose(1),
        f"{make_prose(44)}\n{passage}",
        passage,
    ]
    return list(enumerate(texts + special_cases))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        corpus(spark, make_pipeline_rows(), clashing=False).toArrow(),
        corpus_dir / "documents.parquet",
    )
    labels = {"doc_id": range(JUNK), "quality": [doc_id % 2 for doc_id in range(JUNK)]}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_outputs = []
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent

    def materialize_spy(*args):
        stage_outputs.append(materialize_result(*args))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_result", materialize_spy)
    tables_before = set(scratch_dir.glob("rows-*"))
    pieces = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert len(set(scratch_dir.glob("rows-*")) - tables_before) == len(
        corpus_pipeline.STAGES
    )
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs[:-1]
    )

    scored, cleaned, deduplicated, trimmed = (
        {row["doc_id"]: row for row in collect_rows(df)} for df in stage_outputs[:-1]
    )
    assert set(scored) == {*range(1, JUNK, 2), SHORT, WITH_MENU, COPY, QUOTING, EXCERPT}
    assert set(scored) - set(cleaned) == {SHORT} and cleaned[WITH_MENU][
        "text"
    ] == make_prose(42, 300)
    assert set(cleaned) - set(deduplicated) == {COPY}
    assert set(deduplicated) - set(trimmed) == {EXCERPT} and trimmed[QUOTING][
        "text"
    ] == make_prose(44)
    assert all(
        trimmed[doc_id]["text"] == make_prose(doc_id) for doc_id in range(1, JUNK, 2)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed.values())
    assert {piece["doc_id"] for piece in pieces} == set(trimmed)
    assert all(len(piece["token_ids"]) == piece["length"] for piece in pieces)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_tables(
    spark, data_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = corpus(spark, with_edge_case_rows([make_prose(1), make_prose(3, 20_000)]))
    result_df = stage(spark, docs_df, data_dir)
    assert {0, 1, None} <= {row["doc_id"] for row in collect_rows(result_df)}
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert collect_rows(stage(spark, corpus(spark, []), data_dir)) == []
