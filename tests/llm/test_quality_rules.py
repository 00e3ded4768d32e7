"""Test quality rule counts against a pure Python reference, and filtering on synthetic pages."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from seriesflow.llm import quality_rules, queries
from seriesflow.llm.quality_rules_sql import LINE_QUALITY_RULES_SQL
from tests.llm.support import documents, make_prose, with_edge_case_rows
from tests.support import assert_same_rows, get_executed_plan, collect_rows, stored


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#|é  \n\t", k=rng.randrange(400))) for _ in range(60)
    ]
    rows = with_edge_case_rows(
        [
            *random_texts,
            "x x x x",
            "x " * 60_000,
            make_prose(1, 60_000) + " " + make_prose(1, 30),
        ]
    )
    actual = collect_rows(quality_rules.assess_quality(documents(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert reference_counts(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"]) and row["a.b"] == "extra"


def test_removes_failing_lines_and_drops_documents_over_loss_threshold(spark):
    body = make_prose(2, 200) + "\n\nAll rights reserved."
    boilerplate = [
        "Home | News | Contact",
        "Back to top",
        "This site uses cookies.",
        "no end here",
        "BUY!! NOW!!!",
    ]
    rows = [
        (0, body),
        (1, "\n".join([*boilerplate, body])),
        (2, "\n".join([body, make_prose(3, 200).replace(".", "")])),
    ]
    docs_df = documents(spark, [*rows, (3, make_prose(4, 49)), (4, None)])
    by_id = {
        row["doc_id"]: row
        for row in collect_rows(quality_rules.assess_quality(docs_df))
    }
    assert [by_id[1][f"n_{rule}_lines"] for rule in quality_rules.LINE_RULES] == [
        2,
        1,
        2,
    ]
    assert (
        by_id[0]["lost_share"] == 0
        and by_id[2]["lost_share"] > 0.4
        and not by_id[2]["base_failed"]
    )

    cleaned_df = quality_rules.clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert sorted(
        (row["doc_id"], row["text"], row["kept"]) for row in collect_rows(cleaned_df)
    ) == [
        (0, body, "extra"),
        (1, body, "extra"),
    ]


def test_empty_table(spark):
    assert quality_rules.assess_quality(documents(spark, [])).count() == 0


def test_query_processes_sample_data_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.line_quality_rules(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    for doc in stored(sample_dir, "documents"):
        assert reference_counts(doc["text"]).items() <= by_id[doc["doc_id"]].items()
    high_quality_rows = [
        by_id[label["doc_id"]]
        for label in stored(sample_dir, "labels")
        if label["quality"]
    ]
    assert all(row["kept"] or row["base_failed"] for row in high_quality_rows)


def test_query_matches_reference_sql_on_sample_data_and_random_pages(
    spark, sample_dir, tmp_path
):
    rng = random.Random(2)
    fragments = [
        "Home",
        " | ",
        " » ",
        "Read more",
        "Terms of Use",
        "!!",
        ".",
        "”",
        "。",
        " ",
        "\n",
        "\n",
        make_prose(5, 20),
    ]
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) + make_prose(seed, 100)
        for seed in range(200)
    ]
    rows = with_edge_case_rows(
        [*pages, *(doc["text"] for doc in stored(sample_dir, "documents"))]
    )
    table = documents(spark, rows, clashing=False).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", table).sql(LINE_QUALITY_RULES_SQL)
        ).to_pylist()
    assert_same_rows(
        collect_rows(queries.line_quality_rules(spark, str(tmp_path))), expected
    )
    assert all(
        any(row[f"n_{rule}_lines"] for row in expected)
        for rule in quality_rules.LINE_RULES
    )
