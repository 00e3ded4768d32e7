"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "node",
    "score",
    "kept",
    "size",
    "shard",
    "spans",
    "token_ids",
    "_salt",
    "_row",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "É é 漢字 🙂 \x00\x1c end",
    "a\n\na\r\na\n",
)


def make_words(
    seed: int, count: int, alphabet: str = "abcdefghiklmnoprstuv"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def make_prose(seed: int, count: int = 120) -> str:
    """Generate random text with eight words per sentence and five sentences per line."""
    separators = {7: ". ", 15: ". ", 23: ". ", 31: ". ", 39: ".\n"}
    return (
        "".join(
            word + separators.get(i % 40, " ")
            for i, word in enumerate(make_words(seed, count))
        ).rstrip(". \n")
        + "."
    )


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    clashing: bool = True,
    **extra_columns: list
) -> DataFrame:
    """Create a three-partition DataFrame of (`doc_id`, `text`) rows, with optional extra columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)
    return (
        df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign ids from 0, and add edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, make_prose(901)), (None, make_prose(902)), (None, None)]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
