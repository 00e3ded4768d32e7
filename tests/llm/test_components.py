"""Test connected components against a set-merging reference implementation."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa

from seriesflow.llm import components
from tests.llm.support import reference_components
from tests.support import collect_rows


def make_edge_case_graph() -> list[tuple[int, int]]:
    rng = random.Random(1)
    path = list(pairwise(rng.sample(range(-100, 100), 200)))
    star = [(1000, leaf) for leaf in range(1001, 1150)]
    sparse = [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    return [*path, *star, *sparse, *star[:5], (2**63 - 1, -(2**63))]


def test_repeated_link_compaction_preserves_components(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 7)
    links = make_edge_case_graph()
    spanning_links = components.SpanningLinks()
    for batch in np.array_split(np.array(links), 40):
        spanning_links.add(*batch.T)
    groups = reference_components({node for link in links for node in link}, links)
    assert dict(zip(*spanning_links.stars().values())) == {
        node: min(group) for node, group in groups.items()
    }


def test_contracts_graph_too_large_for_one_task(spark):
    links = make_edge_case_graph()
    links_df = spark.createDataFrame(
        pa.table(dict(zip(("node", "other"), zip(*links))))
    )
    actual = collect_rows(components.connected_components(links_df, links_per_task=100))
    groups = reference_components({node for link in links for node in link}, links)
    assert sorted(row["node"] for row in actual) == sorted(groups)
    assert all(row["component"] in groups[row["node"]] for row in actual)
    assert len({row["component"] for row in actual}) == len(
        set(map(min, groups.values()))
    )
