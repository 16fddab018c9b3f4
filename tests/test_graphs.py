"""Graph algorithm tests, with lowered thresholds so small graphs take the distributed code paths for giant components."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkframe import Job, Rule, run_blocking
from linkframe.errors import ConvergenceError
from linkframe.graph import components, pieces
from linkframe.graph.bridges import find_bridges
from linkframe.graph.constrained import constrained_clusters
from linkframe.graph.greedy import assign_to_centres, greedy_matching
from linkframe.graph.paths import shortest_paths
from linkframe.operators.match_merge import match_and_merge
from tests.support import graphs
from tests.support.expected import merge_on_pooled_values
from tests.support.laws import assert_vetoes_are_honoured
from tests.support.model import ReferenceLinkage
from tests.support.rows import assert_same_rows, collect_sorted_rows

PAIR_SCHEMA = "pk bigint, other_pk bigint"


def generate_scored_links(seed):
    """Generate scored links for one large component (a tree plus a few cycles and a long chain) and two small ones."""
    rng = random.Random(seed)
    ids = rng.sample(range(-500, 500), 46)
    pairs = [(n, rng.randrange(max(n - 4, 0), n)) for n in range(1, 30)] + [
        (n, n - 1) for n in range(30, 40)
    ]
    pairs += [rng.sample(range(25), 2) for _ in range(5)] + [
        (40, 41),
        (42, 43),
        (43, 44),
        (44, 42),
        (44, 45),
    ]
    return {
        (max(ids[a], ids[b]), min(ids[a], ids[b])): rng.randint(4, 7) for a, b in pairs
    }


@pytest.fixture
def giant(monkeypatch, table):
    """Return a graph whose largest component exceeds the per-task row limit, as a dict and as a DataFrame."""
    monkeypatch.setattr(pieces, "TASK_ROWS", 24)
    links = generate_scored_links(1)
    links_df = table(
        [(*pair, score) for pair, score in links.items()], f"{PAIR_SCHEMA}, score int"
    )
    return links, links_df.selectExpr(
        "*", "struct(-score AS loss, other_pk, string(pk) AS name) AS rank"
    )


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_local_components_are_labelled_by_min_node(links):
    nodes, labels = components.find_min_connected_nodes(*np.array(links).T)
    assert dict(zip(nodes, labels)) == graphs.connected_components(
        graphs.build_adjacency(links), links
    )


def test_connected_components_of_chains_and_hubs_spanning_many_tasks(
    table, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 400)
    random_ids = random.Random(0).sample(range(-(10**18), 0), 1_000)
    links = [*zip(range(1_000), range(1, 1_001)), *zip(random_ids, random_ids[1:])]
    links += [
        *((9_999, n) for n in range(2_000, 2_900)),
        (5_000, 5_000),
        (1, 0),
        (1, 0),
    ]
    actual = collect_sorted_rows(
        components.connected_components(table(links, PAIR_SCHEMA))
    )
    assert_same_rows(
        actual,
        graphs.connected_components(graphs.build_adjacency(links), links).items(),
    )


def test_small_graph_is_contracted_per_partition_then_merged_in_one_task(
    table, monkeypatch
):
    rebalanced_counts = []

    def fake_rebalanced(rows, keys):
        rebalanced_counts.append(rows.count())
        return rows.repartition(4, *keys)

    monkeypatch.setattr(components, "rebalanced", fake_rebalanced)
    links = [(n + 1, n) for n in range(200)]
    small_df, large_df = pieces.split_components(table(links, PAIR_SCHEMA))
    assert rebalanced_counts == [len(links)] and large_df is None
    assert_same_rows(collect_sorted_rows(small_df), ((*link, 0) for link in links))


def test_connected_components_raises_if_not_converged(table, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 2)
    monkeypatch.setattr(components, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        components.connected_components(
            table([(n, n + 1) for n in range(20)], PAIR_SCHEMA)
        )


def test_shortest_paths_in_giant_component(giant):
    links, links_df = giant
    expected = (
        (pk, *step, links[max(pk, step[2]), min(pk, step[2])])
        for pk, step in graphs.shortest_paths_to_root(links).items()
    )
    assert_same_rows(collect_sorted_rows(shortest_paths(links_df)), expected)


def test_shortest_paths_job_count_grows_sublinearly_with_chain_length(
    spark, table, monkeypatch
):
    monkeypatch.setattr(pieces, "TASK_ROWS", 10)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_counts = []
    for length in (24, 240):
        ids = random.Random(length).sample(range(-500, 500), length + 1)
        links = {
            (max(pair), min(pair)): 4
            for pair in [*zip(ids, ids[1:]), (ids[0], ids[length // 2 - 1])]
        }
        jobs_before = scheduler.numTotalJobs()
        actual = collect_sorted_rows(
            shortest_paths(
                table([(*pair, 4) for pair in links], f"{PAIR_SCHEMA}, score int")
            )
        )
        job_counts.append(scheduler.numTotalJobs() - jobs_before)
        assert_same_rows(
            actual,
            (
                (pk, *step, 4)
                for pk, step in graphs.shortest_paths_to_root(links).items()
            ),
        )
    assert job_counts[1] < 2 * job_counts[0]


def test_bridges_in_giant_component(giant):
    links, links_df = giant
    expected = (
        (*pair, root, links[pair], *sides)
        for pair, (root, *sides) in graphs.bridges(links).items()
    )
    assert_same_rows(collect_sorted_rows(find_bridges(links_df)), expected)


def test_centre_assignment_in_giant_component(giant):
    links, links_df = giant
    centres = graphs.assign_centres(list(graphs.build_adjacency(links)), links)
    assert_same_rows(
        collect_sorted_rows(assign_to_centres(links_df)),
        (pair for pair in centres.items() if pair[0] != pair[1]),
    )


def test_greedy_matching_in_giant_component(giant):
    links, links_df = giant
    ranked_links = sorted(links, key=lambda pair: (-links[pair], pair[1], str(pair[0])))
    assert_same_rows(
        collect_sorted_rows(greedy_matching(links_df)),
        graphs.greedy_matching(ranked_links),
    )


def test_distributed_constrained_clustering_matches_single_task_result(
    giant, table, monkeypatch
):
    links, links_df = giant
    nodes = list(graphs.build_adjacency(links))
    rng = random.Random(2)
    vetoes = {
        tuple(sorted(rng.sample(nodes, 2), reverse=True)) for _ in range(25)
    } - links.keys()
    clusters = collect_sorted_rows(
        constrained_clusters(links_df, table(vetoes, PAIR_SCHEMA))
    )
    assert_vetoes_are_honoured(nodes, links, vetoes, clusters)
    monkeypatch.setattr(pieces, "TASK_ROWS", 1_000)
    assert (
        collect_sorted_rows(constrained_clusters(links_df, table(vetoes, PAIR_SCHEMA)))
        == clusters
    )


@pytest.mark.parametrize("task_rows", [5, 1_000])
def test_match_and_merge_handles_cascading_merges(spark, table, monkeypatch, task_rows):
    monkeypatch.setattr(pieces, "TASK_ROWS", task_rows)
    # Only records 1 and 2 match directly. Record 3 needs values from both, and record 4 needs values from 3 and 1.
    records = {
        1: ("ab", "xz"),
        2: ("a", "xy"),
        3: ("bc", "y"),
        4: ("cd", "z"),
        5: ("d", "w"),
        6: ("", "xw"),
    }
    rows = [(pk, list(a), list(b)) for pk, (a, b) in records.items()]
    source_df = table(rows, "pk bigint, a array<string>, b array<string>")
    index = run_blocking(
        spark, Job(source_df, [Rule(0, "a", weight=3), Rule(1, "b")], ["pk"])
    ).index()
    linkage = ReferenceLinkage(
        {pk: list(map(set, record)) for pk, record in records.items()}, (3, 1)
    )
    merged_df = match_and_merge(
        index,
        table(linkage.entity.items(), "pk bigint, entity_id bigint"),
        [0],
        threshold=4,
    )
    expected = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6}
    assert (
        dict(collect_sorted_rows(merged_df.select("pk", "entity_id")))
        == merge_on_pooled_values(linkage, [0])
        == expected
    )
