"""Invariant checks for queries with no exact expected result: hashes, generated ids, estimates, samples and models.

Each check is named after a query and takes the reference tables and that query's output rows.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tests.support import graphs, model
from tests.support.graphs import group_by_key
from tests.support.model import ReferenceLinkage, ReferenceTables, pair_count
from tests.support.rows import assert_same_rows, sort_rows

# Minimum number of holdout pairs required to compare accuracy.
_MIN_PAIRS = 200


def id_hashed(tables: ReferenceTables, rows):
    assert_same_rows(
        [(*r[:2], r[3]) for r in rows],
        [(*key, len(group)) for key, group in tables.account_rows.items()],
    )
    _assert_one_to_one((row[:2], row[2]) for row in rows)


def id_generated(tables: ReferenceTables, rows):
    assert_same_rows(
        [row[1:] for row in rows],
        [row.values() for row in tables.table("contact_forms")],
    )
    _assert_one_to_one(enumerate(row[0] for row in rows))


def composite_key_blocking_job(tables: ReferenceTables, rows):
    _assert_one_to_one((row[:2], row[4]) for row in rows)
    expected = [
        (*account, *key)
        for key, accounts in tables.accounts.buckets.items()
        for account in accounts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    _assert_ranked_by_id((row[2:4], row[4:]) for row in rows)


def keyless_blocking_job(tables: ReferenceTables, rows):
    form_keys = (
        sorted(ReferenceLinkage.keys_of(tables.standardized(row)))
        for row in tables.table("contact_forms")
    )
    assert sorted(
        map(sorted, group_by_key((row[0], row[1:3]) for row in rows).values())
    ) == sorted(filter(None, form_keys))
    _assert_ranked_by_id((row[1:3], (row[0], *row[3:])) for row in rows)


def master_index_job(tables: ReferenceTables, rows):
    records = {("person", pk): [row] for pk, row in tables.people.items()}
    records |= {
        ("account_holders", key): group for key, group in tables.account_rows.items()
    }
    records |= {
        ("contact_forms", index): [row]
        for index, row in enumerate(tables.table("contact_forms"))
    }
    values = {
        record: [
            set().union(*sets)
            for sets in zip(
                *([*tables.standardized(r), model.extract_emails(r)] for r in group)
            )
        ]
        for record, group in records.items()
    }

    def build_entity_rows(members):
        ids = group_by_key(members)
        counts = [
            len(ids.get(source, []))
            for source in ("person", "account_holders", "contact_forms")
        ]
        for source, key in members:
            account = key if source == "account_holders" else (None, None)
            yield source, key if source == "person" else None, *account, min(
                ids.get("person", [None])
            ), *counts

    expected = map(
        build_entity_rows,
        ReferenceLinkage(values, (*model.WEIGHTS, 3)).members.values(),
    )
    actual = group_by_key((row[4], row[:4] + row[5:]) for row in rows)
    assert None not in actual
    assert Counter(tuple(sort_rows(group)) for group in actual.values()) == Counter(
        tuple(sort_rows(group)) for group in expected
    )


def private_linkage_job(tables: ReferenceTables, rows):
    register = tables.register
    accounts = tables.accounts.values.items()
    expected = {
        (*key, pk): model.dice_coefficient(attrs, register.values[pk])
        for key, attrs in accounts
        for pk, _ in register.probe(attrs)
    }
    actual = {row[:3]: row[3] for row in rows}
    assert len(actual) == len(rows) and actual.keys() <= expected.keys()
    assert all(0.7 <= similarity <= 1 for similarity in actual.values())
    similar_pairs = {
        pair for pair, similarity in expected.items() if similarity >= 0.75
    }
    assert len(similar_pairs - actual.keys()) <= len(similar_pairs) / 100
    assert (
        sum(abs(actual[pair] - expected[pair]) > 0.05 for pair in actual)
        <= len(actual) / 100
    )


def keys_scalar(tables: ReferenceTables, rows):
    columns = [
        "org_name",
        "registry_no",
        "sector_code",
        "founded",
        "capital",
        "site",
        "logo_digest",
    ]
    cells = {
        (pk, t): row[name]
        for pk, row in tables.firms.items()
        for t, name in enumerate(columns)
    }
    values = {
        (pk, t): (t, repr(cell)) for (pk, t), cell in cells.items() if cell is not None
    }
    sizes = Counter(values.values())
    assert_same_rows(
        [(*r[:2], r[3]) for r in rows],
        [(*key, sizes[value]) for key, value in values.items()],
    )
    _assert_one_to_one((values[pk, t], (t, int(key))) for pk, t, key, _ in rows)
    assert all(key == cells[pk, t] for pk, t, key, _ in rows if t == 1)


def keys_multivalued(tables: ReferenceTables, rows):
    values = {
        pk: [
            set(row["trade_names"] or []) - {None},
            {f"{k}={v}" for k, v in row["contacts"] or [] if v is not None},
        ]
        for pk, row in tables.firms.items()
    }
    expected = [
        (pk, *key, len(ids))
        for key, ids in ReferenceLinkage(values).buckets.items()
        for pk in ids
    ]
    assert_same_rows([(*row[:3], row[4]) for row in rows], expected)
    _assert_one_to_one(((t, element), (t, int(key))) for _, t, element, key, _ in rows)


def approx_distinct_values(tables: ReferenceTables, rows):
    groups = group_by_key(
        ((t, *group), value)
        for pk, record in tables.register.values.items()
        for t, value in ReferenceLinkage.keys_of(record)
        for group in [(True, ""), (False, tables.people[pk]["source_system"] or "")]
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [(*group, len(values)) for group, values in groups.items()],
    )
    for row in rows:
        distinct_count = len(set(groups[row[:3]]))
        assert abs(row[4] - distinct_count) <= max(0.05 * distinct_count, 2)


def approx_hot_keys(tables: ReferenceTables, rows):
    register = tables.register
    totals = Counter(
        t
        for record in register.values.values()
        for t, _ in ReferenceLinkage.keys_of(record)
    )
    reported_keys = {row[:2] for row in rows}
    assert len(reported_keys) == len(rows)
    assert {
        key for key in register.buckets if 200 * register.size(key) >= totals[key[0]]
    } <= reported_keys
    for t, value, key_count, estimate in rows:
        assert key_count == totals[t] and 250 * register.size((t, value)) >= key_count
        assert 1000 * abs(estimate - register.size((t, value))) <= key_count


def approx_candidate_count(tables: ReferenceTables, rows):
    assert [row[0] for row in rows] == [100, 1_000, 10_000, 100_000]
    for cap, raw_pair_count, estimate in rows:
        eligible = {
            key: set(ids)
            for key, ids in tables.register.buckets.items()
            if len(ids) <= cap
        }
        degree_sum = 0
        for record in tables.register.values.values():
            if buckets := sorted(
                (
                    eligible[key]
                    for key in ReferenceLinkage.keys_of(record)
                    if key in eligible
                ),
                key=len,
            ):
                degree_sum += (
                    len(buckets[-1]) - 1 + len(set().union(*buckets[:-1]) - buckets[-1])
                )
        assert (
            0
            <= estimate
            <= raw_pair_count
            == sum(pair_count(len(ids)) for ids in eligible.values())
        )
        assert abs(estimate - degree_sum / 2) <= max(0.05 * degree_sum / 2, 10)


def approx_similar_names(tables: ReferenceTables, rows):
    trigrams = {
        name: model.char_ngrams(name, 3) for name in tables.firm_names.values() if name
    }
    similarities = {}
    for a, b in combinations(sorted(trigrams), 2):
        intersection_size = len(trigrams[a] & trigrams[b])
        if 10 * intersection_size >= 7 * (
            union_size := len(trigrams[a]) + len(trigrams[b]) - intersection_size
        ):
            similarities[a, b] = intersection_size / union_size
    assert_same_rows(
        rows, [(*pair, similarities[pair]) for pair in {row[:2] for row in rows}]
    )
    assert len(similarities) - len(rows) <= max(0.05 * len(similarities), 2)


def review_sample(tables: ReferenceTables, rows):
    strata = group_by_key(
        (tables.register.score(pair), pair)
        for pair in sorted(tables.register.candidates)
    )
    samples = group_by_key((row[2:], row[:2]) for row in rows)
    assert samples.keys() == {(score, len(pairs)) for score, pairs in strata.items()}
    for (score, size), pairs in samples.items():
        assert len(set(pairs) & set(strata[score])) == len(pairs) == min(size, 200)
        assert (
            size < 1000
            or 60 <= sum(pair < strata[score][size // 2] for pair in pairs) <= 140
        )


def entity_clusters_reviewed(tables: ReferenceTables, rows):
    cannot_links = tables.verdicts.keys() - tables.confirmed
    links = (tables.register.matches.keys() | tables.confirmed) - cannot_links
    assert_vetoes_are_honoured(tables.people, links, cannot_links, rows)


def assert_vetoes_are_honoured(nodes, links, cannot_links, rows):
    """Assert that ``(node, component, contested, cluster)`` rows satisfy the cannot-link constraints.

    No cluster may contain a cannot-link pair, and a link may only be cut if a constraint separates its two clusters.
    """
    component = graphs.connected_components(nodes, links)
    contested = {
        component[a]
        for a, b in cannot_links
        if component.get(a, a) == component.get(b, b)
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(pk, root, root in contested) for pk, root in component.items()],
    )
    cluster = {row[0]: row[3] for row in rows}
    assert cluster == graphs.connected_components(
        nodes, [(a, b) for a, b in links if cluster[a] == cluster[b]]
    )
    cannot_link_clusters = {
        frozenset([cluster.get(a, a), cluster.get(b, b)]) for a, b in cannot_links
    }
    assert all(len(pair) == 2 for pair in cannot_link_clusters)
    assert all(
        cluster[a] == cluster[b] or {cluster[a], cluster[b]} in cannot_link_clusters
        for a, b in links
    )


def entity_stable_ids(tables: ReferenceTables, rows):
    old = tables.register.entity
    new = tables.merged.entity
    assert_same_rows([row[:2] for row in rows], new.items())
    _assert_one_to_one(row[1:3] for row in rows)
    transitions = Counter((old[pk], new[pk]) for pk in old.keys() & new.keys())
    seen_old_ids = set()
    inherited_ids = {}
    for old_id, new_id in sorted(
        transitions, key=lambda transition: (-transitions[transition], transition)
    ):
        if old_id not in seen_old_ids:
            seen_old_ids.add(old_id)
            inherited_ids.setdefault(new_id, old_id)
    assert {row[1]: row[2] for row in rows if row[3]} == inherited_ids
    assert not {row[2] for row in rows if not row[3]} & set(old.values())


def learned_match_classifier(tables: ReferenceTables, rows):
    holdout = _get_holdout_labels(tables)
    score = tables.register.score
    assert_same_rows(
        [row[:3] for row in rows], [(*pair, label) for pair, label in holdout.items()]
    )
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in rows
    )
    if len(holdout) >= _MIN_PAIRS:
        predicted = {row[:2] for row in rows if row[4]}
        assert _f1_score(holdout, predicted.__contains__) > _f1_score(
            holdout, lambda pair: score(pair) >= model.THRESHOLD
        )
        train_labels = group_by_key(
            (score(pair), label)
            for pair, label in tables.verdicts.items()
            if pair not in holdout
        )
        match_rates = {
            rule_score: sum(labels) / len(labels)
            for rule_score, labels in train_labels.items()
        }
        baseline_error = sum(
            (match_rates.get(score(pair), 0.5) - label) ** 2
            for pair, label in holdout.items()
        )
        assert sum((row[3] - row[2]) ** 2 for row in rows) <= 0.8 * baseline_error


def learned_entity_clusters(tables: ReferenceTables, rows):
    entity = dict(rows)
    register = tables.register
    holdout = _get_holdout_labels(tables)
    assert len(rows) == len(tables.people)
    intra_cluster_pairs = [
        (a, b) for a, b in register.candidates if entity[a] == entity[b]
    ]
    assert entity == graphs.connected_components(tables.people, intra_cluster_pairs)
    if len(holdout) >= _MIN_PAIRS:
        baseline_f1 = _f1_score(
            holdout, lambda pair: register.entity[pair[0]] == register.entity[pair[1]]
        )
        assert (
            _f1_score(holdout, lambda pair: entity[pair[0]] == entity[pair[1]])
            > baseline_f1
        )
        assert max(Counter(entity.values()).values()) <= 3 * max(
            map(len, register.members.values())
        )


def active_review_selection(tables: ReferenceTables, rows):
    unreviewed = tables.register.candidates.keys() - tables.verdicts.keys()
    assert (
        len({row[2:4] for row in rows} & unreviewed)
        == len(rows)
        == min(len(unreviewed), 200)
    )
    assert [row[:2] for row in rows] == [
        (index // 40 + 1, index % 40 + 1) for index in range(len(rows))
    ]
    assert all(0 < probability < 1 and gain > 0 for *_, probability, gain in rows)


def _get_holdout_labels(tables: ReferenceTables):
    return {
        pair: rows[-1]["is_match"]
        for pair, rows in tables.reviews.items()
        if rows[-1]["review_id"] % 5 == 0
    }


def _f1_score(labels, predict):
    outcomes = Counter((predict(pair), label) for pair, label in labels.items())
    return (
        2
        * outcomes[True, True]
        / (2 * outcomes[True, True] + outcomes[True, False] + outcomes[False, True])
    )


def _assert_one_to_one(pairs):
    pairs = set(pairs)
    assert (
        len(pairs)
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs} - {None})
    )


def _assert_ranked_by_id(members):
    """Assert that each ``(id, bucket size, related count)`` member has its bucket's size and zero-based rank by id."""
    for rows in group_by_key(members).values():
        assert [row[1:] for row in sorted(rows)] == [
            (len(rows), rank) for rank in range(len(rows))
        ]
