"""Expected rows for every query with an exact expected result, one method per query."""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

from tests.support import graphs, model
from tests.support.graphs import group_by_key
from tests.support.model import (
    CAP,
    PERSON_FIELDS,
    THRESHOLD,
    WEIGHTS,
    ReferenceLinkage,
    ReferenceTables,
    pair_count,
)

CAPS = [10, 100, 1_000, 10_000, 100_000, 1_000_000]
ATTR_TYPES = range(4)


def parse_feed_line(text):
    """Parse a JSON feed line into its five fields, or return an error code if it is invalid."""
    try:
        record = json.loads(text, parse_constant=lambda name: json.loads(""))
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    pk, *arrays, address = (
        record.get(name) for name in ["clientid", *PERSON_FIELDS[:4]]
    )
    if type(pk) is not int or not -(2**63) <= pk < 2**63:
        return "bad_id"
    if not all(isinstance(values, list | None) for values in arrays):
        return "bad_type"
    texts = [address, *(value for values in arrays for value in values or [])]
    return (
        (pk, *arrays, address)
        if all(isinstance(value, str | None) for value in texts)
        else "bad_type"
    )


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def to_person_row(row):
    return tuple(row.get(name) for name in [*PERSON_FIELDS, "updated_at"])


def merge_on_pooled_values(linkage: ReferenceLinkage, anchor_types):
    entity = linkage.entity
    anchor_pairs = [
        pair
        for pair, keys in linkage.candidates.items()
        if any(key[0] in anchor_types for key in keys)
    ]
    while True:
        values = {
            entity_id: linkage.pooled(ids)
            for entity_id, ids in group_by_key(
                (e, pk) for pk, e in entity.items()
            ).items()
        }
        pairs = {
            (entity[a], entity[b]) for a, b in anchor_pairs if entity[a] != entity[b]
        }
        merges = [
            (a, b)
            for a, b in pairs
            if linkage.agreement(values[a], values[b]) >= linkage.threshold
        ]
        if not merges:
            return entity
        components = graphs.connected_components(values, merges)
        entity = {pk: components[entity_id] for pk, entity_id in entity.items()}


class ExpectedResults(ReferenceTables):
    def source_sql(self):
        history = group_by_key(
            ((r["clientid"], r["attr_name"]), r["attr_value"])
            for r in self.table("person_attributes")
        )
        for pk, row in self.people.items():
            current = {
                name: row[name + "s"] or []
                for name in ["firstname", "lastname", "identification"]
            }
            current["address"] = [row["address"]]
            yield pk, *(
                sorted({*values, *history.get((pk, name), [])} - {None})
                for name, values in current.items()
            )

    def feed_load(self):
        lines = {
            row["line_id"]: parse_feed_line(row["raw_line"])
            for row in self.table("person_feed")
        }
        latest_line_ids = {
            lines[line_id][0]: line_id
            for line_id in sorted(lines)
            if isinstance(lines[line_id], tuple)
        }
        for line_id, line in lines.items():
            if isinstance(line, str):
                yield line_id, line, *[None] * 5
            else:
                yield line_id, (
                    "loaded" if latest_line_ids[line[0]] == line_id else "superseded"
                ), *line

    def id_passthrough(self):
        return [(pk, pk, *to_person_row(row)) for pk, row in self.people.items()]

    sink_records = id_passthrough

    def id_audit(self):
        keyed_rows = (
            ((r["branch_code"], r["account_no"]), tuple(r.values()))
            for r in self.table("account_holders")
        )
        for (branch_code, account_no), rows in group_by_key(keyed_rows).items():
            violations = {
                "null_branch_code": branch_code is None,
                "null_account_no": account_no is None,
                "conflicting": len(set(rows)) > 1,
                "repeated": len(rows) > 1,
            }
            if any(violations.values()):
                yield branch_code, account_no, next(
                    filter(violations.get, violations)
                ), len(rows), len(set(rows))

    def standardize(self):
        return [
            (pk, *map(sorted, attrs[:3]), min(attrs[3], default=None))
            for pk, attrs in self.register.values.items()
        ]

    def std_given_name(self):
        return [(row[0], row[1]) for row in self.standardize()]

    def std_phonetic(self):
        return [(row[0], row[2]) for row in self.standardize()]

    def std_identifier(self):
        return [(row[0], row[3]) for row in self.standardize()]

    def std_address(self):
        return [(row[0], row[4]) for row in self.standardize()]

    def std_phonetic_encoders(self):
        names = [
            (pk, name)
            for pk, row in self.people.items()
            for name in model.normalize_values(row["lastnames"])
        ]
        codes = {(pk, "soundex", model.soundex(name)) for pk, name in names}
        for alternate in (False, True):
            codes |= {
                (pk, "double_metaphone_both", self.metaphone(name, alternate))
                for pk, name in names
            }
        return [row for row in codes if row[2]]

    def std_custom(self):
        return [
            (pk, name.split(), name or None) for pk, name in self.firm_names.items()
        ]

    def keys_custom_numeric(self):
        phones = (
            (key, row["phone"] or "")
            for key, rows in self.account_rows.items()
            for row in rows
        )
        digits = ((key, re.sub("[^0-9]", "", phone)) for key, phone in phones)
        keys = {(key, int(text[-10:])) for key, text in digits if len(text) >= 10}
        sizes = Counter(number for _, number in keys)
        return [(*key, number, sizes[number]) for key, number in keys if number]

    def person_blocking_job(self):
        for (attr_type, _), ids in self.register.buckets.items():
            for rank, pk in enumerate(ids):
                related = (
                    (rank, ids[0], ids[rank - 1])
                    if rank and len(ids) <= 100_000
                    else (0, None, None)
                )
                yield pk, attr_type, len(ids), *related

    def bucket_members(self):
        return self.register.bucket_rows(100_000)

    def sink_buckets(self):
        return self.register.bucket_rows()

    def related_records(self):
        for (attr_type, _), ids in self.register.buckets.items():
            yield from (
                (pk, attr_type, len(ids), ids[:n] if len(ids) <= CAP else [])
                for n, pk in enumerate(ids)
            )

    def candidate_pairs(self):
        register = self.register
        return [
            (*pair, len(keys), min(map(register.size, keys)))
            for pair, keys in register.candidates.items()
        ]

    def candidate_pruning(self):
        register = self.register
        weights = {
            pair: sum(10**6 // register.size(key) for key in keys)
            for pair, keys in register.candidates.items()
        }
        edges_by_id = group_by_key(
            (pk, (-weights[pair], other, pair))
            for pair in weights
            for pk, other in (pair, pair[::-1])
        )
        top_k_counts = Counter(
            pair for edges in edges_by_id.values() for *_, pair in sorted(edges)[:3]
        )
        return [
            (*pair, weights[pair], count == 2) for pair, count in top_k_counts.items()
        ]

    def compound_key_blocking(self):
        values = {
            pk: [
                set(product(given_names, codes)),
                set(product(codes, {self.people[pk]["birth_date"]} - {None})),
            ]
            for pk, (given_names, codes, *_) in self.register.values.items()
        }
        return [
            (*pair, 0 in dict(keys), 1 in dict(keys))
            for pair, keys in ReferenceLinkage(values).candidates.items()
        ]

    def oversized_bucket_split(self):
        blocks = defaultdict(list)
        for pk, attrs in sorted(self.register.values.items()):
            oversized_values = (
                [v for v in attrs[t] if self.register.size((t, v)) > 20]
                for t in ATTR_TYPES
            )
            for block in product(*(["", *values] for values in oversized_values)):
                blocks[block].append(pk)
        for block, ids in blocks.items():
            subsets = set(product(*({"", value} for value in block))) - {
                block,
                ("",) * 4,
            }
            if (
                block.count("") <= 2
                and 2 <= len(ids) <= 20
                and all(len(blocks[subset]) > 20 for subset in subsets)
            ):
                yield *block, len(ids), ids

    def oversized_bucket_neighbours(self):
        def sort_key(pk):
            birth_date = self.people[pk]["birth_date"]
            code = min(self.register.values[pk][1], default=None)
            return birth_date is None, birth_date, code is None, code, pk

        sorted_buckets = [
            sorted(ids, key=sort_key)
            for ids in self.register.buckets.values()
            if len(ids) > CAP
        ]
        gaps = {
            (max(pair), min(pair)): gap
            for gap in (3, 2, 1)
            for ids in sorted_buckets
            for pair in zip(ids, ids[gap:])
        }
        return [(*pair, gap, self.register.score(pair)) for pair, gap in gaps.items()]

    def token_blocking(self):
        tokens = {pk: set(name.split()) for pk, name in self.firm_names.items()}
        for (a, b), keys in ReferenceLinkage(
            {pk: [token_set] for pk, token_set in tokens.items()}
        ).candidates.items():
            yield a, b, len(keys), len(tokens[a] & tokens[b]) / len(
                tokens[a] | tokens[b]
            )

    def ngram_blocking(self):
        linkage = ReferenceLinkage(
            {pk: [model.char_ngrams(name, 5)] for pk, name in self.firm_names.items()}
        )
        return [
            (*pair, len(keys))
            for pair, keys in linkage.candidates.items()
            if len(keys) >= 3
        ]

    def identifier_typo_pairs(self):
        counts = {
            value: len(ids)
            for (attr_type, value), ids in self.register.buckets.items()
            if attr_type == 2
        }
        typo_pairs = set()
        for value in counts:
            for index, char in enumerate(value):
                prefix, suffix = value[:index], value[index + 1 :]
                edits = {
                    prefix + other + suffix: "substitution"
                    for other in string.ascii_uppercase + string.digits
                }
                edits |= {
                    prefix + suffix: "insertion",
                    prefix + suffix[:1] + char + suffix[1:]: "transposition",
                }
                typo_pairs |= {
                    (*sorted([value, e]), kind)
                    for e, kind in edits.items()
                    if e != value and e in counts
                }
        return [(a, b, kind, counts[a], counts[b]) for a, b, kind in typo_pairs]

    def cross_match(self):
        register = self.register
        return [
            (*p, score, [t for t in ATTR_TYPES if register.shared(p)[t]])
            for p, score in register.matches.items()
        ]

    def cross_match_fuzzy(self):
        for pair in self.register.candidates:
            comparisons = zip(
                WEIGHTS, (1, 0, 1, 2), *(self.register.values[pk] for pk in pair)
            )
            score = sum(
                w
                for w, n, *sets in comparisons
                if any(
                    model.within_edit_distance(*values, n) for values in product(*sets)
                )
            )
            if score >= THRESHOLD:
                yield *pair, score, self.register.score(pair)

    def cross_match_by_rarity(self):
        register = self.register
        for pair in register.candidates:
            min_sizes = [
                min(register.size((t, v)) for v in shared)
                for t, shared in enumerate(register.shared(pair))
                if shared
            ]
            yield *pair, len(min_sizes), sum(
                math.log2(len(self.people) / size) for size in min_sizes
            )

    def person_linkage_job(self):
        return self.register.linked.items()

    def linkage(self):
        return [
            (pk, ids, [self.register.matches[pk, other] for other in ids])
            for pk, ids in self.person_linkage_job()
        ]

    sink_linkage = linkage

    def linkage_job_restart(self):
        for pk in self.people:
            yield pk, sum(
                size <= CAP for size in self.register.sizes_of(pk)
            ), self.register.linked.get(pk, [])

    def organization_linkage_job(self):
        values = {}
        for pk, row in self.firms.items():
            site = tuple(row["site"].values()) if row["site"] else (None,)
            values[pk] = [
                {self.firm_names[pk]} - {""},
                {row["registry_no"]} if (row["registry_no"] or 0) > 0 else set(),
                {value for _, value in row["contacts"] or []} - {None},
                set() if None in site else {site},
            ]
        return ReferenceLinkage(values, weights=(2, 3, 2, 1)).entity_rows()

    def history_linkage_job(self):
        values = {}
        for pk, *arrays, addresses in self.source_sql():
            row = dict(zip(PERSON_FIELDS, [*arrays, None]))
            values[pk] = [
                *self.standardized(row)[:3],
                set(map(self.address, addresses)) - {""},
            ]
        return ReferenceLinkage(values).entity_rows()

    def two_source_linkage(self):
        for key, record in self.accounts.values.items():
            matches = self.register.probe_matches(record)
            yield *key, *(matches[0] if matches else (None, None)), len(matches)

    def one_to_one_linkage(self):
        accounts = self.accounts.values.items()
        scores = {
            (key, pk): score
            for key, record in accounts
            for pk, score in self.register.probe_matches(record)
        }
        ranked_links = sorted(
            scores, key=lambda link: (-scores[link], link[1], link[0])
        )
        return [
            (*key, pk, scores[key, pk])
            for key, pk in graphs.greedy_matching(ranked_links)
        ]

    def search_top_matches(self):
        for request, row in self.requests.items():
            yield from (
                (request, n, *hit)
                for n, hit in enumerate(
                    self.register.probe(self.standardized(row))[:5], 1
                )
            )

    def attribute_profile(self):
        for t in ATTR_TYPES:
            values = [
                value for attrs in self.register.values.values() for value in attrs[t]
            ]
            sizes = list(Counter(values).values())
            populated = sum(bool(s[t]) for s in self.register.values.values())
            largest_bucket = max(sizes, default=0), most_common_value(values)
            yield t, populated, len(self.people) - populated, len(values), len(
                sizes
            ), sizes.count(1), *largest_bucket

    def cap_sweep(self):
        for t, cap in product(ATTR_TYPES, CAPS):
            buckets = [ids for key, ids in self.register.buckets.items() if key[0] == t]
            eligible = [ids for ids in buckets if len(ids) <= cap]
            paired_ids = {pk for ids in eligible if len(ids) > 1 for pk in ids}
            yield t, cap, len(eligible), len(buckets) - len(eligible), sum(
                pair_count(len(ids)) for ids in eligible
            ), len(paired_ids)

    def uncompared_records(self):
        for pk in self.people.keys() - {
            pk for pair in self.register.candidates for pk in pair
        }:
            sizes = self.register.sizes_of(pk)
            oversized = sum(size > CAP for size in sizes)
            yield pk, len(sizes), oversized, (
                "oversized" if oversized else "unique" if sizes else "no_values"
            )

    def bucket_cap(self):
        uncompared_ids = {row[0] for row in self.uncompared_records()}
        buckets = self.register.buckets.items()
        return [
            (*key, len(ids), pair_count(len(ids)), len(uncompared_ids & set(ids)))
            for key, ids in buckets
            if len(ids) > CAP
        ]

    def rule_contribution(self):
        matches = self.register.matches.keys()
        for t in ATTR_TYPES:
            candidates = {
                pair
                for pair, keys in self.register.candidates.items()
                if t in dict(keys)
            }
            exclusive_pairs = {
                pair
                for pair in candidates
                if len(dict(self.register.candidates[pair])) == 1
            }
            yield t, len(candidates), len(exclusive_pairs), len(
                candidates & matches
            ), len(exclusive_pairs & matches)

    def review_verdicts(self):
        for pair, rows in self.reviews.items():
            evidence = self.register.score(pair), pair in self.register.candidates
            yield *pair, rows[-1]["review_id"], rows[-1]["is_match"], len(
                {r["is_match"] for r in rows}
            ) > 1, *evidence

    def blocking_recall(self):
        shared_sizes = [
            list(
                map(
                    self.register.size,
                    ReferenceLinkage.keys_of(self.register.shared(pair)),
                )
            )
            for pair in self.confirmed
        ]
        for cap in CAPS:
            recalled = sum(min(sizes) <= cap for sizes in shared_sizes if sizes)
            no_key = shared_sizes.count([])
            yield cap, len(shared_sizes), recalled, len(
                shared_sizes
            ) - recalled - no_key, no_key, safe_divide(recalled, len(shared_sizes))

    def _errors(self, predicted):
        counts = Counter(
            (pair in predicted, label) for pair, label in self.verdicts.items()
        )
        tp, fp, fn, tn = (
            counts[outcome] for outcome in product([True, False], repeat=2)
        )
        return (
            tp,
            fp,
            fn,
            tn,
            safe_divide(tp, tp + fp),
            safe_divide(tp, tp + fn),
            safe_divide(2 * tp, 2 * tp + fp + fn),
        )

    def threshold_sweep(self):
        scores = {
            pair: self.register.score(pair)
            for pair in self.verdicts
            if pair in self.register.candidates
        }
        return [
            (
                threshold,
                *self._errors({pair for pair in scores if scores[pair] >= threshold}),
            )
            for threshold in range(1, 8)
        ]

    def entity_threshold_sweep(self):
        for threshold in (3, 4, 5):
            entity = ReferenceLinkage(self.register.values, threshold=threshold).entity
            sizes = Counter(entity.values())
            predicted = {(a, b) for a, b in self.verdicts if entity[a] == entity[b]}
            yield threshold, len(sizes), max(sizes.values(), default=0), *self._errors(
                predicted
            )

    def review_queue(self):
        register = self.register
        near_matches = (
            pair
            for pair in register.candidates
            if register.score(pair) == 3 and pair not in self.verdicts
        )
        queue = group_by_key(
            (frozenset(register.entity[pk] for pk in pair), pair)
            for pair in near_matches
        )
        return [
            (max(entities), min(entities), len(pairs), *min(pairs))
            for entities, pairs in queue.items()
            if len(entities) == 2
        ]

    def entity_clusters(self):
        return self.register.entity_rows()

    def entity_match_merge(self):
        return [
            (pk, self.register.entity[pk], e)
            for pk, e in merge_on_pooled_values(self.register, (2, 3)).items()
        ]

    def entity_pivot_clusters(self):
        centres = graphs.assign_centres(self.people, self.register.matches)
        sizes = Counter(centres.values())
        return [(pk, centre, sizes[centre]) for pk, centre in centres.items()]

    def entity_link_paths(self):
        paths = graphs.shortest_paths_to_root(self.register.matches)
        yield from (
            (pk, *path, self.register.score((pk, path[2])))
            for pk, path in paths.items()
        )
        yield from ((pk, pk, 0, None, None) for pk in self.people if pk not in paths)

    def entity_weak_links(self):
        bridges = graphs.bridges(self.register.matches).items()
        return [
            (*pair, root, self.register.matches[pair], *sizes)
            for pair, (root, *sizes) in bridges
            if min(sizes) > 1
        ]

    def entity_quality(self):
        register = self.register
        for entity, scores in group_by_key(
            (register.entity[pk], s) for (pk, _), s in register.matches.items()
        ).items():
            ids = register.members[entity]
            birth_dates = {self.people[pk]["birth_date"] for pk in ids} - {None}
            link_stats = (
                len(scores),
                len(scores) / pair_count(len(ids)),
                min(scores),
                sum(scores) / len(scores),
            )
            yield entity, len(ids), *link_stats, len(birth_dates), *map(
                len, register.pooled(ids)[2:]
            )

    def golden_records(self):
        values = self.register.values
        for entity, ids in self.register.members.items():
            rows = [self.people[pk] for pk in ids]
            given_name = most_common_value(name for pk in ids for name in values[pk][0])
            surname = most_common_value(
                name
                for row in rows
                for name in model.normalize_values(row["lastnames"])
            )
            birth_date = most_common_value(
                row["birth_date"] for row in rows if row["birth_date"]
            )
            address_rows = [row for row in rows if values[row["clientid"]][3]]
            latest = max(
                address_rows,
                key=lambda r: (bool(r["updated_at"]), r["updated_at"], r["clientid"]),
                default={},
            )
            yield entity, len(ids), given_name, surname, birth_date, latest.get(
                "address"
            ), sorted(self.register.pooled(ids)[2])

    def keyless_deduplication(self):
        forms = self.table("contact_forms")
        emails = [model.extract_emails(row) for row in forms]
        linkage = ReferenceLinkage(
            {n: [*self.standardized(row), emails[n]] for n, row in enumerate(forms)},
            (*WEIGHTS, 3),
        )
        for ids in linkage.members.values():
            times = {forms[n]["submitted_at"] for n in ids} - {None}
            pooled = linkage.pooled(ids)
            yield len(ids), min(times, default=None), max(times, default=None), sorted(
                pooled[2]
            ), sorted(pooled[4])

    def entity_address_history(self):
        history = (
            row
            for row in self.table("person_attributes")
            if row["attr_name"] == "address"
        )
        events = [
            (row["clientid"], row["recorded_at"], row["attr_value"]) for row in history
        ]
        events += [
            (pk, row["updated_at"], row["address"]) for pk, row in self.people.items()
        ]
        entity = self.register.entity
        return model.build_value_intervals(
            (entity[pk], time, self.address(text))
            for pk, time, text in events
            if pk in entity
        )

    def household_groups(self):
        register = self.register
        household_pairs = (
            pair
            for pair, keys in register.candidates.items()
            if 3 in dict(keys) and register.shared(pair)[1]
        )
        households = graphs.connected_components(
            register.members,
            [(register.entity[a], register.entity[b]) for a, b in household_pairs],
        )
        entity_counts = Counter(households.values())
        record_counts = Counter(
            households[entity] for entity in register.entity.values()
        )
        return [
            (entity, household, entity_counts[household], record_counts[household])
            for entity, household in households.items()
        ]

    def shared_identifiers(self):
        for (attr_type, value), ids in self.register.buckets.items():
            entities = [self.register.entity[pk] for pk in ids]
            if attr_type == 2 and len(set(entities)) > 1:
                yield value, len(ids), len(set(entities)), most_common_value(
                    entities
                ), entities.count(most_common_value(entities))

    def source_overlap(self):
        overlaps = defaultdict(list)
        for ids in self.register.members.values():
            systems = Counter(self.people[pk]["source_system"] or "" for pk in ids)
            for a, b in product(systems, repeat=2):
                if a < b or a == b and systems[a] > 1:
                    overlaps[a, b].append(sum(systems[system] for system in {a, b}))
        return [
            (*pair, len(record_counts), sum(record_counts))
            for pair, record_counts in overlaps.items()
        ]

    def _requested_ids(self):
        return [
            (request, row["clientid"])
            for request, row in self.requests.items()
            if row["clientid"] is not None
        ]

    def record_store_fetch(self):
        return [
            (n, pk, pk in self.people, *to_person_row(self.people.get(pk, {})))
            for n, pk in self._requested_ids()
        ]

    def bucket_store_probe(self):
        for request, row in self.requests.items():
            for key in ReferenceLinkage.keys_of(self.standardized(row)):
                ids = self.register.buckets.get(key, [])
                yield request, *key, len(ids), ids if len(ids) <= CAP else None

    def entity_store_lookup(self):
        adjacency = graphs.build_adjacency(self.register.matches)
        for request, pk in self._requested_ids():
            if (entity := self.register.entity.get(pk)) is None:
                yield request, pk, None, None, None
            else:
                indirect_ids = set(self.register.members[entity]) - adjacency[pk] - {pk}
                yield request, pk, entity, sorted(adjacency[pk]), sorted(indirect_ids)

    def record_store_merge(self):
        return [(pk, *to_person_row(row)) for pk, row in self.merged_people.items()]

    def bucket_store_merge(self):
        return self.merged.bucket_rows()

    def linkage_store_merge(self):
        old = self.register.matches
        new = self.merged.matches
        for pair in old.keys() | new.keys():
            status = (
                "added" if pair not in old else "kept" if pair in new else "removed"
            )
            yield *pair, status, old.get(pair), new.get(pair)

    def entity_change_log(self):
        old = self.register.entity
        new = self.merged.entity
        transitions = {(old[pk], new[pk]) for pk in old.keys() & new.keys()}
        successors = Counter(a for a, _ in transitions)
        predecessors = Counter(b for _, b in transitions)
        for pk in old.keys() | new.keys():
            yield pk, old.get(pk), new.get(pk), successors[
                old.get(pk)
            ] > 1, predecessors[new.get(pk)] > 1

    def stream_record_store(self):
        changes = group_by_key(
            (row["clientid"], row["change_id"]) for row in self.table("person_changes")
        )
        for pk, row in self.latest_changes.items():
            deleted = row["change_type"] == "delete"
            fields = (None if deleted else row[name] for name in PERSON_FIELDS[:4])
            yield pk, row["change_id"], row["changed_at"], deleted, len(
                set(changes[pk])
            ), *fields

    def stream_bucket_sizes(self):
        current = {
            pk: row
            for pk, row in self.latest_changes.items()
            if row["change_type"] != "delete"
        }
        return [row[:4] for row in self.linkage_of(current).bucket_rows()]

    def stream_hot_keys(self):
        ids_by_week = defaultdict(set)
        ids_by_week_and_key = defaultdict(set)
        for row in self.table("person_changes"):
            if row["change_type"] != "delete":
                week = row["changed_at"].date() - timedelta(row["changed_at"].weekday())
                ids_by_week[week].add(row["clientid"])
                for key in ReferenceLinkage.keys_of(self.standardized(row)):
                    ids_by_week_and_key[week, key].add(row["clientid"])
        counts = (
            (week, *key, len(ids), len(ids_by_week[week]))
            for (week, key), ids in ids_by_week_and_key.items()
        )
        return [row for row in counts if row[3] >= 3 and 100 * row[3] >= row[4]]

    def stream_entity_clusters(self):
        return self.merged.entity_rows()

    def stream_search_matching(self):
        for request, row in self.requests.items():
            record = self.standardized(row)
            matches = dict(self.register.probe_matches(record))
            outcome = (
                ["none", "one", "several"][min(len(matches), 2)]
                if any(record)
                else "no_values"
            )
            yield request, outcome, sorted(matches), max(matches.values(), default=None)

    def learned_match_weights(self):
        values = self.register.values
        for t in ATTR_TYPES:
            samples = [
                (label, values[a][t], values[b][t])
                for (a, b), label in self.verdicts.items()
            ]
            positives, negatives = (
                [bool(a & b) for label, a, b in samples if a and b and label == target]
                for target in (True, False)
            )
            m, u = (
                (sum(agreements) + 1) / (len(agreements) + 2)
                for agreements in (positives, negatives)
            )
            yield t, len(positives), len(negatives), m, u, math.log2(m / u), math.log2(
                (1 - m) / (1 - u)
            )

    def _with_birth_dates(self):
        return {
            pk: [*attrs, {self.people[pk]["birth_date"]} - {None}]
            for pk, attrs in self.register.values.items()
        }

    def learned_weights_unlabelled(self):
        def clamp(value):
            return min(max(value, 0.000001), 0.999999)

        def compute_likelihood(pattern, probabilities):
            return math.prod(
                p if agrees else 1 - p for agrees, p in zip(pattern, probabilities)
            )

        def estimate_agreement(weights):
            return [
                clamp(
                    sum(w for p, w in weights.items() if p[f]) / sum(weights.values())
                )
                for f in range(5)
            ]

        linkage = ReferenceLinkage(self._with_birth_dates())
        counts = Counter(
            tuple(map(bool, linkage.shared(pair))) for pair in self.register.candidates
        )
        prior, m, u = 0.1, [0.9] * 5, [0.1] * 5
        for _ in range(20 if counts else 0):
            odds = {
                p: prior
                * compute_likelihood(p, m)
                / ((1 - prior) * compute_likelihood(p, u))
                for p in counts
            }
            matches = {p: counts[p] * odds[p] / (1 + odds[p]) for p in counts}
            non_matches = {p: counts[p] / (1 + odds[p]) for p in counts}
            prior, m, u = (
                clamp(sum(matches.values()) / counts.total()),
                estimate_agreement(matches),
                estimate_agreement(non_matches),
            )
        return [(feature, m[feature], u[feature], prior) for feature in range(5)]

    def learned_blocking_rules(self):
        records, rules = self._with_birth_dates(), []
        for fields in [*combinations(range(5), 1), *combinations(range(5), 2)]:
            keys = {
                pk: set(product(*(attrs[field] for field in fields)))
                for pk, attrs in records.items()
            }
            sizes = Counter(key for record_keys in keys.values() for key in record_keys)
            rule_pairs = {
                (a, b)
                for a, b in self.confirmed
                if any(sizes[key] <= CAP for key in keys[a] & keys[b])
            }
            rules.append(
                (
                    rule_pairs,
                    sum(pair_count(n) for n in sizes.values() if n <= CAP),
                    "+".join(map(str, fields)),
                )
            )
        covered = set()
        for step in range(1, 5):
            rule_pairs, cost, name = min(
                rules, key=lambda rule: (-len(rule[0] - covered), *rule[1:])
            )
            if rule_pairs - covered:
                yield step, name, len(rule_pairs - covered), len(
                    rule_pairs | covered
                ), cost
                covered |= rule_pairs

    def learned_name_variants(self):
        names = {
            pk: model.normalize_values(row["firstnames"])
            for pk, row in self.people.items()
        }
        single_name_matches = (
            (a, b)
            for a, b in self.register.matches
            if len(names[a]) == len(names[b]) == 1
        )
        entities = group_by_key(
            (frozenset(names[a] | names[b]), self.register.entity[a])
            for a, b in single_name_matches
        )
        for name_pair, entity_ids in entities.items():
            if len(name_pair) == 2:
                is_known_variant = bool(
                    self.given_names([min(name_pair)])
                    & self.given_names([max(name_pair)])
                )
                yield min(name_pair), max(name_pair), len(entity_ids), len(
                    set(entity_ids)
                ), is_known_variant
