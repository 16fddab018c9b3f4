"""In-memory reference implementation of record linkage in plain Python. It shares no code with the library."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from functools import cache, cached_property
from itertools import combinations, groupby

import pyarrow.parquet as pq

from tests.support import graphs

CAP, THRESHOLD, WEIGHTS = 100, 4, (1, 1, 3, 2)
PERSON_FIELDS = [
    "firstnames",
    "lastnames",
    "identifications",
    "address",
    "birth_date",
    "source_system",
    "notes",
]
STOP_WORDS = {"THE", "LTD", "LIMITED", "INC", "INCORPORATED", "CO", "COMPANY"}
TRIM_CHARS = "".join(map(chr, range(33)))


def get_metaphone_encoder(spark):
    """Return a cached Double Metaphone encoder backed by Apache Commons Codec, which ships with Spark."""
    encode = (
        spark._jvm.org.apache.commons.codec.language.DoubleMetaphone().doubleMetaphone
    )
    return cache(
        lambda name, alternate=False: (encode(name, alternate) or "").replace(" ", "")
    )


def soundex(name):
    letters = re.sub("[^A-Z]", "", unicodedata.normalize("NFD", name).upper())
    letter_groups = ["BFPV", "CGJKQSXZ", "DT", "L", "MN", "R"]
    codes = {
        letter: str(digit)
        for digit, group in enumerate(letter_groups, 1)
        for letter in group
    }
    runs = [
        key
        for key, _ in groupby(
            codes.get(c, "") for c in letters[:1] + re.sub("[HW]", "", letters[1:])
        )
    ]
    return letters and (letters[0] + "".join(runs[1:]) + "000")[:4]


def normalize_text(text):
    return (text or "").strip(TRIM_CHARS).upper()


def normalize_values(texts):
    return {normalize_text(text) for text in texts or []} - {""}


def split_words(text):
    return "".join(
        char if unicodedata.category(char)[0] in "LMN" else " "
        for char in (text or "").upper()
    ).split()


def tokenize_company_name(name):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", name or "")
        if unicodedata.category(c)[0] != "M"
    )
    return sorted(set(split_words(unaccented)) - STOP_WORDS)


def char_ngrams(text, length):
    return {
        text[start : start + length] for start in range(max(len(text) - length + 1, 1))
    } - {""}


def within_edit_distance(left, right, max_edits):
    if left == right or abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    start = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        within_edit_distance(left[start + i :], right[start + j :], max_edits - 1)
        for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def dice_coefficient(left, right):
    left_bigrams, right_bigrams = (
        {
            (t, g)
            for t, v in ReferenceLinkage.keys_of(record)
            for g in char_ngrams(f" {v} ", 2)
        }
        for record in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def extract_emails(row):
    return (
        {row["email"].strip(TRIM_CHARS).lower()}
        if "@" in (row.get("email") or "")
        else set()
    )


def build_value_intervals(observations):
    """Yield a validity interval for each run of equal values in (entity, timestamp, value) observations."""
    grouped = graphs.group_by_key(
        ((entity, ts), value) for entity, ts, value in observations if ts and value
    )
    timelines = graphs.group_by_key(
        (entity, (ts, min(values))) for (entity, ts), values in sorted(grouped.items())
    )
    for entity, timeline in timelines.items():
        runs = [
            list(run)
            for _, run in groupby(timeline, key=lambda observation: observation[1])
        ]
        ends = [*(run[0][0] for run in runs[1:]), None]
        yield from (
            (entity, n, run[0][1], run[0][0], end, len(run))
            for n, (run, end) in enumerate(zip(runs, ends), 1)
        )


def pair_count(size):
    return size * (size - 1) // 2


class ReferenceLinkage:
    """Blocking, matching and clustering of records, each given as one set of values per attribute type."""

    def __init__(self, values, weights=WEIGHTS, cap=CAP, threshold=THRESHOLD):
        self.values = values
        self.weights = weights
        self.cap = cap
        self.threshold = threshold

    @staticmethod
    def keys_of(record):
        return [
            (attr_type, value)
            for attr_type, values in enumerate(record)
            for value in values
        ]

    @cached_property
    def buckets(self):
        return graphs.group_by_key(
            (key, pk)
            for pk in sorted(self.values)
            for key in self.keys_of(self.values[pk])
        )

    def size(self, key):
        return len(self.buckets.get(key, []))

    def sizes_of(self, pk):
        return [self.size(key) for key in self.keys_of(self.values[pk])]

    def shared(self, pair):
        return [
            left & right
            for left, right in zip(self.values[pair[0]], self.values[pair[1]])
        ]

    def agreement(self, record, other):
        return sum(
            weight
            for weight, left, right in zip(self.weights, record, other)
            if not left.isdisjoint(right)
        )

    def score(self, pair):
        return self.agreement(self.values[pair[0]], self.values[pair[1]])

    @cached_property
    def candidates(self):
        """Map each candidate pair (larger ID first) to the blocking keys that generate it."""
        within_cap = (
            (key, members)
            for key, members in self.buckets.items()
            if len(members) <= self.cap
        )
        return graphs.group_by_key(
            (pair, key)
            for key, members in within_cap
            for pair in combinations(members[::-1], 2)
        )

    @cached_property
    def matches(self):
        return {
            pair: score
            for pair in self.candidates
            if (score := self.score(pair)) >= self.threshold
        }

    @cached_property
    def entity(self):
        return graphs.connected_components(self.values, self.matches)

    @cached_property
    def members(self):
        return graphs.group_by_key(
            (entity, pk) for pk, entity in sorted(self.entity.items())
        )

    def pooled(self, members):
        return [
            set().union(*value_sets)
            for value_sets in zip(*(self.values[pk] for pk in members))
        ]

    def probe(self, record):
        """Return (pk, score) for each candidate of an external probe record, highest score first."""
        candidate_ids = {
            pk
            for key in self.keys_of(record)
            if self.size(key) <= self.cap
            for pk in self.buckets.get(key, [])
        }
        return sorted(
            ((pk, self.agreement(record, self.values[pk])) for pk in candidate_ids),
            key=lambda hit: (-hit[1], hit[0]),
        )

    def probe_matches(self, record):
        return [
            (pk, score) for pk, score in self.probe(record) if score >= self.threshold
        ]

    def bucket_rows(self, cap=CAP):
        return [
            (*key, len(ids), len(ids) > cap, None if len(ids) > cap else ids)
            for key, ids in self.buckets.items()
        ]

    def entity_rows(self):
        return [
            (pk, entity, len(self.members[entity]))
            for pk, entity in self.entity.items()
        ]

    @cached_property
    def linked(self):
        return graphs.group_by_key(sorted(self.matches))


class ReferenceTables:
    """Source tables loaded from a directory, and the derived data shared by all jobs."""

    def __init__(self, folder, metaphone):
        self.metaphone = metaphone
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def canonical(self):
        entries = (
            (normalize_text(row["variant_name"]), normalize_text(row["canonical_name"]))
            for row in self.table("given_names")
        )
        return graphs.group_by_key(entry for entry in entries if all(entry))

    @cached_property
    def short_forms(self):
        return {
            row["long_form"]: row["short_form"] for row in self.table("address_terms")
        }

    def given_names(self, names):
        return {
            canonical
            for name in normalize_values(names)
            for canonical in self.canonical.get(name, [name])
        }

    def address(self, text):
        return " ".join(self.short_forms.get(word, word) for word in split_words(text))

    def standardized(self, row):
        """Return a row's four standardized value sets. Name and identifier fields may be arrays or scalars."""
        fields = ["firstname", "lastname", "identification"]
        first_names, last_names, identifiers = (
            [row[name]] if name in row else row[name + "s"] or [] for name in fields
        )
        identifiers = (
            re.sub("[^A-Za-z0-9]", "", identifier or "").upper()
            for identifier in identifiers
        )
        return [
            self.given_names(first_names),
            {self.metaphone(name) for name in normalize_values(last_names)} - {""},
            {identifier for identifier in identifiers if identifier.strip("0")},
            {self.address(row["address"])} - {""},
        ]

    def linkage_of(self, records):
        return ReferenceLinkage(
            {pk: self.standardized(row) for pk, row in records.items()}
        )

    @cached_property
    def people(self):
        return {row["clientid"]: row for row in self.table("person")}

    @cached_property
    def register(self):
        return self.linkage_of(self.people)

    @cached_property
    def latest_changes(self):
        change_log = sorted(
            self.table("person_changes"),
            key=lambda row: (row["changed_at"], row["change_id"]),
        )
        return {row["clientid"]: row for row in change_log}

    @cached_property
    def merged_people(self):
        merged = dict(self.people)
        for pk, change in self.latest_changes.items():
            updated_at = merged.get(pk, {}).get("updated_at")
            if updated_at is None or updated_at <= change["changed_at"]:
                merged[pk] = {**change, "updated_at": change["changed_at"]}
                if change["change_type"] == "delete":
                    del merged[pk]
        return merged

    @cached_property
    def merged(self):
        return self.linkage_of(self.merged_people)

    @cached_property
    def account_rows(self):
        rows_by_key = graphs.group_by_key(
            ((row["branch_code"], row["account_no"]), row)
            for row in self.table("account_holders")
        )
        return {key: rows for key, rows in rows_by_key.items() if None not in key}

    @cached_property
    def accounts(self):
        sets_by_key = {
            key: zip(*map(self.standardized, rows))
            for key, rows in self.account_rows.items()
        }
        return ReferenceLinkage(
            {
                key: [set().union(*value_sets) for value_sets in by_type]
                for key, by_type in sets_by_key.items()
            }
        )

    @cached_property
    def requests(self):
        return {row["request_id"]: row for row in self.table("search_requests")}

    @cached_property
    def firms(self):
        return {row["org_id"]: row for row in self.table("organizations")}

    @cached_property
    def firm_names(self):
        return {
            pk: " ".join(tokenize_company_name(row["org_name"]))
            for pk, row in self.firms.items()
        }

    @cached_property
    def reviews(self):
        """Map each pair of known records to its labeled reviews, oldest first. The latest takes precedence."""
        by_pair = defaultdict(list)
        for row in sorted(
            self.table("pair_reviews"),
            key=lambda row: (row["reviewed_at"], row["review_id"]),
        ):
            ids = {row["left_id"], row["right_id"]}
            if (
                row["is_match"] is not None
                and len(ids) == 2
                and all(pk in self.people for pk in ids)
            ):
                by_pair[max(ids), min(ids)].append(row)
        return dict(by_pair)

    @cached_property
    def verdicts(self):
        return {pair: rows[-1]["is_match"] for pair, rows in self.reviews.items()}

    @cached_property
    def confirmed(self):
        return {pair for pair, is_match in self.verdicts.items() if is_match}
