"""Synthetic client register with edge cases. All names, identifiers, addresses and malformed lines are fictitious."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkframe.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
MAIL_HOLD_ADDRESS = "1 North Depot Street"

GIVEN_NAMES = [
    ("Bob", "Robert"),
    (" bob\t", "ROBERT"),
    ("Al", "Albert"),
    ("Al", "Alfred"),
    ("Albert", "Adalbert"),
    ("Joß", "José"),
    ("Kim", None),
    (None, "Kim"),
    ("Lee", " "),
]
ADDRESS_TERMS = [
    ("NORTH", "N"),
    ("STREET", "ST"),
    ("SAINT", "ST"),
    ("ST", "S"),
    ("AVENUE", "AVE"),
    ("lane", "LN"),
]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\t\n",
        "?",
        "0",
        "000-00",
        "n/a",
        "N/A",
        "a=b",
        "a;b",
        'say "x"',
        "back\\slash",
        "\x00x\x1f",
    ],
    *["Élan", "E\u0301lan", "straße", "Joß", "Çelik", "Ñu", "Иванов", "ǆ", "ıİ"],
    *["\u00a0pad\u00a0", "𝒜𝒷", "\uffee"],
    *[
        "Bob",
        "al",
        "Albert",
        "Kim",
        "Lee",
        "O'Brien",
        "van der Berg",
        "Raj",
        "12 North St.",
        "12 n saint",
        "١٢٣",
        "½",
    ],
]

# Deliberately malformed or unusual JSON.
FEED_LINES = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"clientid": 1}]',
        "{}",
        "{",
        "1;Smith",
        "\ufeff{}",
    ],
    *[
        '{"clientid": 1' + suffix
        for suffix in [
            "",
            ",}",
            "} x",
            "}}",
            "}]",
            "}{}",
            "},{}",
            '},"b":2',
            "} ",
            "}\n",
            "}]x",
        ]
    ],
    *[
        f'{{"clientid": {pk}}}'
        for pk in [
            "null",
            '"5"',
            "5.0",
            "5e0",
            "true",
            "[5]",
            "05",
            "-0",
            "NaN",
            "+5",
            "1e400",
        ]
    ],
    *[
        f'{{"clientid": {pk}}}'
        for pk in [2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**50]
    ],
    *[
        f'{{"clientid": 2, "address": {value}}}'
        for value in ["1", "true", "{}", "[]", '["x"]', '""', '"a\tb"', "null"]
    ],
    *[
        f'{{"clientid": 3, "lastnames": {value}}}'
        for value in ['"x"', "[1]", '["x", 1]', '[["x"]]', "{}"]
    ],
    *[f'{{"clientid": 3, "lastnames": {value}}}' for value in ["[]", "[null]"]],
    "{'clientid': 4}",
    "{clientid: 4}",
    '{"ClientId": 4}',
    '{"clientid": 4, "Address": 1, "other": {"a": [1, {"b": 2}]}, "_unreadable": 1}',
    '{"clientid": 4, "other": [1,,2]}',
    '{"clientid": 4, "other": NaN}',
    '{"clientid": "x", "address": 1}',
    '{"clientid": 5, "other": 1, "other": 2}',
    '{"clientid": 5, "clientid": 6}',
    '{"clientid": 7, "address": {"a": 1, "a": 2}}',
    ' {"address": "caf\\u00e9 \\ud83d\\ude00\\n", "firstnames": ["b", null, "a", "b", "null"], "\\u0063lientid": 8}',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every register table as Parquet. Missing tables are written empty, and missing fields as null."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class RegisterGenerator:
    """Generates the synthetic tables deterministically from a seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.humans = [self._human(entity_id) for entity_id in range(130)]

    def tables(self) -> dict[str, list[dict]]:
        people = self._people()
        client_ids = [row["clientid"] for row in people]
        return {
            "person": people,
            "person_attributes": self._attributes(client_ids),
            "person_changes": self._changes(people),
            "person_feed": self._feed(),
            "account_holders": self._accounts(people),
            "contact_forms": self._forms(people),
            "search_requests": self._requests(people),
            "pair_reviews": self._reviews(people),
            "organizations": self._firms(),
            "given_names": [
                {"variant_name": variant, "canonical_name": name}
                for variant, name in GIVEN_NAMES
            ],
            "address_terms": [
                {"long_form": long, "short_form": short}
                for long, short in ADDRESS_TERMS
            ],
        }

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _word(self) -> str:
        syllables = [
            "ba",
            "ke",
            "mi",
            "so",
            "tur",
            "phil",
            "gen",
            "dra",
            "ly",
            "nor",
            "wu",
            "zan",
        ]
        return "".join(self.random.choices(syllables, k=self._pick(2, 3))).title()

    def _moment(self) -> datetime:
        return BASE_TIMESTAMP + timedelta(
            days=self.random.randint(-8, 8), microseconds=self._pick(0, 0, -1)
        )

    def _typed(self, text: str) -> str | None:
        """Simulate data entry: usually return the text as is, otherwise a reformatted copy, a typo or an edge case."""
        pos = self.random.randrange(len(text) - 1)
        head = text[:pos]
        char = text[pos]
        next_char = text[pos + 1]
        tail = text[pos + 2 :]
        typos = [
            head + next_char + tail,
            head + "7" + next_char + tail,
            head + next_char + char + tail,
        ]
        return self._pick(
            *[text] * 6,
            text.upper(),
            f" {text.lower()}\t",
            self._pick(*typos),
            self._pick(*EDGE_CASE_TEXTS),
        )

    def _human(self, entity_id: int) -> dict:
        home_address = f"{entity_id // 3} North Elm Street"
        return {
            "human": entity_id,
            "firstnames": [
                self._pick("Bob", "Al", "Robert", self._word(), self._word()),
                self._word(),
            ],
            "lastnames": [
                self._pick("Smith", "Smyth", "Knight", self._word(), self._word()),
                self._word(),
            ],
            "identifications": [
                f"ab-{self.random.randrange(3000):04d}" for _ in range(2)
            ],
            "addresses": [
                home_address,
                home_address,
                MAIL_HOLD_ADDRESS,
                f"{entity_id // 2} Oak Avenue",
            ],
            "birth_date": date(1950, 1, 1) + timedelta(self.random.randrange(9000)),
        }

    def _record(self) -> dict:
        entity = self._pick(*self.humans)
        record = {
            "human": entity["human"],
            "address": self._typed(self._pick(*entity["addresses"])),
            "birth_date": self._pick(
                *[entity["birth_date"]] * 5, date(1900, 1, 1), date(1, 1, 1), None
            ),
            "source_system": self._pick("web", "web", "branch", "Branch", "", None),
            "notes": self._pick(None, None, None, "", "note " * 300),
            "updated_at": self._pick(
                self._moment(), self._moment(), datetime(1800, 1, 1, tzinfo=UTC), None
            ),
        }
        for field in ("firstnames", "lastnames", "identifications"):
            first, second = map(self._typed, entity[field])
            record[field] = self._pick(
                *[[first]] * 6,
                [second],
                [first, second],
                [first, None, first],
                [],
                None,
            )
        return record

    def _people(self) -> list[dict]:
        rows = [self._record() for _ in range(420)]
        rows += [
            {"firstnames": [t], "lastnames": [t], "identifications": [t], "address": t}
            for t in EDGE_CASE_TEXTS
        ]
        # A transitive chain of renewed IDs, one entity at the bucket cap, one just over it, and a very long ID array.
        rows += [
            {
                "lastnames": ["Chain"],
                "identifications": [f"C{n}X{n}", f"C{n + 1}X{n + 1}"],
            }
            for n in range(25)
        ]
        rows += [
            {"human": "full", "identifications": ["FULL"], "address": MAIL_HOLD_ADDRESS}
            for _ in range(100)
        ]
        rows += [
            {"human": "over", "identifications": ["OVER"], "firstnames": ["Bob"]}
            for _ in range(101)
        ]
        rows += [
            {},
            {
                "lastnames": ["Smith"],
                "identifications": [f"AB{n:04d}" for n in range(0, 3000, 40)],
            },
        ]
        client_ids = [
            -(2**63),
            2**63 - 1,
            0,
            *self.random.sample(range(-999, 4000, 2), len(rows) - 3),
        ]
        return [{**row, "clientid": pk} for pk, row in zip(client_ids, rows)]

    def _attributes(self, known_ids: list[int]) -> list[dict]:
        names = [
            "firstname",
            "lastname",
            "identification",
            "address",
            "phone",
            "Address",
            None,
        ]
        client_ids = [*known_ids[:20], *known_ids[-4:], None, 9998]
        return [
            {
                "clientid": self._pick(*client_ids),
                "attr_name": self._pick(*names),
                "attr_value": self._pick(*EDGE_CASE_TEXTS),
            }
            for _ in range(300)
        ]

    def _changes(self, people: list[dict]) -> list[dict]:
        client_ids = (
            [row["clientid"] for row in people[:90] + people[465:475]]
            + [*range(5000, 5040, 2)]
            + [0] * 40
        )
        change_types = ["insert", "update", "update", "update", "delete", "DELETE"]
        rows = [
            {
                **self._record(),
                "clientid": self._pick(*client_ids),
                "change_type": self._pick(*change_types),
            }
            for _ in range(240)
        ]
        # These changes push one bucket over the cap and bring another back within it.
        over_cap_row = next(row for row in people if row.get("human") == "over")
        rows += [
            {"clientid": 6000, "change_type": "insert", "identifications": ["FULL"]}
        ]
        rows += [{"clientid": over_cap_row["clientid"], "change_type": "delete"}]
        timestamps = [
            {"changed_at": self._moment(), "received_at": self._moment()} for _ in rows
        ]
        rows = [
            {**row, **timestamps[i], "change_id": i - 5} for i, row in enumerate(rows)
        ]
        return rows + self.random.sample(rows, 20)

    def _feed(self) -> list[dict]:
        fields = ["firstnames", "lastnames", "identifications", "address"]
        records = (self._record() for _ in range(30))
        lines = [
            json.dumps(
                {"clientid": r["human"] % 20, **{name: r[name] for name in fields}}
            )
            for r in records
        ]
        return [
            {"line_id": n, "file_name": "a.jsonl", "raw_line": line}
            for n, line in enumerate(lines + FEED_LINES)
        ]

    def _description(self, people: list[dict]) -> dict:
        row = self._pick(self._record(), self._pick(*people))
        scalars = {
            name: (row.get(name + "s") or [None])[0]
            for name in ("firstname", "lastname", "identification")
        }
        email = f"h{row.get('human')}@mail.example"
        return {
            **scalars,
            "address": row.get("address"),
            "email": self._pick(self._typed(email), "none", None),
        }

    def _accounts(self, people: list[dict]) -> list[dict]:
        keys = [
            ("B1", "23"),
            ("B12", "3"),
            ("23", "B1"),
            ("", ""),
            ("é", "1"),
            ("è", "1"),
        ]
        keys += [
            ('a","b', ""),
            ("a", 'b","'),
            (None, "1"),
            ("B1", None),
            (None, None),
            *[("HOT", "0")] * 40,
        ]
        keys += [
            (self._pick("B1", "b1", "B1 "), str(self.random.randrange(70)))
            for _ in range(150)
        ]
        phones = [
            None,
            "",
            "0000000000",
            "123456789",
            "+99 012 345 6789",
            "(0)123456789",
            "5551234567 ",
            "٠١٢٣٤٥٦٧٨٩",
        ]
        rows = [
            {
                **self._description(people),
                "branch_code": branch,
                "account_no": account_no,
                "phone": self._pick(*phones),
            }
            for branch, account_no in keys
        ]
        return rows + self.random.sample(rows, 25)

    def _forms(self, people: list[dict]) -> list[dict]:
        rows = [
            {
                **self._description(people),
                "submitted_at": self._pick(self._moment(), None),
            }
            for _ in range(150)
        ]
        return (
            rows
            + rows[:15]
            + [{}, {}]
            + [{"firstname": "Spam", "email": "spam@mail.example"}] * 101
        )

    def _requests(self, people: list[dict]) -> list[dict]:
        requested_ids = [
            self._pick(self._pick(*people)["clientid"], 0, 9998, None)
            for _ in range(150)
        ]
        rows = [
            {
                **self._description(people),
                "request_id": request_id,
                "clientid": pk,
                "requested_at": self._moment(),
            }
            for request_id, pk in enumerate(requested_ids)
        ]
        return rows + rows[:10] + [{"request_id": -1, "requested_at": BASE_TIMESTAMP}]

    def _reviews(self, people: list[dict]) -> list[dict]:
        by_entity = sorted(
            (row for row in people if "human" in row), key=lambda row: str(row["human"])
        )
        pairs_by_offset = (
            list(zip(by_entity, by_entity[offset:])) for offset in (0, 1, 1, 2, 5)
        )
        pairs = [
            pair
            for candidates in pairs_by_offset
            for pair in self.random.sample(candidates, 90)
        ]
        pairs += [
            (people[0], {"clientid": 9998, "human": entity_id})
            for entity_id in (people[0]["human"], None)
        ]
        rows = []
        for i, pair in enumerate(pairs):
            left, right = self.random.sample(pair, 2)
            is_true_match = left["human"] == right["human"]
            label = self._pick(*[is_true_match] * 12, not is_true_match, None)
            ids = {
                "review_id": i - 7,
                "left_id": left["clientid"],
                "right_id": right["clientid"],
            }
            rows.append({**ids, "is_match": label, "reviewed_at": self._moment()})
        return rows

    def _firms(self) -> list[dict]:
        names = [
            f"{self._word()} {self._word()} {self._pick('Works', 'Works', 'Øl', 'Café')}"
            for _ in range(70)
        ]
        rows = []
        for pk in range(-20, 200):
            entity_id = self.random.randrange(len(names))
            site = {
                "street": self._pick(f"{entity_id} Road", "x", "", None),
                "postcode": self._pick("x", "x", "", None),
            }
            contacts = [
                (self._pick("phone", "fax"), str(entity_id)),
                ("web", self._pick(*EDGE_CASE_TEXTS)),
            ]
            rows.append(
                {
                    "org_id": pk,
                    "org_name": self._typed(
                        self._pick("", "The ")
                        + names[entity_id]
                        + self._pick("", " Ltd.", " & Co")
                    ),
                    "trade_names": self._pick(
                        None,
                        [],
                        self.random.choices(EDGE_CASE_TEXTS, k=3),
                        ["a", "a", None],
                    ),
                    "registry_no": self._pick(
                        entity_id, entity_id, 2**62 + entity_id, 0, -1, None
                    ),
                    "sector_code": self._pick(entity_id, 1, None),
                    "founded": self._pick(
                        date(1990, 1, 1) + timedelta(entity_id), date(1500, 1, 1), None
                    ),
                    "capital": self._pick(Decimal(entity_id) / 4, Decimal(0), None),
                    "site": self._pick(site, site, None),
                    "contacts": self._pick(contacts, contacts, [], None),
                    "logo_digest": self._pick(
                        bytes([255, entity_id]), bytes([254, entity_id]), b"", None
                    ),
                }
            )
        return rows + [
            {"org_id": 1000 + n, "org_name": text}
            for n, text in enumerate(EDGE_CASE_TEXTS + ["The Co"])
        ]
