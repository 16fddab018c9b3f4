"""Seven synthetic person records, few enough to verify every pipeline stage by hand."""

from __future__ import annotations

from linkframe.runtime.frames import small_table

SCHEMA = """clientid bigint, firstnames array<string>, lastnames array<string>, identifications array<string>,
    address string, updated_at int"""
ROWS = [
    (1, ["Robert", "Bob"], ["Smith"], ["123-45-6789"], "12 North Main Street", 5),
    (2, ["Bob"], ["Smyth"], ["123 45 6789"], "12 N. Main St.", 5),
    (3, ["Rob"], ["Smith", "Jones"], ["ab-1001"], "12 n main st", 5),
    (4, ["William"], ["Jones"], ["AB1001"], "7 Oak Avenue", 5),
    (5, ["Bill"], ["Smith"], [], "7 Oak Ave", 5),
    (6, ["Maria"], ["Garcia"], ["000-00-0000"], None, 5),
    (7, None, [None], ["000000000"], "", None),
]
EXPECTED_LINKAGE = [(2, [1], [7]), (3, [1, 2], [4, 4]), (4, [3], [4])]
EXPECTED_ENTITIES = [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 6), (7, 7)]


def register_views(spark, rows=ROWS) -> None:
    """Register the person records and two lookup tables as the temp views that the bundled jobs read."""
    names = [("Bob", "Robert"), ("Rob", "Robert"), ("Bill", "William")]
    terms = [("NORTH", "N"), ("STREET", "ST"), ("AVENUE", "AVE")]
    small_table(spark, rows, SCHEMA).createOrReplaceTempView("person")
    small_table(
        spark, names, "variant_name string, canonical_name string"
    ).createOrReplaceTempView("given_names")
    small_table(
        spark, terms, "long_form string, short_form string"
    ).createOrReplaceTempView("address_terms")
