"""Test each query against its brute-force reference implementation and, where available, its SQL equivalent."""

from __future__ import annotations

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from linkframe.queries import get_all_queries, sql
from linkframe.sources.tables import SCHEMAS
from tests.support import laws, made_up
from tests.support.expected import ExpectedResults
from tests.support.model import get_metaphone_encoder
from tests.support.rows import assert_same_rows, arrow_to_sorted_rows

QUERIES = get_all_queries()
COLUMNS = tomllib.loads(
    (Path(__file__).parent / "support" / "columns.toml").read_text()
)

# The synthetic tables are too small to verify the accuracy of approximate queries and learned models.
LARGE_SAMPLE_QUERIES = [
    "approx_candidate_count",
    "approx_distinct_values",
    "approx_hot_keys",
    "approx_similar_names",
    "learned_entity_clusters",
    "learned_match_classifier",
    "private_linkage_job",
    "review_sample",
]

# Reports with a fixed set of rows, plus one of each kind of job that iterates or writes output.
EMPTY_INPUT_QUERIES = [
    "active_review_selection",
    "approx_candidate_count",
    "attribute_profile",
    "cap_sweep",
    "entity_address_history",
    "entity_link_paths",
    "learned_match_weights",
    "learned_weights_unlabelled",
    "master_index_job",
    "organization_linkage_job",
    "private_linkage_job",
    "stream_record_store",
    "threshold_sweep",
]

CASES = [
    *(("made_up", name) for name in QUERIES),
    *(("sample", name) for name in LARGE_SAMPLE_QUERIES),
    *(("empty", name) for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, data_folder):
    return {
        "made_up": made_up.write_tables(
            tmp_path_factory.mktemp("made_up"), made_up.RegisterGenerator().tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
        "sample": str(data_folder / "sf0.01"),
    }


@pytest.fixture(scope="module")
def expected(spark, folders):
    return {
        dataset: ExpectedResults(folder, get_metaphone_encoder(spark))
        for dataset, folder in folders.items()
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected query. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(dataset, name):
        return QUERIES[name](spark.newSession(), folders[dataset]).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["tables"], params["name"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in sorted(cases, key=lambda case: "stream" not in case[1])
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_brute_force_reference(results, expected, tables, name):
    rows = arrow_to_sorted_rows(results[tables, name].result())
    assert rows or tables == "empty"
    if hasattr(laws, name):
        getattr(laws, name)(expected[tables], rows)
    else:
        assert_same_rows(rows, getattr(expected[tables], name)())


@pytest.mark.parametrize(
    ("tables", "name"), [("made_up", name) for name in sql.names()]
)
def test_query_matches_sql_reference(results, folders, tables, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folders[tables]}/{table}.parquet").create_view(table)
        sql_result = conn.sql(sql.render_statement(name)).to_arrow_table()
    spark_result = results[tables, name].result()
    assert spark_result.column_names == sql_result.column_names
    assert_same_rows(
        arrow_to_sorted_rows(spark_result), arrow_to_sorted_rows(sql_result)
    )


@pytest.mark.parametrize(("tables", "name"), [("made_up", name) for name in QUERIES])
def test_query_has_expected_schema(results, tables, name):
    schema = from_arrow_schema(results[tables, name].result().schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == COLUMNS[name]
    )
