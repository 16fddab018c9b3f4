"""Run record linkage jobs on Spark."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from linkframe.errors import JobError, LinkframeError
from linkframe.plans.blocking_job import run_blocking
from linkframe.plans.description import load_job, load_master_job
from linkframe.plans.feed_job import read_line_statuses, load_feed
from linkframe.plans.linkage_job import TABLES, run_linkage
from linkframe.plans.master_job import run_master_index
from linkframe.plans.private_job import (
    ROLES,
    with_source_keys,
    write_exchange,
    write_links,
)
from linkframe.plans.update_job import apply_changes
from linkframe.queries import get_all_queries
from linkframe.runtime.session import create_session
from linkframe.sources.tables import read_source, register_folder
from linkframe.stores.records import read_records
from linkframe.stores.store import Store
from linkframe.streaming.runner import stream_into_store

_STAGES = [
    "records",
    "standardized",
    "hashed_keys",
    "buckets",
    "related",
    "related_summary",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job or data errors exit with a message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        if "job" in options:
            options.job = load_job(options.job)
        spark = SparkSession.getActiveSession() or create_session(
            settings=dict(options.conf)
        )
        if options.tables:
            register_folder(spark, options.tables)
        options.run(spark, options)
    except LinkframeError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_block(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find records that share a blocking value and output the selected stage."""
    run = run_blocking(spark, options.job, quarantine_to=options.quarantine)
    _write_or_show(getattr(run, options.stage), options)


def _link(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run linkage and store the records, buckets, links and entities. Rerun to resume after a failure."""
    run_linkage(
        options.job,
        Store(spark, options.store, options.buckets),
        options.keep,
        options.stop_after,
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resolve entities across multiple sources and store their records and a master index."""
    run_master_index(load_master_job(options.sources), Store(spark, options.store))


def _run_encode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Encode a source with a shared secret for privacy-preserving record linkage."""
    try:
        secret = options.secret_file.read_text("utf-8").strip()
    except OSError as error:
        raise JobError(f"Cannot read the secret: {error}") from error
    run = run_blocking(spark, options.job, quarantine_to=options.quarantine)
    write_exchange(run, options.role, secret, options.exchange, options.ids)


def _run_link_encoded(spark: SparkSession, options: argparse.Namespace) -> None:
    """Link two encoded sources without access to their shared secret."""
    write_links(
        spark,
        options.probe,
        options.register,
        options.links,
        options.cap,
        options.min_similarity,
    )


def _run_identify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Output the links between encoded sources with one party's source keys."""
    _write_or_show(
        with_source_keys(spark.read.parquet(options.links), options.role, options.ids),
        options,
    )


def _run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a table of changes into the store of a linkage job."""
    apply_changes(
        options.job,
        Store(spark, options.store),
        spark.sql(options.changes),
        options.edited_at,
    )


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream Parquet change files from a directory and merge them into the store of a linkage job."""
    schema = (
        read_source(spark, options.job.source).schema.toDDL()
        + ", change_id bigint, deleted boolean"
    )
    stream_into_store(
        spark.readStream.schema(schema).parquet(options.inbox),
        options.store,
        lambda store, changes: apply_changes(
            options.job, store, changes, options.edited_at
        ),
        **({"processingTime": options.every} if options.every else {}),
    ).awaitTermination()


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load JSON lines into a store, quarantine invalid lines, and show line counts by status."""
    store = Store(spark, options.store)
    load_feed(store, spark.sql(options.lines), options.schema, options.id_field)
    read_line_statuses(store).groupBy("status").count().show()


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a table from a store."""
    store = Store(spark, options.store)
    _write_or_show(
        (
            read_records(store)
            if options.table == "records"
            else store.read(options.table)
        ),
        options,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over the tables of a client register."""
    _write_or_show(get_all_queries()[options.name](spark, options.folder), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    tables, job, store, edits, output, quarantine, party = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    tables.add_argument(
        "--tables",
        help="a folder of <name>.parquet tables to offer to SQL beside the catalog's",
    )
    job.add_argument("job", help="a TOML job description")
    store.add_argument("--store", required=True, help="the store's folder")
    edits.add_argument(
        "--edited-at",
        default="updated_at",
        help="the column that orders a record's versions",
    )
    output.add_argument(
        "--output",
        help="a new folder for the rows as Parquet; without it the first rows are shown",
    )
    quarantine.add_argument(
        "--quarantine",
        help="a new folder for the rows that the job sets aside for a null in the key",
    )
    party.add_argument(
        "--role",
        required=True,
        choices=ROLES,
        help="only the register counts towards the cap",
    )
    party.add_argument(
        "--ids",
        required=True,
        help="the folder with the key of each opaque id; never hand it over",
    )

    parser = argparse.ArgumentParser(prog="linkframe", description=__doc__)
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        help="a Spark setting's key and value",
    )
    parser.set_defaults(tables=None)
    subparsers = parser.add_subparsers(title="commands", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    block = add_command("block", _run_block, job, tables, output, quarantine)
    block.add_argument("--stage", choices=_STAGES, default="related_summary")
    link = add_command("link", _link, job, tables, store)
    link.add_argument(
        "--keep", nargs="+", choices=TABLES, default=TABLES, help="the tables to store"
    )
    link.add_argument(
        "--stop-after",
        choices=TABLES,
        help="save the progress and stop after this table",
    )
    link.add_argument(
        "--buckets",
        type=int,
        help="the fewest files per stored table; one per core by default",
    )
    add_command("index", _index, tables, store).add_argument(
        "sources", help="a TOML job description with several sources"
    )
    encode = add_command("encode", _run_encode, job, tables, party, quarantine)
    encode.add_argument(
        "--secret-file",
        required=True,
        type=Path,
        help="a local file with both parties' secret",
    )
    encode.add_argument(
        "--exchange", required=True, help="a new folder for the table to hand over"
    )
    link_encoded = add_command("link-encoded", _run_link_encoded)
    for role in ROLES:
        link_encoded.add_argument(
            role, help=f"the folder with the exchange table of the {role}"
        )
    link_encoded.add_argument(
        "--links", required=True, help="a new folder for the links"
    )
    link_encoded.add_argument(
        "--cap",
        type=int,
        default=100,
        help="the most register records that a key may have",
    )
    link_encoded.add_argument(
        "--min-similarity",
        type=float,
        default=0.7,
        help="the least Dice similarity of a link",
    )
    add_command("identify", _run_identify, party, output).add_argument(
        "links", help="the folder that link-encoded wrote"
    )
    update = add_command("update", _run_update, job, tables, store, edits)
    update.add_argument(
        "--changes",
        required=True,
        help="SQL for the source's columns, change_id and deleted",
    )
    follow = add_command("follow", _run_follow, job, tables, store, edits)
    follow.add_argument(
        "--inbox",
        required=True,
        help="where files with the columns of update --changes arrive",
    )
    follow.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; else stop once caught up",
    )
    feed = add_command("feed", _feed, tables, store)
    feed.add_argument(
        "--lines", required=True, help="SQL for line_id, file_name and raw_line"
    )
    feed.add_argument(
        "--schema",
        required=True,
        help="the fields of a line, such as 'id bigint, name string'",
    )
    feed.add_argument(
        "--id-field", required=True, help="the field that identifies a record"
    )
    add_command("export", _run_export, store, output).add_argument("table")
    query = add_command("query", _run_query, output)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("folder", help="the folder with the register's tables")
    return parser
