"""The command line: refresh a store, repair master data, run a query or a stream."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortline import queries
from cohortline.plans.master_data.repair import store_repairs
from cohortline.plans.quality.ledger import record_findings
from cohortline.plans.refresh.audit import audit_results
from cohortline.plans.refresh.erasure import erase_participants
from cohortline.plans.refresh.incremental import (
    refresh_from_deliveries,
    refresh_incrementally,
)
from cohortline.plans.refresh.job import REFRESHED_TABLES, refresh
from cohortline.plans.refresh.release import publish_release
from cohortline.session import build_session
from cohortline.sources.database import Database, TableNames
from cohortline.sources.files import SharedPath
from cohortline.sources.schemas import INPUT_TABLES
from cohortline.sources.staging import load_delivery, read_staged_study
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.streaming import doses, monitoring, receipts, visits
from cohortline.streaming.uploads import run_available_now, read_uploads

# Job name -> (job function, streaming source tables, whether it also reads the static study).
STREAM_JOBS = {
    "timeline": (visits.maintain_timeline, ["submitted_visits"], True),
    "first-visits": (visits.track_first_visits, ["submitted_visits"], False),
    "new-doses": (doses.deduplicate_dose_reports, ["accrual_doses"], False),
    "latest-doses": (doses.track_latest_doses, ["accrual_doses"], False),
    "received-totals": (receipts.maintain_received_totals, ["vial_receipts"], True),
    "confirmed-vials": (receipts.confirm_vials, ["aliquots", "vial_receipts"], False),
    "test-positivity": (monitoring.track_test_positivity, ["test_reports"], False),
    "upload-sessions": (monitoring.detect_upload_sessions, ["biospecimens"], False),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortline").setLevel(logging.INFO)
    options.run(options)


def _run_load(options: Namespace) -> None:
    """Add a numbered delivery of some input tables to a staged study, for repeated runs."""
    spark = build_session()
    paths = {
        name: SharedPath(spark, f"{options.input}/{name}.parquet")
        for name in INPUT_TABLES
    }
    study = Study.read(spark, options.input)
    delivery = {
        name: study.table(name) for name, path in paths.items() if path.exists()
    }
    if not delivery:
        raise SystemExit(f"{options.input} holds no input table")
    load_delivery(delivery, Store(spark, options.staged), options.number)


def _run_refresh(options: Namespace) -> None:
    """Repair the master data, then rebuild and upsert the timeline and the sample table."""
    spark = build_session()
    _show(
        refresh(
            _load_study(spark, options), Store(spark, options.store), options.resume
        )
    )


def _run_repair(options: Namespace) -> None:
    """Repair offsets, anchors and cohorts only."""
    spark = build_session()
    change_log = store_repairs(_load_study(spark, options), Store(spark, options.store))
    _show(change_log.groupBy("table_name", "change_type").count())


def _run_increment(options: Namespace) -> None:
    """Update both stored results for the participants who have new rows."""
    spark = build_session()
    store = Store(spark, options.store)
    if options.staged:
        rebuilt = refresh_from_deliveries(Store(spark, options.staged), store)
    else:
        rebuilt = refresh_incrementally(_load_study(spark, options), store)
    print(f"rebuilt {rebuilt.count()} participants")


def _run_audit(options: Namespace) -> None:
    """List the stored result rows that are missing, outdated or without a visit; change nothing."""
    spark = build_session()
    audit_results(
        _load_study(spark, options), Store(spark, options.store)
    ).write.parquet(options.output)
    _show(spark.read.parquet(options.output).groupBy("table_name", "finding").count())


def _run_findings(options: Namespace) -> None:
    """Enter a numbered run's findings in the correction ledger, and write each site's open ones."""
    spark = build_session()
    ledger = record_findings(
        _load_study(spark, options), Store(spark, options.store), options.number
    )
    _show(ledger.groupBy("check_name", "status").count())


def _run_release(options: Namespace) -> None:
    """Publish a numbered, coded analysis table for outside researchers."""
    spark = build_session()
    stores = Store(spark, options.store), Store(spark, options.codes)
    release = publish_release(_load_study(spark, options), options.number, *stores)
    print(f"released {release.count()} rows")


def _run_erase(options: Namespace) -> None:
    """Copy a store without the participants who have withdrawn their consent."""
    spark = build_session()
    store = Store(spark, options.store)
    cleaned_store = Store(spark, options.cleaned)
    _show(
        erase_participants(store, spark.read.parquet(options.withdrawn), cleaned_store)
    )


def _run_export(options: Namespace) -> None:
    """Upsert the repaired master data and both results into existing database tables."""
    spark = build_session()
    store = Store(spark, options.store)
    database = _open_database(spark, options.database)
    for schema in REFRESHED_TABLES:
        print(schema.name, database.upsert(schema, store.table(schema).read()))


def _run_query(options: Namespace) -> None:
    """Run a ready-made query, and write its result or show its first rows."""
    query = getattr(queries, options.name)
    if options.store and "store_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} publishes no table; use --output for its result"
        )
    store_kwargs = {"store_dir": options.store} if options.store else {}
    result = query(build_session(), options.input, **store_kwargs)
    if not options.output:
        _show(result)
    elif options.format == "csv":
        string_df = result.select(
            [result[name].cast("string") for name in result.columns]
        )
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        string_df.write.csv(
            options.output, header=True, escape='"', **whitespace_options
        )
    else:
        result.write.format(options.format).save(options.output)


def _list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name in queries.__all__:
        print(f"{name:32}{getattr(queries, name).__doc__.splitlines()[0]}")


def _stream(options: Namespace) -> None:
    """Keep a stored table current from the uploads in <landing>/<table>/."""
    spark = build_session()
    job, tables, needs_study = STREAM_JOBS[options.job]
    streams = [
        read_uploads(spark, table, f"{options.landing}/{table}") for table in tables
    ]
    static_inputs = [_load_study(spark, options)] if needs_study else []
    writer = job(*streams, *static_inputs, Store(spark, options.store))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _load_study(spark: SparkSession, options: Namespace) -> Study:
    if options.input:
        return Study.read(spark, options.input)
    if options.staged:
        return read_staged_study(Store(spark, options.staged))
    if not options.database:
        raise SystemExit("this job needs --input, --staged or --database")
    return _open_database(spark, options.database).fetch_study()


def _open_database(spark: SparkSession, settings_file: str) -> Database:
    settings = json.loads(Path(settings_file).read_text(encoding="utf-8"))
    names = {
        table: TableNames(**entry) for table, entry in settings.pop("names", {}).items()
    }
    return Database(spark, names=names, **settings)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_store_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        source = subparser.add_mutually_exclusive_group(required=handler is not _stream)
        source.add_argument("--input", help="folder with the study's Parquet tables")
        source.add_argument(
            "--staged", help="folder into which deliveries have been loaded"
        )
        source.add_argument("--database", help="JSON file that describes a JDBC source")
        subparser.add_argument(
            "--store", required=True, help="folder of the published tables"
        )
        return subparser

    load = add_command("load", _run_load)
    load.add_argument("number", type=int)
    load.add_argument(
        "--input", required=True, help="folder with the delivered Parquet tables"
    )
    load.add_argument("--staged", required=True, help="folder of the staged study")

    add_store_command("refresh", _run_refresh).add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that a stopped run has stored",
    )
    add_store_command("repair", _run_repair)
    add_store_command("increment", _run_increment)
    add_store_command("findings", _run_findings).add_argument("number", type=int)
    add_store_command("audit", _run_audit).add_argument(
        "--output", required=True, help="new folder for the findings"
    )

    release = add_store_command("release", _run_release)
    release.add_argument("number", type=int)
    release.add_argument(
        "--codes", required=True, help="private folder of the subject codes"
    )

    stream = add_store_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which uploads arrive"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    erase = add_command("erase", _run_erase)
    erase.add_argument("--store", required=True, help="folder of the published tables")
    erase.add_argument(
        "--withdrawn", required=True, help="Parquet table with a participant_id"
    )
    erase.add_argument(
        "--cleaned", required=True, help="new folder for the cleaned store"
    )

    export = add_command("export", _run_export)
    export.add_argument("--store", required=True, help="folder of the published tables")
    export.add_argument(
        "--database", required=True, help="JSON file that describes the target"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=queries.__all__, metavar="name")
    query.add_argument(
        "--input", required=True, help="folder with the study's Parquet tables"
    )
    query.add_argument("--output", help="new folder for the result")
    query.add_argument("--store", help="folder for the tables that the query publishes")
    query.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )

    add_command("list", _list_queries)
    return parser
