"""The command line: one subcommand per job."""

import argparse
import csv
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyhouse import schemas
from tallyhouse.datasets import (
    CENTRAL,
    CENTRAL_STOCK,
    DATASETS,
    FACILITY_STOCK,
    STANDALONE,
    is_central,
)
from tallyhouse.functions.periods import RELATIVE_WINDOWS, relative_periods
from tallyhouse.operators.accounts import LOAD_RECONCILIATION, LoadMismatch
from tallyhouse.operators.routing import Lookups
from tallyhouse.plans import (
    dashboard_refresh,
    dashboard_upkeep,
    extract,
    facility_sync,
    isolation,
    month_end,
    pull_reload,
    reassign,
    recoding,
    reconcile,
    repair,
    report_load,
)
from tallyhouse.plans.importing import IMPORTABLE_TABLES, import_tables
from tallyhouse.plans.provenance import adopt_programme, read_items, read_programme
from tallyhouse.plans.publish import publish_to_database
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.programme import PATIENTS, Programme
from tallyhouse.queries.catalog import all_queries
from tallyhouse.queries.inputs import Tables
from tallyhouse.session import build_session
from tallyhouse.sources import api, large_payloads, payloads
from tallyhouse.sources.bucketed import BUCKET_ROWS, write_bucketed
from tallyhouse.sources.database import Database
from tallyhouse.sources.servers import LiveServers
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.streaming import activity, alerts, ingest, reports
from tallyhouse.streaming.runner import read_landing

# The environment variables that hold passwords.
SOURCE_PASSWORD_ENV_VAR = "TALLYHOUSE_SOURCE_PASSWORD"
DATABASE_PASSWORD_ENV_VAR = "TALLYHOUSE_DATABASE_PASSWORD"

_SYNCS = {
    CENTRAL: facility_sync.sync_central_sites,
    STANDALONE: facility_sync.sync_standalone_sites,
    "all": recoding.sync_and_merge_recoded,
}
# Each stream job with the table that lands for it, and the lookup that it takes.
_STREAMS = {
    "ingest": (ingest.ingest_payloads, schemas.API_PAYLOADS, "category_map"),
    "standalone-sites": (ingest.keep_standalone_sites, schemas.API_PAYLOADS, None),
    "latest-cells": (ingest.keep_latest_cells, schemas.DATA_VALUES, "category_map"),
    "stock-reports": (reports.keep_stock_reports, schemas.DATA_VALUES, "live_lookups"),
    "central-patients": (
        reports.keep_central_patients,
        schemas.DATA_VALUES,
        "live_lookups",
    ),
    "stockout-alerts": (
        alerts.raise_stockout_alerts,
        schemas.DATA_VALUES,
        "category_map",
    ),
    "entry-counts": (activity.keep_entry_counts, schemas.DATA_VALUES, None),
    "entry-sessions": (activity.keep_entry_sessions, schemas.DATA_VALUES, None),
    "report-pairs": (activity.keep_report_pairs, schemas.DATA_VALUES, None),
}
_PLAIN_TABLES = (
    schemas.FACILITY,
    schemas.STORED_LOGS,
    schemas.UNREADABLE_RESPONSES,
    schemas.STORED_DASHBOARDS,
    schemas.NATIONAL_STOCK,
    schemas.STORED_PROCUREMENT,
    schemas.PROCUREMENT_ITEMS,
    LOAD_RECONCILIATION,
    extract.RESPONSES,
    extract.LANDED_VALUES,
    isolation.VALUE_REQUESTS,
    recoding.FORMER_CODES,
    pull_reload.PULLED_RESPONSES,
    pull_reload.UNANSWERED_REQUESTS,
    reassign.ALTERED_REPORTS,
    reassign.HELD_SUBMISSIONS,
    *repair.QUARANTINE_TABLES.values(),
    ingest.INGESTED_CELLS,
    ingest.LATEST_CELLS,
    alerts.STOCKOUT_ALERTS,
    activity.ENTRY_COUNTS,
    activity.ENTRY_SESSIONS,
    activity.REPORT_PAIRS,
)
_EXPORTS: dict[str, Callable[[Store], DataFrame]] = {
    **{
        table.name: partial(reports.with_revisions, table=table)
        for table in reports.PENDING_TABLES
    },
    **{table.name: partial(Store.read, table=table) for table in _PLAIN_TABLES},
    schemas.STORED_PATIENT_ITEMS.name: lambda store: read_items(
        Snapshot(store), PATIENTS
    ),
    reports.CENTRAL_PATIENT_TOTALS.name: reports.central_patient_totals,
}


@dataclass(frozen=True)
class Run:
    """One invocation. The docstrings of its commands are their help texts."""

    spark: SparkSession
    options: argparse.Namespace

    def store(self) -> Store:
        if self.options.store is None:
            raise SystemExit("name the store with --store")
        return Store(self.spark, self.options.store)

    def filed_store(self) -> Store:
        """The store, once the stock stream's revisions have moved into its report tables."""
        store = self.store()
        store.apply(reports.file_revisions)
        return store

    def tables(self) -> Tables:
        return Tables(self.spark, self.options.data)

    def category_map(self) -> DataFrame:
        return self.tables()["category_map"]

    def programme(self) -> Programme:
        return read_programme(Snapshot(self.store()))

    def datasets(self) -> list[str]:
        """Those that the command names, or else all that the store knows."""
        return self.options.datasets or self.programme().datasets()

    def lookups(self) -> Lookups:
        facility = self.store().read(schemas.FACILITY)
        if facility.isEmpty():
            raise SystemExit("the store has no facilities yet; run init or sync first")
        categories, elements = self.tables().each("category_map", "element_map")
        return Lookups.prepare(categories, facility, elements, self.programme())

    def live_lookups(self) -> reports.LookupSource:
        return reports.make_snapshot_lookups(
            *self.tables().each("category_map", "element_map")
        )

    def servers(self, datasets: Sequence[str]) -> LiveServers:
        """The servers in the source settings, numbered from 1, which must know ``datasets``."""
        settings = json.loads(Path(self.options.source).read_text())
        ids = api.SourceIds(
            **settings["ids"], paths=api.RequestPaths(**settings.get("paths", {}))
        )
        if unknown := sorted(set(datasets) - set(ids.datasets)):
            raise SystemExit(f"the source settings have no id for {', '.join(unknown)}")
        urls = (
            [settings["url"]] if isinstance(settings["url"], str) else settings["url"]
        )
        login = settings["user"], _read_secret(SOURCE_PASSWORD_ENV_VAR)
        patience = {
            name: settings[name] for name in ("timeout", "attempts") if name in settings
        }
        sources = (api.HttpSource(url, *login, **patience) for url in urls)
        return LiveServers(
            dict(enumerate(sources, start=1)), ids, self.options.connections
        )

    def responses(self) -> DataFrame:
        if self.options.pull is None:
            return self.tables()["api_payloads"]
        landed = extract.read_responses(self.store(), self.options.pull)
        if landed.isEmpty():
            raise SystemExit(f"the store holds no pull named {self.options.pull!r}")
        return landed

    def values(self) -> DataFrame:
        """The values of a pull, those that the store has extracted, or the input table's."""
        if self.options.extracted:
            return (
                self.store()
                .read(extract.LANDED_VALUES)
                .dropna(subset=["org_unit", "element"])
            )
        if self.options.pull is None:
            return self.tables()["data_values"]
        sieve = Sieve()
        values = payloads.scan_loadable_values(self.responses(), sieve.scan)
        self.store().apply(sieve.quarantine)
        return values

    def deliver(self, rows: DataFrame) -> None:
        """Write all rows as Parquet, or print them as CSV one partition at a time."""
        if self.options.output is not None:
            rows.write.parquet(self.options.output)
        elif self.options.preview is not None:
            rows.show(self.options.preview, truncate=False)
        else:
            printer = csv.writer(sys.stdout, lineterminator="\n")
            printer.writerow(rows.columns)
            printer.writerows(rows.toLocalIterator())

    def init(self) -> None:
        """Start a store from existing facilities, reports, dashboards and procurement tables."""
        store, tables = self.store(), self.tables()
        if Snapshot(store).folders_of(schemas.FACILITY):
            raise SystemExit(f"{store.root} is in use already")
        repaired = repair.REPAIRABLE_TABLES if self.options.repair else ()
        if repaired:
            repair.repair_reports(store, {name: tables[name] for name in repaired})
        import_tables(
            store,
            {name: tables[name] for name in IMPORTABLE_TABLES if name not in repaired},
        )

    def configure(self) -> None:
        """Add measures and datasets to those that the store's loads take, and print them all."""
        options = self.options
        settings = (
            json.loads(Path(options.settings).read_text()) if options.settings else {}
        )
        programme = self.programme().extended_by(Programme.from_settings(settings))
        if options.data:
            programme = programme.with_categories(self.category_map())
        print(
            json.dumps(
                self.store().apply(adopt_programme, programme).settings(), indent=2
            )
        )

    def bucket(self) -> None:
        """Copy the input tables into a folder in which queries join them without a shuffle."""
        tables = {table: self.tables()[table.name] for table in schemas.INPUT_TABLES}
        written = write_bucketed(
            self.spark, tables, self.options.target, self.options.bucket_rows
        )
        print(
            "bucketed:", ", ".join(name for name, buckets in written.items() if buckets)
        )

    def pull(self) -> None:
        """Fetch lists, metadata and reported values from the source system."""
        options = self.options
        servers = self.servers(options.datasets)
        pull = extract.Pull(self.store(), servers, options.pull or str(options.as_of))
        what = (
            options.datasets or list(servers.dataset_ids),
            options.window,
            options.as_of,
        )
        failed = extract.fetch_live_api(pull, *what, options.contents)
        if count := failed.count():
            raise SystemExit(
                f"{count} requests got no usable answer; run the same pull again"
            )

    def extract(self) -> None:
        """Land one dataset's values for the stored facilities, singling out refused ones."""
        options, store = self.options, self.store()
        if is_central(options.dataset):
            raise SystemExit(
                "central datasets are asked for by supply group; use pull or reload"
            )
        servers = self.servers([options.dataset])
        pull = extract.Pull(store, servers, options.pull or str(options.as_of))
        on_every_server = explode(lit(list(servers.sources)).cast("array<bigint>"))
        units = store.read(schemas.FACILITY).select(
            on_every_server.alias("server_id"), col("org_unit").alias("source_id")
        )
        what = options.dataset, options.window, options.as_of
        self.deliver(unlanded := isolation.isolate_refused_ids(pull, units, *what))
        if not unlanded.filter(col("outcome") == isolation.FAILED).isEmpty():
            raise SystemExit(
                "some requests got no usable answer; run the same extract again"
            )

    def reload(self) -> None:
        """Fetch one dataset month by month from every server, and reload each complete month."""
        options = self.options
        servers = self.servers([options.dataset])
        what = self.lookups(), options.dataset, options.window, options.as_of
        unanswered = pull_reload.pull_and_reload(self.filed_store(), servers, *what)
        if withheld := sorted(
            unanswered.select("period", "server_id").distinct().collect()
        ):
            months = ", ".join(
                f"{period} of server {server}" for period, server in withheld
            )
            raise SystemExit(f"withheld {months}; export unanswered_requests says why")

    def catalog(self) -> None:
        """List the source's counties, subcounties, facilities, datasets or supply groups."""
        self.deliver(
            payloads.list_catalogs(
                self.responses(), self.options.catalogs, Sieve().scan
            )
        )

    def unpack(self) -> None:
        """List the entries of saved responses of any size, each parsed by many tasks."""
        what = self.options.files, self.options.array, self.options.fields
        entries, files = large_payloads.scan_files(self.spark, *what)
        self.deliver(entries)
        if broken := files.filter("NOT readable").first():
            raise SystemExit(
                f"unreadable files, such as {broken.response}, gave nothing"
            )

    def sync(self) -> None:
        """Merge central or standalone sites into the facility table; "all" follows new codes."""
        _SYNCS[self.options.sites](self.store(), self.responses())

    def reassign(self) -> None:
        """Run both syncs, and correct the loaded reports from the cells that they were made of."""
        store = self.filed_store()
        reassign.sync_and_reassign(store, self.responses())
        if held := store.read(reassign.HELD_SUBMISSIONS).count():
            print(
                f"{held} submissions stay where they were; export held_submissions lists them"
            )

    def load(self) -> None:
        """Load one dataset's recent months from raw responses."""
        what = self.options.dataset, self.options.window, self.options.as_of
        report_load.run_monthly_load(
            self.filed_store(), self.responses(), self.lookups(), *what
        )

    def backfill(self) -> None:
        """Reload past months from landed values or a pull, skipping those that are up to date."""
        what = self.datasets(), self.options.window, self.options.as_of
        inputs = self.values(), self.lookups()
        months = report_load.resume_backfill(self.filed_store(), *inputs, *what)
        print(
            "reloaded:",
            ", ".join(map(str, months)) or "nothing; all months were finished",
        )

    def reconcile(self) -> None:
        """Load past months only if every landed record is accounted for, and keep the account."""
        periods = relative_periods(self.options.window, self.options.as_of)
        inputs = self.values(), self.lookups(), self.datasets(), periods
        reconcile.reconcile_load(self.filed_store(), *inputs)

    def dashboards(self) -> None:
        """Carry the loads since the last run through to the dashboards; the first builds them."""
        store = self.filed_store()
        if not dashboard_upkeep.is_incremental_enabled(Snapshot(store)):
            dashboard_upkeep.enable_incremental_updates(store)
        months = dashboard_upkeep.update_dashboards(store)
        print(
            "updated:", ", ".join(map(str, months)) or "nothing; all months are current"
        )

    def refresh(self) -> None:
        """Refresh one month of the dashboards and the procurement tables."""
        dashboard_refresh.refresh_dashboards(self.filed_store(), self.options.month)

    def close(self) -> None:
        """Sync facilities, load all datasets for last month and refresh its dashboards."""
        maps = self.tables().each("category_map", "element_map")
        inputs = self.filed_store(), self.responses(), *maps
        stages = month_end.month_end_close(
            *inputs, self.options.as_of, run_name=self.options.pull
        )
        print("ran:", ", ".join(stages) or "nothing; all stages were finished")

    def publish(self) -> None:
        """Sync facilities and load recent months into a database. Rejects go to the store."""
        options = self.options
        responses = self.responses()
        login = options.user and {
            "user": options.user,
            "password": _read_secret(DATABASE_PASSWORD_ENV_VAR),
        }
        database = Database(self.spark, options.jdbc, login)
        what = self.datasets(), options.window, options.as_of
        publish_to_database(database, self.store(), responses, None, *what)

    def stream(self) -> None:
        """Run a stream job over the Parquet files that land in a folder."""
        job, table, lookup = _STREAMS[self.options.job]
        landed = read_landing(self.spark, self.options.landing, table)
        lookups = [getattr(self, lookup)()] if lookup else []
        job(landed, self.store(), *lookups, every=self.options.every).awaitTermination()
        self.filed_store()

    def export(self) -> None:
        """Print a store table as it stands, or copy it to plain Parquet."""
        self.deliver(_EXPORTS[self.options.table](self.store()))

    def query(self) -> None:
        """Run one of the named queries over the input tables."""
        self.deliver(all_queries()[self.options.name](self.spark, self.options.data))


def _read_secret(variable: str) -> str:
    if variable not in os.environ:
        raise SystemExit(f"put the password into the environment variable {variable}")
    return os.environ[variable]


def _dataset(name: str) -> str:
    is_central(name)
    return name


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Monthly commodity reporting."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--store": {"required": True, "help": "the store's folder"},
        "--data": {"required": True, "help": "the folder of input tables"},
        "--pull": {
            "help": "the name of a pull in the store, to read instead of the input tables"
        },
        "--source": {
            "required": True,
            "help": "a JSON file with url, user, ids and any paths",
        },
        "--connections": {"type": int, "default": api.DEFAULT_CONNECTIONS},
        "--dataset": {
            "type": _dataset,
            "default": CENTRAL_STOCK,
            "help": ", ".join(DATASETS),
        },
        "--datasets": {
            "nargs": "+",
            "type": _dataset,
            "default": (),
            "help": "default: all",
        },
        "--extracted": {
            "action": "store_true",
            "help": "read the values that extract has landed",
        },
        "--window": {"choices": list(RELATIVE_WINDOWS), "default": "LAST_MONTH"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "metavar": "YYYY-MM-DD",
        },
        "--output": {
            "help": "a new folder for the result as Parquet; default: print it all"
        },
        "--preview": {
            "type": int,
            "metavar": "ROWS",
            "help": "show only so many rows, as a table",
        },
    }

    def command(action: Callable[[Run], None], *flags: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for flag in flags:
            own.add_argument(flag, **shared[flag])
        return own

    from_responses = ("--store", "--data", "--pull")
    months = ("--window", "--as-of")
    init = command(Run.init, "--store", "--data")
    init.add_argument(
        "--repair", action="store_true", help="set repeated and detached rows aside"
    )
    configure = command(Run.configure, "--store")
    configure.add_argument("--settings", help="a JSON file with measures and families")
    configure.add_argument(
        "--data", help="input tables whose other categories become numbers"
    )
    bucket = command(Run.bucket, "--data")
    bucket.add_argument(
        "target", help="a new folder, to be passed as --data from then on"
    )
    bucket.add_argument("--bucket-rows", type=int, default=BUCKET_ROWS)
    pull = command(
        Run.pull, "--store", "--source", "--connections", "--datasets", *months
    )
    pull.add_argument("--pull", help="the pull's name; default: the as-of date")
    pull.add_argument(
        "--contents",
        nargs="+",
        choices=extract.CONTENT_KINDS,
        default=extract.CONTENT_KINDS,
    )
    from_source = ("--store", "--source", "--connections", "--dataset", *months)
    extraction = command(Run.extract, *from_source, "--output", "--preview")
    extraction.set_defaults(dataset=FACILITY_STOCK)
    extraction.add_argument(
        "--pull", help="the extract's name; default: the as-of date"
    )
    command(Run.reload, *from_source, "--data")
    catalog = command(Run.catalog, "--data", "--pull", "--output", "--preview")
    catalog.add_argument("--store", help="the folder of the store that holds the pull")
    catalog.add_argument("catalogs", nargs="+", choices=list(payloads.CATALOGS))
    unpack = command(Run.unpack, "--output", "--preview")
    unpack.add_argument("files", help="JSON files, such as 'saved/*.json'")
    unpack.add_argument(
        "--array", default=payloads.UNITS_ARRAY, help="the member with the entries"
    )
    unpack.add_argument("--fields", nargs="+", default=["id", "name"])
    command(Run.sync, *from_responses).add_argument("sites", choices=list(_SYNCS))
    command(Run.reassign, *from_responses)
    command(Run.load, *from_responses, "--dataset", *months)
    backfill = command(
        Run.backfill, *from_responses, "--extracted", "--datasets", *months
    )
    backfill.set_defaults(window="LAST_12_MONTHS")
    command(Run.reconcile, *from_responses, "--extracted", "--datasets", *months)
    command(Run.dashboards, "--store")
    command(Run.refresh, "--store").add_argument("month", type=_month, help="YYYY-MM")
    command(Run.close, *from_responses, "--as-of")
    publish = command(Run.publish, *from_responses, "--datasets", *months)
    publish.add_argument("--jdbc", required=True, help="the database's JDBC URL")
    publish.add_argument(
        "--user", help=f"a login, whose password is in {DATABASE_PASSWORD_ENV_VAR}"
    )
    stream = command(Run.stream, "--store", "--data")
    stream.add_argument("job", choices=list(_STREAMS))
    stream.add_argument("--landing", required=True, help="the folder to watch")
    stream.add_argument(
        "--every", help='such as "5 minutes"; default: stop once caught up'
    )
    export = command(Run.export, "--store", "--output", "--preview")
    export.add_argument("table", choices=list(_EXPORTS))
    query = command(Run.query, "--data", "--output", "--preview")
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(Run(spark, options))
    except LoadMismatch as mismatch:
        raise SystemExit(str(mismatch)) from None
