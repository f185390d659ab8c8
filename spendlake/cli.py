"""Load public expense and tender records, keep them current, and report on them."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendlake.documents import drift
from spendlake.errors import SpendlakeError
from spendlake.layouts import ENCODINGS, EXPENSES, FIELD_TYPES, LAYOUTS, TENDERS, Layout
from spendlake.metrics.recorder import MetricsRecorder
from spendlake.metrics.reports import stage_report
from spendlake.metrics.resources import ResourceRecorder
from spendlake.model import STUDY_PERIOD, Period
from spendlake.normalize import column_matching
from spendlake.operators.digest_tree import differences_by_digests
from spendlake.plans import end_to_end, migration, republication, screening, summaries
from spendlake.plans.database_load import load_database
from spendlake.plans.rekeying import BudgetKeyMigration
from spendlake.plans.relational_load import RelationalLoad
from spendlake.plans.reprocessing import Reprocessing
from spendlake.plans.warehouse import Warehouse
from spendlake.quality.dependency_discovery import discover_dependencies
from spendlake.session import build_session
from spendlake.sources.dataset import received_schema
from spendlake.sources.document_database import DocumentDatabase
from spendlake.sources.loose_files import (
    LooseSource,
    parse_positional_records,
    read_small_files,
)
from spendlake.sources.relational_database import RelationalDatabase
from spendlake.sources.stored_table import StoredTable
from spendlake.streaming.csv_ingest import CsvIngest

QUERY_PACKAGES = (
    "plans",
    "sources",
    "normalize",
    "quality",
    "documents",
    "metrics",
    "reports",
    "networks",
    "learning",
    "streaming",
)

Arguments = argparse.Namespace


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    modules = [
        import_module(f"spendlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV files into the ten entity tables, or resume a load that stopped."""
    warehouse = Warehouse(spark, args.target)
    recorder = _create_recorder(spark, args)
    layouts = _build_layouts(args)
    loose = [
        LooseSource(path, layouts[EXPENSES.name].with_dialect(encoding=encoding))
        for encoding, path in args.loose
    ]
    options = {
        "max_rejected": args.max_rejected,
        "keep_other_years": args.merge,
        "allow_empty": args.allow_empty,
    }
    RelationalLoad(
        _input_paths(args),
        warehouse,
        args.period,
        recorder,
        layouts,
        loose=loose,
        **options,
    ).run()
    return summaries.yearly_summary(warehouse.scan()).orderBy("entity", "ano")


def reprocess(spark: SparkSession, args: Arguments) -> DataFrame:
    """Repair the expense records that the last load rejected for their year or municipality, and merge them."""
    job = Reprocessing(RelationalLoad({}, Warehouse(spark, args.target), args.period))
    job.run()
    return job.summary().orderBy("cod_ug", "ano")


def load_years(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the years of a republished extract (typed Parquet), and merge the dimensions."""
    warehouse = Warehouse(spark, args.target)
    extract = spark.read.schema(received_schema(LAYOUTS[args.category])).parquet(
        args.source
    )
    republication.load_years(warehouse, {args.category: extract}, args.period)
    return summaries.yearly_summary(warehouse.scan()).orderBy("entity", "ano")


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the entity tables in a catalog database, with statistics. Later loads keep it current."""
    return summaries.catalog_summary(
        Warehouse(spark, args.source).publish(args.database)
    )


def colocate(spark: SparkSession, args: Arguments) -> None:
    """Copy commitments and tenders into the same buckets, where they join without a shuffle. Later loads renew it."""
    Warehouse(spark, args.source).colocate(args.target)


def change_keys(spark: SparkSession, args: Arguments) -> DataFrame:
    """Make programmes and actions local to each municipality, from the loaded expense records (typed Parquet)."""
    change = BudgetKeyMigration(Warehouse(spark, args.target), args.period)
    change.apply(spark.read.schema(EXPENSES.schema).parquet(args.source))
    return change.summary()


def match_columns(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tell which expense field each column of some small files holds, having learnt from known ones (typed Parquet)."""
    layout = EXPENSES.with_dialect(separator=args.separator)
    records = parse_positional_records(
        read_small_files(spark, args.files, args.encoding), layout.dialect
    )
    traits = column_matching.fit_feature_weights(
        spark.read.schema(layout.schema).parquet(args.known), layout
    )
    matched = column_matching.match_columns(
        column_matching.record_cells(records), traits, layout
    )
    return matched.orderBy("source", "position")


def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the rows that one Parquet table has lost or gained against another, nearly equal one."""
    return differences_by_digests(
        spark.read.parquet(args.source), spark.read.parquet(args.target)
    )


def dependencies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the minimal rules by which some of the given columns of a Parquet table determine another."""
    found = discover_dependencies(
        spark.read.parquet(args.source), args.columns, args.max_left, args.percent
    )
    return found.orderBy("dependency")


def document_drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the paths that were added, removed or retyped between two editions of a JSON Lines collection."""
    profile = drift.profile_json_paths(
        drift.read_document_versions(spark, {"old": args.old, "new": args.new})
    )
    return drift.detect_schema_drift(profile, "old", "new").orderBy("path")


def account(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count what a load would reject, cut, collapse and keep."""
    return screening.count_records_by_outcome(
        spark, _input_paths(args), args.period, _build_layouts(args)
    ).orderBy("categoria", "fate")


def migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Migrate the entity tables, from a warehouse folder or a JDBC URL, to JSON Lines collections."""
    from_database = args.source.startswith("jdbc:")
    source = (
        _create_database(spark, args.source, args)
        if from_database
        else Warehouse(spark, args.source)
    )
    collections = migration.migrate(
        source.scan(), args.target, compression=args.compression
    )
    return summaries.collection_summary(collections).orderBy("collection")


def run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load, migrate and report in one go."""
    return end_to_end.load_migrate_report(
        spark, _input_paths(args), args.target, args.period, _build_layouts(args)
    )


def to_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the entity tables to the empty relational database at a JDBC URL."""
    return load_database(
        Warehouse(spark, args.source).scan(), _create_database(spark, args.target, args)
    ).orderBy("entity")


def to_document_database(spark: SparkSession, args: Arguments) -> None:
    """Send migrated collections to the document database at a URI."""
    migration.load_document_database(
        spark, args.source, DocumentDatabase(args.target, args.database)
    )


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage the expense CSV files that have arrived in a folder since the last call."""
    job = CsvIngest(
        spark,
        args.source,
        args.target,
        args.period,
        _build_layouts(args)[EXPENSES.name],
    )
    job.catch_up()
    return job.per_file().orderBy("arquivo")


def metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report on a metrics table that loads have written."""
    return stage_report(StoredTable.open(spark, args.table).read()).orderBy(
        "started_at", ascending=False
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a dataset folder."""
    return discover_queries()[args.name](spark, args.dataset)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *positionals: str, has_period: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        if has_period:
            added.add_argument(
                "--period",
                type=Period.parse,
                default=STUDY_PERIOD,
                help="FIRST-LAST year",
            )
        if action in (load, account, run_all, ingest):
            _add_layout_options(added)
        added.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of printing",
        )
        return added

    loading = command(load, "expenses", "tenders", "target", has_period=True)
    loading.add_argument(
        "--metrics", help="append each stage's measurements to the table in this folder"
    )
    loading.add_argument(
        "--resources",
        help="with --metrics, append each stage's use of resources to this table",
    )
    loading.add_argument(
        "--loose",
        action="append",
        default=[],
        nargs=2,
        metavar=("ENCODING", "FOLDER"),
        help="add small expense files",
    )
    loading.add_argument(
        "--allow-empty",
        action="store_true",
        help="replace filled tables even with no records",
    )
    loading.add_argument(
        "--max-rejected",
        type=float,
        default=1.0,
        help="stop if over this share is rejected",
    )
    loading.add_argument(
        "--merge",
        action="store_true",
        help="keep the stored years that the files do not supply",
    )
    command(reprocess, "target", has_period=True)
    republishing = command(load_years, "source", "target", has_period=True)
    republishing.add_argument("--category", choices=LAYOUTS, default=EXPENSES.name)
    command(publish, "source", "database")
    command(colocate, "source", "target")
    command(change_keys, "source", "target", has_period=True)
    matching = command(match_columns, "known", "files")
    matching.add_argument("--encoding", choices=ENCODINGS)
    matching.add_argument("--separator", default=EXPENSES.dialect.separator)
    command(reconcile, "source", "target")
    discovering = command(dependencies, "source")
    discovering.add_argument("columns", nargs="+")
    discovering.add_argument(
        "--max-left", type=int, default=3, help="the most columns on the left of a rule"
    )
    discovering.add_argument(
        "--percent",
        type=float,
        default=5,
        help="how many records in a hundred may deviate",
    )
    command(document_drift, "old", "new")
    command(account, "expenses", "tenders", has_period=True)
    command(run_all, "expenses", "tenders", "target", has_period=True)
    migrating = command(migrate, "source", "target")
    migrating.add_argument(
        "--compression", help="a codec for the JSON Lines files, such as gzip"
    )
    for copying in (migrating, command(to_database, "source", "target")):
        copying.add_argument(
            "--properties",
            type=Path,
            help="a JSON file with JDBC properties such as the password",
        )
        copying.add_argument(
            "--connections", type=int, default=RelationalDatabase.connections
        )
    command(to_document_database, "source", "target", "database")
    command(ingest, "source", "target", has_period=True)
    command(metrics, "table")

    queries = discover_queries()
    querying = command(query)
    querying.add_argument("name", choices=queries, metavar="name")
    querying.add_argument("dataset")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except (SpendlakeError, AnalysisException) as error:
        raise SystemExit(f"spendlake: {error}") from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    both = "of the expense files and, unless a second is given, of the tender files"
    parser.add_argument(
        "--encoding", action="append", choices=ENCODINGS, help=f"the encoding {both}"
    )
    parser.add_argument(
        "--separator", action="append", help=f"the field separator {both}"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    parser.add_argument(
        "--heading",
        action="append",
        default=[],
        type=_heading,
        metavar="FIELD=HEADING",
        help="another name of a field",
    )


def _heading(text: str) -> tuple[str, str]:
    name, _, heading = text.partition("=")
    if name not in FIELD_TYPES or not heading:
        raise argparse.ArgumentTypeError(
            f"{text} does not give a heading for a known field"
        )
    return name, heading


def _build_layouts(args: Arguments) -> dict[str, Layout]:
    layouts = {}
    for layout, place in ((EXPENSES, 0), (TENDERS, -1)):
        dialect = {
            option: values[place]
            for option in ("encoding", "separator")
            if (values := getattr(args, option))
        }
        headings = {
            name: heading for name, heading in args.heading if name in layout.names
        }
        layouts[layout.name] = layout.with_dialect(
            **dialect, multiline=args.multiline
        ).with_headings(**headings)
    return layouts


def _create_recorder(spark: SparkSession, args: Arguments) -> MetricsRecorder | None:
    if not args.resources:
        return MetricsRecorder(spark, args.metrics) if args.metrics else None
    if not args.metrics:
        raise SpendlakeError("--resources needs --metrics")
    return ResourceRecorder(spark, args.metrics, args.resources)


def _input_paths(args: Arguments) -> dict[str, str]:
    return {EXPENSES.name: args.expenses, TENDERS.name: args.tenders}


def _create_database(
    spark: SparkSession, url: str, args: Arguments
) -> RelationalDatabase:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return RelationalDatabase(spark, url, properties, args.connections)
