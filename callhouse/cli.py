"""Command-line interface: `python -m callhouse <job> ...`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from callhouse import queries
from callhouse.plans import exports, gold, intake, predictions, recovery, retention
from callhouse.plans.load import run_incremental, run_load
from callhouse.reports import overview, quality
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.schemas import CALL_FILES, REVIEWS
from callhouse.session import build_session
from callhouse.sources.call_files import PREFIX, read_call_files
from callhouse.storage.warehouse import (
    BRONZE,
    FACT,
    PREDICTIONS_TABLE,
    SILVER,
    TABLE_SCHEMAS,
    Warehouse,
)
from callhouse.streaming.loads import load_file_stream, load_folder_stream
from callhouse.streaming.monitors import MONITORS, update_monitor
from callhouse.streaming.runs import read_parquet_stream

Arguments = argparse.Namespace


def _load_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


def _parse_parameter(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ARGUMENTS = {
    "source": {"help": "root of the call files"},
    "warehouse": {"help": "root of the warehouse tables"},
    "folder": {"help": "where to write"},
    "export": {"help": "folder of an export, or of other JSON Lines files"},
    "archive": {"help": "root of the archive's tables"},
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "calls before this date or time expire",
    },
    "reviews": {"help": "Parquet table of call reviews"},
    "models": {"help": "folder of the saved models"},
    "monitor": {"choices": MONITORS},
    "statement": {"help": "SQL that names warehouse tables and :parameters"},
    "name": {
        "choices": queries.get_query_registry(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a warehouse, or a folder of <table>.parquet files"},
    "--packed": {
        "action": "store_true",
        "help": "the source is Parquet with one row per file",
    },
    "--prefix": {"default": PREFIX, "help": "how the keys of call documents begin"},
    "--rules": {
        "type": _load_rules,
        "default": STANDARD_RULES,
        "help": "JSON file of rules",
    },
    "--batch-size": {"type": int, "help": "take only so many files per run"},
    "--before": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "hold out later calls",
    },
    "--limit": {"type": int, "help": "score only so many calls, the newest first"},
    "--max-runs": {"type": int, "help": "stop after so many months"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--parameter": {
        "type": _parse_parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
    "--output": {"help": "write all rows to this new Parquet folder instead"},
}


def _read_source_files(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.packed:
        return spark.read.schema(CALL_FILES).parquet(args.source)
    return read_call_files(spark, args.source, args.prefix)


def _load(spark: SparkSession, args: Arguments) -> dict:
    """Load call files through silver, fact and marts."""
    files_df = _read_source_files(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    return asdict(
        run_load(
            files_df, warehouse, args.batch_size, rules=args.rules, prefix=args.prefix
        )
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load only the newly landed files, until none are left or at an interval."""
    source = (
        read_parquet_stream(spark, args.source, CALL_FILES)
        if args.packed
        else args.source
    )
    start_stream = load_file_stream if args.packed else load_folder_stream
    warehouse = Warehouse(spark, args.warehouse)
    start_stream(
        source, warehouse, args.every, args.rules, args.prefix, args.batch_size
    ).awaitTermination()


def _restore(spark: SparkSession, args: Arguments) -> dict:
    """Add the calls of a JSON export to silver."""
    return exports.load_export(args.export, Warehouse(spark, args.warehouse))


def _reprocess(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the quarantined files that only have a byte-order mark or a zoned time."""
    outcomes_df = recovery.reprocess_quarantine(
        Warehouse(spark, args.warehouse), args.rules
    )
    return outcomes_df.groupBy("outcome").count()


def _archive(spark: SparkSession, args: Arguments) -> dict:
    """Move expired calls to an archive, and rebuild the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    archive = Warehouse(spark, args.archive)
    return retention.archive_expired(warehouse, archive, args.cut_off)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge each table's small appends. Marts and monitors then read their tables once more."""
    for table_name in TABLE_SCHEMAS:
        Warehouse(spark, args.warehouse).table(table_name).compact()


def _train(spark: SparkSession, args: Arguments) -> dict:
    """Train the sale, sentiment and talk-time models on reviewed calls, and save them."""
    calls_df = Warehouse(spark, args.warehouse).read(SILVER)
    reviews_df = spark.read.schema(REVIEWS).parquet(args.reviews)
    predictions.train_models(calls_df, reviews_df, args.before, args.models)
    return {name: f"{args.models}/{name}" for name in predictions.MODELS}


def _score(spark: SparkSession, args: Arguments) -> dict:
    """Store the saved models' predictions for the calls that have none."""
    warehouse = Warehouse(spark, args.warehouse)
    calls_df = warehouse.read(SILVER)
    predictions_table = warehouse.table(PREDICTIONS_TABLE)
    return {
        "calls_scored": predictions.store_predictions(
            calls_df, args.models, predictions_table
        )
    }


def _ingest(spark: SparkSession, args: Arguments) -> dict:
    """Read call files into the bronze table only."""
    files_df = _read_source_files(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    return asdict(intake.ingest_bronze(files_df, warehouse, args.prefix))


def _clean(spark: SparkSession, args: Arguments) -> dict:
    """Add the new calls in the bronze table to silver."""
    warehouse = Warehouse(spark, args.warehouse)
    return asdict(intake.load_records(warehouse.read(BRONZE), warehouse))


def _incremental(spark: SparkSession, args: Arguments) -> dict:
    """Score the stored calls that have no fact row, and upsert the marts."""
    return asdict(
        run_incremental(Warehouse(spark, args.warehouse), args.limit, rules=args.rules)
    )


def _catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a large backlog month by month."""
    return gold.catch_up(Warehouse(spark, args.warehouse), args.rules, args.max_runs)


def _rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score all history again, after a change of the rules."""
    merged_df = gold.rescore_fact(Warehouse(spark, args.warehouse), args.rules)
    return merged_df.groupBy("merge_action").count()


def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a wallboard or an alert table up to date with the warehouse."""
    return update_monitor(Warehouse(spark, args.warehouse), args.monitor)


def _status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report on files, stored calls and sales."""
    files_df = _read_source_files(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    return overview.status(
        files_df, warehouse.read(SILVER), warehouse.read(FACT), args.prefix
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows that break the declared constraints."""
    warehouse = Warehouse(spark, args.warehouse)
    return quality.constraint_audit(warehouse.read(SILVER), warehouse.read(FACT))


def _dashboard(spark: SparkSession, args: Arguments) -> dict:
    """Write the datasets of the agent dashboard."""
    warehouse = Warehouse(spark, args.warehouse)
    return exports.export_dashboard(
        warehouse.read(SILVER), warehouse.read(FACT), args.folder
    )


def _export(spark: SparkSession, args: Arguments) -> dict:
    """Write the stored calls as raw JSON documents."""
    count = exports.export_documents(
        Warehouse(spark, args.warehouse).read(SILVER), args.folder
    )
    return {"documents": count, "folder": f"{args.folder}/{exports.DOCUMENTS_FOLDER}"}


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the warehouse."""
    return Warehouse(spark, args.warehouse).sql(args.statement, dict(args.parameter))


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the named jobs and reports on a warehouse or data folder, changing nothing."""
    return queries.get_query_registry()[args.name](spark, args.data_dir)


_COMMANDS: dict[str, tuple[Callable, str]] = {
    "load": (_load, "source warehouse --batch-size --packed --prefix --rules"),
    "stream": (
        _stream,
        "source warehouse --every --batch-size --packed --prefix --rules",
    ),
    "ingest": (_ingest, "source warehouse --packed --prefix"),
    "clean": (_clean, "warehouse"),
    "incremental": (_incremental, "warehouse --limit --rules"),
    "catch-up": (_catch_up, "warehouse --max-runs --rules --rows --output"),
    "rescore": (_rescore, "warehouse --rules --rows --output"),
    "monitor": (_monitor, "warehouse monitor --rows --output"),
    "status": (_status, "source warehouse --packed --prefix --rows --output"),
    "audit": (_audit, "warehouse --rows --output"),
    "dashboard": (_dashboard, "warehouse folder"),
    "export": (_export, "warehouse folder"),
    "restore": (_restore, "export warehouse"),
    "reprocess": (_reprocess, "warehouse --rules --rows --output"),
    "archive": (_archive, "warehouse archive cut_off"),
    "compact": (_compact, "warehouse"),
    "train": (_train, "warehouse reviews models --before"),
    "score": (_score, "warehouse models"),
    "sql": (_sql, "warehouse statement --parameter --rows --output"),
    "query": (_query, "name data_dir --rows --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="callhouse", description="Call-centre warehouse jobs"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and print or write its result. Exceptions propagate, so failures exit non-zero."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("callhouse").setLevel(logging.INFO)

    result = args.job(spark or build_session(f"callhouse {args.command}"), args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=120, vertical=args.command == "status")
    elif result is not None:
        print(json.dumps(result, indent=2))
