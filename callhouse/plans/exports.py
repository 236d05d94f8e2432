"""Export dashboard datasets as Parquet and stored calls as raw JSON documents.

Exports are plain folders that any reader can open. Each is fully written to a staging folder
before it replaces the previous export.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.clock import format_call_time
from callhouse.functions.documents import JSON_OPTIONS
from callhouse.operators.marts import AGENT_MART_SPEC, DAILY_MART_SPEC
from callhouse.plans.intake import load_documents
from callhouse.plans.steps import run_in_parallel
from callhouse.reports import agents, days, durations, overview, transcripts
from callhouse.storage.folders import Folder
from callhouse.storage.scratch import checkpointed
from callhouse.storage.warehouse import SILVER, Warehouse

# Named like a partition, so that partition discovery finds the documents from the parent folder.
DOCUMENTS_FOLDER = "export=latest"

DASHBOARD_FACT_COLUMNS = (
    "call_id",
    "agent_name",
    "call_timestamp",
    "is_conversion",
    "upsell_amount",
    "upsell_product",
    "sentiment_score",
    "sentiment_confidence",
    "call_duration_seconds",
)


def export_dashboard(
    calls: DataFrame, fact: DataFrame, folder: str, preview_rows: int = 5
) -> dict[str, str]:
    """Write each dataset of the agent dashboard as Parquet under `folder`, and return their paths.

    All datasets derive from the same fact rows, through marts that are built once. The first
    `preview_rows` rows of the agent mart are printed.
    """
    schemas.require_columns(calls, transcripts.TRANSCRIPT_COLUMNS, "The table of calls")
    schemas.require_columns(fact, DASHBOARD_FACT_COLUMNS, "The fact table")
    spark = fact.sparkSession
    agent_mart, daily_mart = run_in_parallel(
        spark,
        lambda: checkpointed(AGENT_MART_SPEC.of(fact)),
        lambda: checkpointed(DAILY_MART_SPEC.of(fact)),
    )
    if preview_rows:
        agent_mart.show(preview_rows)

    datasets = {
        "kpi_cards": lambda: overview.kpi_cards(agent_mart),
        "revenue_leaderboard": lambda: agents.revenue_leaderboard(agent_mart),
        "performance_matrix": lambda: agents.performance_matrix(agent_mart),
        "agent_sentiment_breakdown": lambda: agents.sentiment_breakdown(agent_mart),
        "lower_performers": lambda: agents.lower_performers(agent_mart),
        "coaching_transcripts": lambda: transcripts.coaching_transcripts(
            calls, agent_mart
        ),
        "daily_trend": lambda: days.sales_trend(daily_mart),
        "daily_sentiment_trend": lambda: days.sentiment_trend(daily_mart),
        "product_revenue": lambda: overview.product_revenue(fact),
        "duration_boxplot": lambda: durations.boxplot(fact),
        "duration_vs_upsell": lambda: durations.duration_vs_upsell(fact),
    }

    def write_dataset(staging_path: str, name: str) -> None:
        datasets[name]().write.parquet(f"{staging_path}/{name}")

    target = Folder(spark, folder)
    with target.replacing(datasets) as staging_path:
        run_in_parallel(
            spark, *(partial(write_dataset, staging_path, name) for name in datasets)
        )
    return {name: f"{target.uri}/{name}" for name in datasets}


def export_documents(calls: DataFrame, folder: str) -> int:
    """Write the calls as JSON Lines, replacing any previous export, and return the row count.

    Each file holds many documents, to avoid one object store request per call.
    """
    documents = calls.withColumn("timestamp", format_call_time(F.col("call_timestamp")))
    observation = Observation()
    documents = documents.select(*schemas.CALL_DOCUMENT.names).observe(
        observation, F.count("*")
    )
    with Folder(calls.sparkSession, folder).replacing(
        [DOCUMENTS_FOLDER]
    ) as staging_path:
        documents.write.json(f"{staging_path}/{DOCUMENTS_FOLDER}")
    (count,) = observation.get.values()
    return count


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents, failing on any malformed record."""
    path = f"{folder}/{DOCUMENTS_FOLDER}"
    return spark.read.load(
        path, "json", schemas.CALL_DOCUMENT, mode="FAILFAST", **JSON_OPTIONS
    )


def load_export(folder: str, warehouse: Warehouse) -> dict[str, int]:
    """Load calls from a folder of JSON Lines into silver, and return document counts by outcome.

    Each non-blank line is validated and cleaned as if it were a separate file, so bad lines are
    quarantined individually. Lines are keyed by content hash, so re-exporting and reloading are
    idempotent.
    """
    lines = warehouse.spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), "_metadata.file_modification_time"
    )
    documents = lines.filter(F.col("value").rlike(r"\S")).select(
        F.concat(F.lit("export/"), F.sha2("value", 256)).alias("object_key"),
        modified_at.alias("modified_at"),
        F.col("value").cast(schemas.BINARY).alias("payload"),
    )
    warehouse = warehouse.opened()
    warehouse.table(SILVER).create()
    load_stats = load_documents(documents, warehouse)
    rejected_count = load_stats.unreadable + load_stats.incomplete + load_stats.invalid
    return {
        "exported": load_stats.files,
        "inserted": load_stats.inserted,
        "rejected": rejected_count,
        "repeated": load_stats.files - rejected_count - load_stats.inserted,
    }
