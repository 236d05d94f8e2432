"""The tables of a call warehouse, stored under a common root directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from callhouse import schemas
from callhouse.storage.table import Table

BRONZE = "bronze_calls"
SILVER = "silver_call_records"
FACT = "gold_call_analytics"
AGENT_MART = "gold_agent_performance"
DAILY_MART = "gold_daily_metrics"
FILE_QUARANTINE = "quarantined_files"
RECORD_QUARANTINE = "quarantined_records"
CALL_QUARANTINE = "quarantined_calls"
RUN_LOG = "load_runs"
TAKEN_FILES = "taken_files"
PREDICTIONS_TABLE = "call_predictions"

TABLE_SCHEMAS = {
    BRONZE: schemas.BRONZE,
    SILVER: schemas.SILVER,
    FACT: schemas.FACT,
    AGENT_MART: schemas.AGENT_MART,
    DAILY_MART: schemas.DAILY_MART,
    FILE_QUARANTINE: schemas.FILE_QUARANTINE,
    RECORD_QUARANTINE: schemas.RECORD_QUARANTINE,
    CALL_QUARANTINE: schemas.CALL_QUARANTINE,
    RUN_LOG: schemas.RUN_LOG,
    TAKEN_FILES: schemas.PROCESSED_FILES,
    PREDICTIONS_TABLE: schemas.PREDICTIONS,
}

# Spark can't prune Parquet row groups on TIMESTAMP_NTZ columns, so calls are partitioned by month.
_MONTH_PARTITION = {"call_month": "trunc(CAST(call_timestamp AS DATE), 'month')"}
PARTITION_SPECS = {SILVER: _MONTH_PARTITION, FACT: _MONTH_PARTITION}

# Optional in external files: `call_month` is derived and `source_file` defaults to null.
_IMPORT_EXCLUDED_COLUMNS = ("call_month", "source_file")


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to a warehouse. Every job starts from the committed tables."""

    spark: SparkSession
    root: str
    _open_tables: dict[str, Table] | None = field(
        default=None, repr=False, compare=False
    )

    def opened(self) -> "Warehouse":
        """Return a handle that caches opened tables so the steps of one job run share them."""
        return self if self._open_tables is not None else replace(self, _open_tables={})

    def table(self, name: str) -> Table:
        """Open a table from `TABLE_SCHEMAS` at its latest version, or reuse this run's instance."""
        tables = {} if self._open_tables is None else self._open_tables
        return tables.get(name) or tables.setdefault(
            name,
            Table(
                self.spark,
                f"{self.root}/{name}",
                TABLE_SCHEMAS[name],
                PARTITION_SPECS.get(name),
            ),
        )

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table, unaffected by later writes."""
        return self.table(name).read()

    def adopt(self, name: str, path: str) -> None:
        """Initialise a table from existing Parquet files without copying or modifying them."""
        table = self.table(name)
        required_columns = [
            column
            for column in table.schema.names
            if column not in _IMPORT_EXCLUDED_COLUMNS
        ]
        schemas.require_columns(self.spark.read.parquet(path), required_columns, path)
        table.adopt(path)

    def create_missing(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for name in TABLE_SCHEMAS:
            self.table(name).create()

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL against the warehouse tables, with `:name` markers bound to `parameters`."""
        for name in TABLE_SCHEMAS:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=dict(parameters or {}))
