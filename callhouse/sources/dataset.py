"""Read a data folder of raw, silver, fact and review tables, each stored as `<table>.parquet`.

A warehouse root is also a valid data folder: its managed tables are read at their latest version.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callhouse import schemas
from callhouse.operators.frames import union_by_name
from callhouse.storage.scans import repartition_if_small
from callhouse.storage.scratch import scratch_folder
from callhouse.storage.table import Table
from callhouse.storage.warehouse import BRONZE, FACT, SILVER, Warehouse
from callhouse.streaming.runs import read_parquet_stream

CALL_FILES = "call_files"
REVIEWS = "call_reviews"
RULE_TERMS = "rule_terms"

TABLES = {
    CALL_FILES: schemas.CALL_FILES,
    BRONZE: schemas.RAW_RECORDS,
    SILVER: schemas.struct(schemas.CALL, schemas.AUDIT_TIMESTAMPS),
    FACT: schemas.struct(schemas.SCORED_CALL, schemas.AUDIT_TIMESTAMPS),
    REVIEWS: schemas.REVIEWS,
    RULE_TERMS: schemas.RULE_TERMS,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the `TABLES` of a data folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table with its declared schema.

        `spread` repartitions small inputs for CPU-heavy text processing.
        """
        if table := self._kept_by_loads(name):
            return table.read(spread).select(*TABLES[name].names)
        df = self.spark.read.schema(TABLES[name]).parquet(self._path(name))
        return repartition_if_small(df, [self._path(name)]) if spread else df

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table's files in place as a streaming DataFrame."""
        table = self._kept_by_loads(name)
        paths = table.folders if table else [self._path(name)]
        # A file stream takes a single glob, which can match several paths under the same parent.
        names_by_parent: dict[str, list[str]] = {}
        for path in paths or [scratch_folder(self.spark, "nothing")]:
            parent, _, basename = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path).rpartition(
                "/"
            )
            names_by_parent.setdefault(parent, []).append(basename)
        patterns = (
            f"{parent}/{{{','.join(names)}}}"
            for parent, names in names_by_parent.items()
        )
        df = union_by_name(
            *(
                read_parquet_stream(self.spark, pattern, TABLES[name])
                for pattern in patterns
            )
        )
        return repartition_if_small(df, paths) if spread else df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that validate its columns."""
        table = self._kept_by_loads(name)
        return table.read() if table else self.spark.read.parquet(self._path(name))

    def working_copy(self, *names: str) -> Warehouse:
        """Create a scratch warehouse seeded with these tables. Writes never affect the source."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))
        for name in names:
            if table := self._kept_by_loads(name):
                warehouse.table(name).adopt(*table.folders)
            else:
                warehouse.adopt(name, self._path(name))
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _kept_by_loads(self, name: str) -> Table | None:
        if name not in (BRONZE, SILVER, FACT):
            return None
        table = Warehouse(self.spark, self.folder).table(name)
        return table if table.version else None
