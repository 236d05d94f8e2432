"""Atomic table writes on plain directories.

Spark writes each batch to its own directory. A small versioned manifest then lists the directories
that make up the table. Readers use the latest manifest, so they never see a partial write, and a
job that fails before committing leaves the table unchanged. Committed directories are never
modified or deleted.
"""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callhouse.storage.folders import Folder
from callhouse.storage.scans import repartition_if_small
from callhouse.storage.versions import latest_version, publish_version

SMALL_PART_ROWS = 10_000_000


@dataclass(frozen=True)
class Increment:
    """The result of an incremental read: rows the reader has not yet processed."""

    rows: DataFrame
    # Row count, if available from metadata without a scan.
    count: int | None
    # True if this is a full snapshot that supersedes all previously read rows.
    is_whole_table: bool


@dataclass(frozen=True)
class _Part:
    folder: str
    rows: int
    added_in: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    # Paths of the external files the table was initialised from.
    adopted: tuple[str, ...] = ()
    parts: tuple[_Part, ...] = ()
    # The table has been append-only since this version.
    append_only_since: int = 1
    # Progress markers committed atomically with the data, such as the last applied micro-batch ID.
    marks: dict[str, int] = field(default_factory=dict)


class Table:
    """A snapshot of a table at the time it was opened, plus writes made through this instance.

    `partitions` maps each partition column to the SQL expression that computes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: Mapping[str, str] | None = None,
    ):
        self.spark, self.schema = spark, schema
        self._partitions = partitions or {}
        self._folder = Folder(spark, path)
        self.uri, self._current = self._folder.uri, self._latest_version()

    @property
    def version(self) -> int:
        """Number of commits so far; 0 for a table that doesn't exist yet."""
        return self._current.number

    @property
    def folders(self) -> list[str]:
        """Data paths in the current version. Unreferenced `part=` directories are not read."""
        return [*self._current.adopted, *self._paths(self._current.parts)]

    def mark(self, name: str, default: int = 0) -> int:
        """Return the last committed value of the named progress marker."""
        return self._current.marks.get(name, default)

    def read(self, spread: bool = False) -> DataFrame:
        """Read all rows (none if the table is missing). `spread` repartitions for text parsing."""
        return self._scan(self._current.parts, self._current.adopted, spread)

    def count(self) -> int:
        """Return the number of rows."""
        managed_count = sum(part.rows for part in self._current.parts)
        return managed_count + (
            self._scan((), self._current.adopted).count()
            if self._current.adopted
            else 0
        )

    def since(self, version: int, spread: bool = False) -> Increment:
        """Return rows appended after `version`, or a full snapshot if they can't be identified."""
        current = self._current
        is_full_snapshot = not current.append_only_since <= version <= current.number
        parts = [
            part
            for part in current.parts
            if is_full_snapshot or part.added_in > version
        ]
        external_paths = current.adopted if is_full_snapshot else ()
        row_count = None if external_paths else sum(part.rows for part in parts)
        return Increment(
            self._scan(parts, external_paths, spread), row_count, is_full_snapshot
        )

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        self._commit()

    def adopt(self, *paths: str) -> None:
        """Initialise the table from external files, which are read in place and never modified."""
        if self._current.adopted or self.count():
            raise ValueError(f"{self._folder.uri} already holds rows")
        external_paths = tuple(Folder(self.spark, path).uri for path in paths)
        self._commit(adopted=external_paths, append_only_since=self.version + 1)

    def append(self, rows: DataFrame, **marks: int) -> int:
        """Append rows, update the given progress markers, and return the number of rows written."""
        new_parts = self._write(rows)
        self._commit(
            parts=self._current.parts + new_parts,
            marks={**self._current.marks, **marks},
        )
        return sum(part.rows for part in new_parts)

    def replace(self, rows: DataFrame, **marks: int) -> int:
        """Overwrite all data and progress markers. `rows` may be derived from this table."""
        new_parts = self._write(rows, keep_empty=not self._partitions)
        self._commit(
            parts=new_parts, marks=marks, adopted=(), append_only_since=self.version + 1
        )
        return sum(part.rows for part in new_parts)

    def take_out(self, condition: Column) -> None:
        """Delete rows matching the condition. Parts with no matching rows are not rewritten."""
        parts, external_paths = self._current.parts, self._current.adopted
        if parts:
            matched_parts = (
                self._load(parts).filter(condition).select("part").distinct().collect()
            )
            folders = {f"part={row.part}" for row in matched_parts}
            parts = [part for part in parts if part.folder in folders]
        remaining_df = self._scan(parts, external_paths).filter(
            ~condition.eqNullSafe(True)
        )
        self._rewrite(parts, remaining_df, adopted=())

    def compact(self) -> None:
        """Compact small parts into one. Incremental readers (`since`) then get a full snapshot."""
        small_parts = [
            part for part in self._current.parts if part.rows < SMALL_PART_ROWS
        ]
        if len(small_parts) > 1:
            self._rewrite(
                small_parts,
                self._scan(small_parts).hint("rebalance", *self._partitions),
            )

    def _rewrite(
        self, parts: Sequence[_Part], rows: DataFrame, **changes: object
    ) -> None:
        removed_parts = set(parts)
        updated_parts = tuple(
            part for part in self._current.parts if part not in removed_parts
        ) + self._write(rows)
        self._commit(parts=updated_parts, append_only_since=self.version + 1, **changes)

    def _scan(
        self,
        parts: Sequence[_Part],
        external_paths: Sequence[str] = (),
        spread: bool = False,
    ) -> DataFrame:
        scans = []
        if external_paths:
            # Spark's partition discovery supports only a single root path.
            reader = self.spark.read.schema(self.schema)
            external_df = reader.parquet(
                *external_paths, recursiveFileLookup=len(external_paths) > 1
            )
            scans.append(
                self._conform(
                    repartition_if_small(external_df, external_paths)
                    if spread
                    else external_df
                )
            )
        if parts:
            managed_df = self._load(parts).select(*self.schema.names)
            scans.append(
                repartition_if_small(managed_df, self._paths(parts))
                if spread
                else managed_df
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self.schema)
        )

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType([*self.schema, StructField("part", StringType())])
        return self.spark.read.load(
            self._paths(parts), "parquet", schema, basePath=self.uri
        )

    def _write(self, rows: DataFrame, keep_empty: bool = False) -> tuple[_Part, ...]:
        observation = Observation()
        rows = self._conform(rows).observe(observation, F.count("*").alias("rows"))
        folder = self._folder.fresh("part=")
        try:
            rows.write.parquet(folder.uri, "append", list(self._partitions))
        except Exception:
            folder.remove()
            raise
        if (row_count := observation.get["rows"]) or keep_empty:
            return (_Part(folder.name, row_count, self.version + 1),)
        folder.remove()
        return ()

    def _conform(self, rows: DataFrame) -> DataFrame:
        exprs = {name: f"`{name}`" for name in self.schema.names} | dict(
            self._partitions
        )
        return rows.selectExpr(
            *(_cast_sql(exprs[column.name], column) for column in self.schema)
        )

    def _paths(self, parts: Sequence[_Part]) -> list[str]:
        return [f"{self._folder.uri}/{part.folder}" for part in parts]

    def _commit(self, **changes: object) -> None:
        if (
            self.version
            and dataclasses.replace(self._current, **changes) == self._current
        ):
            return
        next_version = dataclasses.replace(
            self._current, number=self.version + 1, **changes
        )
        manifest = {
            "schema": self.schema.simpleString(),
            "version": dataclasses.asdict(next_version),
        }
        publish_version(self._folder, next_version.number, manifest)
        self._current = next_version

    def _latest_version(self) -> _Version:
        if not (metadata := latest_version(self._folder)[1].get("version")):
            return _Version()
        parts = tuple(_Part(**part) for part in metadata.pop("parts"))
        return _Version(parts=parts, adopted=tuple(metadata.pop("adopted")), **metadata)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .selectExpr(*(_cast_sql("NULL", column) for column in schema))
    )


def _cast_sql(expr: str, column: StructField) -> str:
    return f"CAST({expr} AS {column.dataType.simpleString()}) AS `{column.name}`"
