"""Day-partitioned tables where each commit overwrites only selected partitions."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callhouse import schemas
from callhouse.storage.folders import Folder
from callhouse.storage.table import empty_dataframe
from callhouse.storage.versions import latest_version, publish_version


class DayTables:
    """Named tables committed together, each partitioned by a `day` column of `unix_date` values."""

    def __init__(
        self, spark: SparkSession, path: str, table_schemas: Mapping[str, StructType]
    ):
        self._folder = Folder(spark, path)
        self._schemas = {
            name: schemas.struct(schema, day=schemas.INT)
            for name, schema in table_schemas.items()
        }
        self._number, manifest = latest_version(self._folder)
        self._part_of_day = manifest.get("parts", dict.fromkeys(table_schemas, {}))
        # Progress markers committed with the data, such as the last micro-batch applied.
        self.marks: dict[str, int] = manifest.get("marks", {})

    def read(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        """Read the given day partitions (all by default) without listing any other partition."""
        spark = self._folder.spark
        schema = self._schemas[name]
        parts = self._part_of_day[name]
        root = f"{self._folder.uri}/{name}"
        selected_days = parts if days is None else parts.keys() & map(str, days)
        if not selected_days:
            return empty_dataframe(spark, schema)
        paths = [f"{root}/{parts[day]}/day={day}" for day in selected_days]
        return spark.read.load(paths, "parquet", schema, basePath=root).select(
            *schema.names
        )

    def forget(self) -> None:
        """Reset partitions and progress markers. Other readers see this after the next commit."""
        self._part_of_day, self.marks = dict.fromkeys(self._schemas, {}), {}

    def replace(
        self,
        days: Collection[int],
        tables: Mapping[str, DataFrame],
        marks: dict[str, int],
    ) -> None:
        """Overwrite the given day partitions across `tables` in one atomic commit."""
        replaced_days = set(map(str, days))
        updated_parts = dict(self._part_of_day)
        for name, df in tables.items():
            part, observation = self._folder.child(name).fresh("part="), Observation()
            df = df.select(*self._schemas[name].names).hint("rebalance", "day")
            df = df.observe(observation, F.collect_set("day").alias("days"))
            df.write.parquet(part.uri, "append", partitionBy="day")
            retained = {
                day: folder
                for day, folder in updated_parts[name].items()
                if day not in replaced_days
            }
            updated_parts[name] = retained | {
                str(day): part.name for day in observation.get["days"]
            }
        publish_version(
            self._folder, self._number + 1, {"parts": updated_parts, "marks": marks}
        )
        self._number, self._part_of_day, self.marks = (
            self._number + 1,
            updated_parts,
            marks,
        )
