"""Helpers for starting streaming queries and replaying stored rows through them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callhouse import schemas
from callhouse.storage.scratch import scratch_folder

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a directory of Parquet files as a stream with a fixed schema.

    Overrides `maxFileAge`, as by default Spark skips files a week older than the newest one seen.
    """
    options = {"maxFileAge": "36500d", "recursiveFileLookup": True}
    return spark.readStream.load(folder, "parquet", schema, **options)


def create_streaming_session(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Create a session with the same config and the given number of state store partitions."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def start(
    stream: DataFrame,
    checkpoint_location: str,
    apply_batch: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to `apply_batch`.

    An interrupted batch is retried with the same rows and batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_location
    )
    return writer.trigger(**trigger).foreachBatch(apply_batch).start()


def replay(
    start_job: Callable[..., StreamingQuery],
    df: DataFrame,
    arrival: str,
    deliveries: int = 2,
) -> None:
    """Replay stored rows through an order-sensitive streaming job, batched by the `arrival` column.

    Rows are split into `deliveries` batches of roughly equal size, with null timestamps last. The
    job processes each batch, stops, and resumes from its checkpoint for the next.
    """
    landing_dir = scratch_folder(df.sparkSession, "landing")
    batch_index_col = _batch_number(df, arrival, deliveries)
    for batch_index in range(deliveries):
        df.filter(batch_index_col == batch_index).write.parquet(
            landing_dir, mode="append"
        )
        start_job(
            read_parquet_stream(df.sparkSession, landing_dir, df.schema)
        ).awaitTermination()


def _batch_number(df: DataFrame, arrival: str, deliveries: int) -> Column:
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(arrival, quantiles, 100).cast("array<string>")
    ).first()[0]
    batch_cases = (
        F.when(
            F.col(arrival) <= F.lit(upper_bound).cast(schemas.TIMESTAMP_NTZ),
            batch_index,
        )
        for batch_index, upper_bound in enumerate(upper_bounds or ())
    )
    return F.coalesce(*batch_cases, F.lit(deliveries - 1))
