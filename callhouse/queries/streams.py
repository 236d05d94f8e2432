"""Streaming jobs, each run over a stored table, stopped and restarted from its checkpoint.

The two load jobs depend on arrival order, so their input is replayed in that order. The other jobs
are order-independent and stream directly from their tables' files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callhouse import schemas
from callhouse.operators.marts import AGENT_MART_SPEC, DAILY_MART_SPEC
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.scratch import scratch_folder
from callhouse.storage.warehouse import AGENT_MART, BRONZE, FACT, SILVER
from callhouse.streaming import boards, delays, loads, sessions, streaks
from callhouse.streaming.runs import replay, create_streaming_session


def etl_scheduled_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the call files into an empty warehouse in arrival order and return the agent mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    files = dataset.read(CALL_FILES, spread=True)
    replay(
        partial(loads.load_file_stream, warehouse=warehouse),
        files,
        arrival="modified_at",
    )
    return warehouse.read(AGENT_MART).select(*AGENT_MART_SPEC.columns)


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into silver in arrival order and return the new calls with their source files."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SILVER)
    records = dataset.read(BRONZE, spread=True)
    base_version = warehouse.table(SILVER).version
    replay(
        partial(loads.load_record_stream, warehouse=warehouse),
        records,
        arrival="received_at",
    )
    return (
        warehouse.table(SILVER)
        .since(base_version)
        .rows.select(*schemas.CALL.names, "source_file")
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of silver calls and return the resulting daily mart."""
    calls = _open_board_dataset(spark, data_dir).stream(SILVER, spread=True)
    output_dir = _run_and_restart(boards.keep_daily_mart, calls)
    return boards.read_daily_mart(spark, output_dir).select(*DAILY_MART_SPEC.columns)


def stream_wallboard_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, sales and negative calls over one-hour windows sliding every 15 minutes."""
    output_dir = _run_and_restart(
        boards.keep_wallboard, _open_board_dataset(spark, data_dir).stream(FACT)
    )
    return boards.read_wallboard(spark, output_dir)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected bronze records by hour and rejection reason."""
    output_dir = _run_and_restart(
        boards.keep_reject_monitor, _open_board_dataset(spark, data_dir).stream(BRONZE)
    )
    return boards.read_reject_monitor(spark, output_dir)


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agent's calls into sessions of continuous activity."""
    output_dir = _run_and_restart(
        sessions.keep_sessions, Dataset(spark, data_dir).stream(FACT)
    )
    return sessions.read_sessions(spark, output_dir)


def stream_negative_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for three or more consecutive negative calls by the same agent."""
    output_dir = _run_and_restart(
        streaks.keep_streak_alerts, Dataset(spark, data_dir).stream(FACT)
    )
    return streaks.read_streak_alerts(spark, output_dir)


def stream_scoring_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for calls that weren't scored within a minute of being written to silver."""
    dataset = Dataset(spark, data_dir)
    output_dir = _run_and_restart(
        delays.keep_delay_alerts, dataset.stream(SILVER), dataset.stream(FACT)
    )
    return delays.read_delay_alerts(spark, output_dir)


def _open_board_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(create_streaming_session(spark, boards.STATE_PARTITIONS), data_dir)


def _run_and_restart(
    start_query: Callable[..., StreamingQuery], *streams: DataFrame
) -> str:
    """Run a query to completion, rerun it from its checkpoint and return its output directory."""
    output_dir = scratch_folder(streams[0].sparkSession, "stream")
    for _ in range(2):
        start_query(*streams, output_dir).awaitTermination()
    return output_dir
