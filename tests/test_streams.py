"""Test that streaming results match batch results despite reordering, batching, crashes or replays.

The hand-built call records and the malformed file are synthetic test data.
"""

import os
import random
from contextlib import suppress
from datetime import timedelta
from functools import partial
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callhouse import Rules, run_load, schemas
from callhouse.operators import keys
from callhouse.operators.marts import DAILY_MART_SPEC
from callhouse.plans.gold import rescore_fact
from callhouse.queries import streams, streams_sql
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.days import DayTables
from callhouse.storage.warehouse import (
    AGENT_MART,
    BRONZE,
    FACT,
    FILE_QUARANTINE,
    RUN_LOG,
    SILVER,
)
from callhouse.streaming import boards, delays, loads, sessions, streaks
from callhouse.streaming.monitors import update_monitor
from callhouse.streaming.runs import replay, read_parquet_stream
from tests.support import (
    assert_same_rows,
    at,
    call,
    make_call_file,
    document,
    make_fact_row,
    failing_commits,
    make_dataframe,
    run_sql,
    to_tuples,
    write_dataset,
    write_files,
)

ORDER_INDEPENDENT_JOBS = {
    "STREAM_DAILY_METRICS": (
        [SILVER],
        boards.keep_daily_mart,
        lambda spark, path: boards.read_daily_mart(spark, path).select(
            *DAILY_MART_SPEC.columns
        ),
    ),
    "STREAM_WALLBOARD_WINDOWS": ([FACT], boards.keep_wallboard, boards.read_wallboard),
    "STREAM_REJECT_MONITOR": (
        [BRONZE],
        boards.keep_reject_monitor,
        boards.read_reject_monitor,
    ),
    "STREAM_AGENT_SESSIONS": ([FACT], sessions.keep_sessions, sessions.read_sessions),
    "STREAM_NEGATIVE_STREAKS": (
        [FACT],
        streaks.keep_streak_alerts,
        streaks.read_streak_alerts,
    ),
    "STREAM_SCORING_DELAYS": (
        [SILVER, FACT],
        delays.keep_delay_alerts,
        delays.read_delay_alerts,
    ),
}


def with_crash_and_restart(start_job):
    """Wrap a job to crash between writing a batch and committing its checkpoint, then restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_foreach_batch(writer, process_then_crash)

    def start(*input_streams):
        with patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_crash):
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_job(*input_streams).awaitTermination()
        return start_job(*input_streams)

    return start


def write_and_stream(df, landing_dir: Path):
    df.write.parquet(str(landing_dir), mode="append")
    return read_parquet_stream(df.sparkSession, str(landing_dir), df.schema)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_batches_are_idempotent(
    spark, sample_dir, tmp_path, like_a_cluster, name
):
    table_names, start_job, read_result = ORDER_INDEPENDENT_JOBS[name]
    dataset = Dataset(spark, sample_dir)
    output_dir = str(tmp_path / "result")
    job = with_crash_and_restart(partial(start_job, folder=output_dir))
    for batch_index in range(3):
        input_streams = []
        for table in table_names:
            bucket = F.pmod(F.hash("call_id", F.lit(table)), 3)
            input_streams.append(
                write_and_stream(
                    dataset.read(table).filter(bucket == batch_index), tmp_path / table
                )
            )
        job(*input_streams).awaitTermination()
    assert_same_rows(
        read_result(spark, output_dir), run_sql(sample_dir, getattr(streams_sql, name))
    )


@pytest.mark.parametrize("name", ["STREAM_AGENT_SESSIONS", "STREAM_NEGATIVE_STREAKS"])
def test_merges_late_batches_between_stored_calls(spark, tmp_path, name):
    rng, rows = random.Random(9), []
    for agent_index in range(40):
        start_minutes = accumulate(rng.choice([0, 0, 10, 30, 31]) for _ in range(24))
        for call_index, minute in enumerate(start_minutes):
            sentiment = rng.choice(["negative"] * 4 + [None])
            overrides = {
                "call_timestamp": at(minutes=minute),
                "sentiment_score": sentiment,
            }
            rows.append(
                make_fact_row(
                    f"{call_index:02}/{agent_index}",
                    agent_name=f"A{agent_index}",
                    **overrides,
                )
            )

    _, start_job, read_result = ORDER_INDEPENDENT_JOBS[name]
    output_dir = str(tmp_path / "result")
    ingested_rows = []
    for batch_index in (4, 0, 2, 5, 3, 1):
        batch_rows = [
            row for row in rows if int(row["call_id"][:2]) // 4 == batch_index
        ]
        start_job(
            write_and_stream(
                make_dataframe(spark, FACT, batch_rows), tmp_path / "landing"
            ),
            output_dir,
        ).awaitTermination()
        ingested_rows += batch_rows
        expected = run_sql(
            write_dataset(tmp_path, {FACT: ingested_rows}), getattr(streams_sql, name)
        )
        assert_same_rows(read_result(spark, output_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["stream_agent_sessions", "stream_negative_streaks", "stream_scoring_delays"],
)
def test_batches_too_large_to_broadcast(
    spark, awkward_dir, like_a_cluster, monkeypatch, name
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(keys, "HOT_KEYS", 1)
    expected = run_sql(awkward_dir, getattr(streams_sql, name.upper()))
    assert_same_rows(getattr(streams, name)(spark, awkward_dir), expected)


def test_record_stream_in_arrival_order_is_idempotent(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    warehouse = dataset.working_copy(SILVER)
    job = with_crash_and_restart(partial(loads.load_record_stream, warehouse=warehouse))
    replay(job, dataset.read(BRONZE), arrival="received_at", deliveries=3)
    silver_df = warehouse.read(SILVER).select(*schemas.CALL.names, "source_file")
    expected = run_sql(sample_dir, streams_sql.STREAM_SILVER_LOAD)
    assert_same_rows(silver_df.dropna(subset="source_file"), expected)


def test_late_call_that_breaks_streak_retracts_alert(spark, tmp_path):
    output_dir = str(tmp_path / "alerts")

    def ingest_and_read_alerts(sentiment: str, *minutes: float) -> list[tuple]:
        rows = [
            make_fact_row(
                f"C{m}", call_timestamp=at(minutes=m), sentiment_score=sentiment
            )
            for m in minutes
        ]
        stream_df = write_and_stream(
            make_dataframe(spark, FACT, rows), tmp_path / "landing"
        )
        # The first attempt writes its rows but fails before committing them.
        with failing_commits("alerts"), suppress(StreamingQueryException):
            streaks.keep_streak_alerts(stream_df, output_dir).awaitTermination()
        streaks.keep_streak_alerts(stream_df, output_dir).awaitTermination()
        return to_tuples(
            streaks.read_streak_alerts(spark, output_dir).select(
                "first_call_id", "calls"
            )
        )

    assert ingest_and_read_alerts("negative", 1, 2, 3, 4) == [("C1", 4)]
    assert ingest_and_read_alerts("positive", 2.5) == []
    assert ingest_and_read_alerts("negative", 0) == [("C0", 3)]


@pytest.mark.parametrize("name", list(ORDER_INDEPENDENT_JOBS)[3:])
def test_state_pruning_preserves_results_across_day_boundaries(spark, tmp_path, name):
    rng = random.Random(4)
    tables = {SILVER: [], FACT: []}
    for call_index in range(400):
        seconds_from_midnight = rng.choice([-1_800, -30, 0, 30, 9_000])
        timestamp = at(days=rng.randrange(30), hours=12, seconds=seconds_from_midnight)
        overrides = {
            "agent_name": f"A{call_index % 9}",
            "call_timestamp": timestamp,
            "created_at": timestamp,
        }
        tables[SILVER].append(call(f"C{call_index}", **overrides))
        overrides["sentiment_score"] = rng.choice(["negative"] * 3 + ["neutral"])
        overrides["created_at"] += timedelta(seconds=rng.choice([-1, 0, 60, 61]))
        tables[FACT].append(make_fact_row(f"C{call_index}", **overrides))

    table_names, start_job, read_result = ORDER_INDEPENDENT_JOBS[name]
    output_dir = str(tmp_path / "result")
    original_read = DayTables.read
    read_row_counts = []

    def counting_read(state, *args):
        read_row_counts.append(original_read(state, *args).count())
        return original_read(state, *args)

    for batch_slice in (slice(1, None), slice(1)):
        input_streams = [
            write_and_stream(
                make_dataframe(spark, t, tables[t][batch_slice]), tmp_path / t
            )
            for t in table_names
        ]
        with patch.object(DayTables, "read", counting_read):
            start_job(*input_streams, output_dir).awaitTermination()
    assert 0 < sum(read_row_counts) < 50
    expected = run_sql(write_dataset(tmp_path, tables), getattr(streams_sql, name))
    assert_same_rows(read_result(spark, output_dir), expected)


@pytest.mark.parametrize(
    ("packed", "size"), [(False, 1), (False, 2), (False, None), (True, 1)]
)
def test_file_timestamp_tiebreak_is_independent_of_batch_size(
    warehouse, tmp_path, packed, size
):
    files = [
        make_call_file(f"{name}.json", document(agent_name=name)) for name in "dab"
    ]
    if packed:
        stream_df = write_and_stream(
            make_dataframe(warehouse.spark, CALL_FILES, files).repartition(3),
            tmp_path / "in",
        )
        loads.load_file_stream(
            stream_df, warehouse, files_per_run=size
        ).awaitTermination()
    else:
        for path in Path(write_files(tmp_path / "in", files)).rglob("*.json"):
            os.utime(path, (1, 1))
        loads.load_folder_stream(
            f"{tmp_path}/in", warehouse, files_per_run=size
        ).awaitTermination()
    assert to_tuples(warehouse.read(SILVER).select("agent_name")) == [("A",)]
    assert warehouse.table(RUN_LOG).count() == -(-3 // (size or 3))


def test_streams_read_warehouse_in_place_without_changing_spark_conf(spark, warehouse):
    original_conf = spark.conf.getAll
    for call_id in "AB":
        warehouse.table(FACT).append(
            make_dataframe(spark, FACT, [make_fact_row(call_id)])
        )
    windows_df = streams.stream_wallboard_windows(spark, warehouse.root)
    assert to_tuples(windows_df.select("total_calls")) == [(2,)] * 4
    assert spark.conf.getAll == original_conf


def test_folder_stream_ingests_old_files_and_ignores_late_duplicates(
    spark, warehouse, tmp_path
):
    def write_landing_file(name: str, payload: bytes, day: int) -> None:
        write_files(tmp_path, [make_call_file(name, payload)])
        os.utime(tmp_path / "bronze" / name, (at(days=day).timestamp(),) * 2)

    loads.load_folder_stream(str(tmp_path), warehouse).awaitTermination()
    write_landing_file("z.json", document("C1", agent_name="first"), day=100)
    write_landing_file("a.json", document("C1", agent_name="second"), day=101)
    write_landing_file("cut.json", b"{", day=102)
    loads.load_folder_stream(
        str(tmp_path), warehouse, files_per_run=2
    ).awaitTermination()

    write_landing_file(
        "from the archive.json", document("C2", agent_name="first"), day=0
    )
    write_landing_file("again.json", document("C1", agent_name="third"), day=500)
    query = loads.load_folder_stream(str(tmp_path), warehouse, every="1 second")
    while len(query.recentProgress) < 2:
        query.awaitTermination(1)
    query.stop()

    assert to_tuples(
        warehouse.read(AGENT_MART).select("agent_name", "total_calls")
    ) == [("First", 2)]
    assert to_tuples(warehouse.read(FILE_QUARANTINE).select("reason")) == [
        ("bad_json",)
    ]
    assert to_tuples(warehouse.read(RUN_LOG).agg(F.sum("files_listed"))) == [(5,)]


def test_monitor_processes_committed_rows_exactly_once(spark, warehouse):
    def load_call(call_id: str, call_time: str) -> None:
        call_file = make_call_file(
            f"{call_id}.json", document(call_id, timestamp=f"2025-03-03 {call_time}:00")
        )
        run_load(make_dataframe(spark, CALL_FILES, [call_file]), warehouse)

    def refresh_session_sizes() -> list[tuple]:
        return to_tuples(update_monitor(warehouse, "sessions").select("total_calls"))

    assert refresh_session_sizes() == []
    load_call("A", "12:00")
    load_call("B", "13:00")
    with failing_commits(FACT), suppress(OSError):
        load_call("BRIDGE", "12:30")
    assert refresh_session_sizes() == refresh_session_sizes() == [(1,), (1,)]
    load_call("BRIDGE", "12:30")
    assert refresh_session_sizes() == [(3,)]

    rescore_fact(warehouse, Rules(conversion_patterns=()))
    rescored_df = update_monitor(warehouse, "sessions")
    assert to_tuples(rescored_df.select("total_calls", "total_conversions")) == [(3, 0)]
