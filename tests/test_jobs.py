"""Tests for write jobs: idempotency, batch limits and failure recovery. All calls are synthetic."""

import codecs
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from callhouse import Rules, Warehouse, run_incremental, run_load
from callhouse.operators import keys
from callhouse.operators.marts import DAILY_MART_SPEC
from callhouse.plans import exports, gold, intake, marts, recovery, retention
from callhouse.queries import loads, reports
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage import warehouse as tables
from callhouse.storage.warehouse import (
    AGENT_MART,
    BRONZE,
    DAILY_MART,
    FACT,
    RUN_LOG,
    SILVER,
)
from callhouse.streaming.loads import load_folder_stream
from tests.awkward_tables import FILES, RECORDS
from tests.support import (
    assert_same_rows,
    at,
    to_multiset,
    call,
    make_call_file,
    document,
    make_fact_row,
    failing_commits,
    make_dataframe,
    to_tuples,
    write_files,
)

LOADED_TABLES = (
    tables.FILE_QUARANTINE,
    SILVER,
    tables.CALL_QUARANTINE,
    FACT,
    AGENT_MART,
    DAILY_MART,
)
AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "last_updated", "quarantined_at")
OVERFLOW_TRANSCRIPT = "add the 5551234567"


def snapshot_tables(warehouse) -> dict:
    return {
        name: to_multiset(warehouse.read(name).drop(*AUDIT_TIMESTAMP_COLUMNS))
        for name in LOADED_TABLES
    }


def sorted_column_values(warehouse, table: str, column: str = "call_id") -> list:
    return sorted(value for (value,) in to_tuples(warehouse.read(table).select(column)))


def append_rows(warehouse, table: str, rows) -> None:
    rows = make_dataframe(warehouse.spark, table, rows).selectExpr(
        "*", "NULL AS source_file"
    )
    warehouse.table(table).append(rows)


def assert_marts_match_fact(warehouse) -> None:
    for name, mart in marts.MARTS.items():
        assert_same_rows(
            warehouse.read(name).select(*mart.columns), mart.of(warehouse.read(FACT))
        )


@pytest.fixture(scope="module")
def files(spark):
    return make_dataframe(spark, CALL_FILES, FILES)


@pytest.fixture(scope="module")
def unbroken(spark, files, tmp_path_factory) -> dict:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    run_load(files, warehouse)
    assert_marts_match_fact(warehouse)
    return snapshot_tables(warehouse)


def test_second_load_writes_only_run_log_entry(files, warehouse):
    first_run = run_load(files, warehouse)
    versions = [warehouse.table(name).version for name in LOADED_TABLES]
    second_run = run_load(files, warehouse)

    assert [warehouse.table(name).version for name in LOADED_TABLES] == versions
    assert replace(second_run, duration_seconds=0) == replace(
        first_run,
        silver_records_processed=0,
        gold_records_created=0,
        duration_seconds=0,
    )
    assert sorted_column_values(warehouse, RUN_LOG, "run_number") == [1, 2]
    assert min(sorted_column_values(warehouse, RUN_LOG, "duration_seconds")) > 0


def test_quarantine_preserves_payloads_and_reasons(unbroken):
    payloads = {file["object_key"]: file["payload"] for file in FILES}
    quarantined_files = unbroken[tables.FILE_QUARANTINE]
    assert len(quarantined_files) == 10
    assert all(payload == payloads[key] for key, *_, payload in quarantined_files)
    assert [(row[0], row[-1]) for row in unbroken[tables.CALL_QUARANTINE]] == [
        ("F2", "amount_overflow")
    ]


@pytest.mark.parametrize("table", LOADED_TABLES)
def test_load_rerun_recovers_from_any_commit_failure(files, warehouse, unbroken, table):
    warehouse.create_missing()
    with failing_commits(table), pytest.raises(OSError):
        run_load(files, warehouse)
    run_load(files, warehouse)
    assert snapshot_tables(warehouse) == unbroken
    assert sorted_column_values(warehouse, RUN_LOG, "status") == ["failed", "succeeded"]


def test_load_above_broadcast_threshold_produces_same_tables(
    files, warehouse, unbroken, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    run_load(files, warehouse, batch_size=6)
    run_load(files, warehouse)
    assert snapshot_tables(warehouse) == unbroken


def test_task_retries_do_not_affect_rows_or_counters(files, warehouse, unbroken):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    run = run_load(files.mapInArrow(fail_first_attempt, files.schema), warehouse)
    assert (run.files_listed, run.files_unreadable) == (17, 5)
    assert snapshot_tables(warehouse) == unbroken


def test_catalog_queries_do_not_modify_live_warehouse(spark, files, warehouse):
    run_load(files, warehouse, batch_size=6)
    run_load(files, warehouse, stop_after="silver")
    before = snapshot_tables(warehouse)

    assert reports.silver_stats(spark, warehouse.root).first().total_records == 6
    new_facts_df = loads.gold_incremental_update(spark, warehouse.root)
    assert sorted(row.call_id for row in new_facts_df.collect()) == [
        "40417",
        "F3",
        "ORPHAN",
    ]
    assert snapshot_tables(warehouse) == before


def test_directory_load_with_batch_size_selects_first_files_by_key(warehouse, tmp_path):
    source = write_files(
        tmp_path, [make_call_file(f"{name}.json", document(name)) for name in "bCa"]
    )
    assert run_load(source, warehouse, batch_size=2).files_listed == 2
    assert sorted_column_values(warehouse, FACT) == ["C", "a"]


def test_table_directory_and_stream_sources_produce_same_tables(
    spark, data_root, tmp_path
):
    hidden_files = [
        make_call_file(name, document(name))
        for name in ("_x.json", ".y.json", "_dir/z.json")
    ]
    files = (
        Dataset(spark, str(data_root / "sf0.001"))
        .read(CALL_FILES)
        .toArrow()
        .to_pylist()
    )
    files += [*hidden_files, make_call_file("no bytes.json", b"")]
    files_df = make_dataframe(spark, CALL_FILES, files)
    source_dir = write_files(tmp_path / "source", files)
    warehouses = [
        Warehouse(spark, str(tmp_path / name)) for name in ("table", "folder", "stream")
    ]

    assert intake.ingest_bronze(files_df, warehouses[0]) == intake.ingest_bronze(
        source_dir, warehouses[1]
    )
    assert_same_rows(
        *(
            warehouse.read(BRONZE).drop("received_at", "ingested_at")
            for warehouse in warehouses[:2]
        )
    )
    run_load(files_df, warehouses[0])
    run_load(source_dir, warehouses[1])
    load_folder_stream(source_dir, warehouses[2]).awaitTermination()
    quarantined = [
        to_multiset(
            warehouse.read(tables.FILE_QUARANTINE).drop(
                "received_at", *AUDIT_TIMESTAMP_COLUMNS
            )
        )
        for warehouse in warehouses
    ]
    assert quarantined[0] == quarantined[1] == quarantined[2]
    assert (
        sorted_column_values(warehouses[0], SILVER)
        == sorted_column_values(warehouses[1], SILVER)
        == sorted_column_values(warehouses[2], SILVER)
    )
    assert {"_x.json", ".y.json", "_dir/z.json"} < set(
        sorted_column_values(warehouses[2], FACT)
    )


def test_records_are_loaded_and_quarantined_once(spark, warehouse):
    records_df = make_dataframe(spark, BRONZE, RECORDS)
    first_run, second_run = (
        intake.load_records(records_df, warehouse) for _ in range(2)
    )
    assert (first_run.inserted, second_run.inserted) == (7, 0)
    assert first_run.rejected == second_run.rejected
    assert first_run.rejected["missing_call_id"] == 2
    assert (
        warehouse.read(tables.RECORD_QUARANTINE).count()
        == sum(first_run.rejected.values())
        == 9
    )
    assert warehouse.read(SILVER).filter("created_at = updated_at").count() == 7


def test_bronze_ingests_each_file_version_once(spark, files, warehouse):
    assert [intake.ingest_bronze(files, warehouse).inserted for _ in range(2)] == [
        10,
        0,
    ]
    overwritten_df = make_dataframe(
        spark, CALL_FILES, [make_call_file("b.json", document(), at(days=1))]
    )
    assert intake.ingest_bronze(overwritten_df, warehouse).inserted == 1
    assert intake.load_records(warehouse.read(BRONZE), warehouse).inserted == 7


def test_limited_incremental_runs_process_latest_first_and_quarantine_overflow(
    warehouse,
):
    calls = [call(f"C{n}", call_timestamp=at(days=n)) for n in range(3)]
    append_rows(
        warehouse,
        SILVER,
        [*calls, call("BIG", OVERFLOW_TRANSCRIPT, call_timestamp=at(days=9))],
    )
    assert run_incremental(warehouse, limit=1).gold_records_created == 0
    assert run_incremental(warehouse, limit=2).gold_records_created == 2
    assert sorted_column_values(warehouse, FACT) == ["C1", "C2"]
    assert [run_incremental(warehouse).gold_records_created for _ in range(2)] == [1, 0]
    assert sorted_column_values(warehouse, tables.CALL_QUARANTINE) == ["BIG"]
    assert_marts_match_fact(warehouse)


def test_catch_up_resumes_at_first_unfinished_month(warehouse):
    calls = [
        call("MARCH"),
        call("BIG", OVERFLOW_TRANSCRIPT, call_timestamp=at(days=40)),
        call("ANCIENT", call_timestamp=datetime(1, 1, 2)),
    ]
    append_rows(warehouse, SILVER, calls)
    assert to_tuples(gold.catch_up(warehouse, max_runs=1)) == [
        (1, date(2025, 4, 1), 1, 0, 0, 2)
    ]
    assert to_tuples(gold.catch_up(warehouse)) == [
        (1, date(2025, 3, 1), 1, 1, 1, 1),
        (2, date(1, 1, 1), 1, 1, 2, 0),
    ]
    assert to_tuples(gold.catch_up(warehouse)) == []
    assert sorted_column_values(warehouse, tables.CALL_QUARANTINE) == ["BIG"]
    assert_marts_match_fact(warehouse)


def test_rescore_updates_only_changed_rows_and_drops_empty_groups(warehouse):
    append_rows(
        warehouse,
        SILVER,
        [call("SAME"), call("MOVED", "deal"), call("BIG", OVERFLOW_TRANSCRIPT)],
    )
    stale_row = make_fact_row("MOVED", agent_name="Gone", call_timestamp=at(days=-9))
    append_rows(
        warehouse, FACT, [make_fact_row("SAME"), make_fact_row("BIG"), stale_row]
    )
    marts.refresh_marts(warehouse)

    rules = Rules(conversion_patterns=("deal",))
    for expected_action in ("updated", "unchanged"):
        actions_df = gold.rescore_fact(warehouse, rules).select(
            "call_id", "merge_action"
        )
        assert dict(to_tuples(actions_df)) == {
            "SAME": "unchanged",
            "MOVED": expected_action,
            "BIG": "kept",
        }

    updated_df = warehouse.read(FACT).filter("updated_at > created_at")
    assert to_tuples(updated_df.select("call_id", "is_conversion", "created_at")) == [
        ("MOVED", True, at())
    ]
    assert sorted_column_values(warehouse, AGENT_MART, "agent_name") == ["Ana Velm"]
    assert gold.count_quarantined_calls(warehouse) == 0
    assert sorted_column_values(warehouse, tables.CALL_QUARANTINE) == ["BIG"]
    assert_marts_match_fact(warehouse)


def test_incremental_mart_refresh_matches_full_rebuild(spark, sample_dir, warehouse):
    batches = Dataset(spark, sample_dir).read(FACT).randomSplit([1.0] * 7, seed=1)
    for batch_index, batch_df in enumerate(batches):
        warehouse.table(FACT).append(batch_df)
        # After compaction, the next refresh can't identify the rows appended since the last one.
        if batch_index == 4:
            warehouse.table(FACT).compact()
        if batch_index in (0, 1, 5, 6):
            marts.refresh_marts(warehouse)
            assert_marts_match_fact(warehouse)


def test_mart_refresh_updates_timestamps_only_for_changed_rows(warehouse):
    timestamps = []
    for rows in (
        [make_fact_row("A", agent_name="Idle"), make_fact_row("B")],
        [make_fact_row("C")],
    ):
        append_rows(warehouse, FACT, rows)
        marts.refresh_marts(warehouse)
        timestamps.append(
            dict(
                to_tuples(
                    warehouse.read(AGENT_MART).select("agent_name", "last_updated")
                )
            )
        )
    assert timestamps[1]["Idle"] == timestamps[0]["Idle"]
    assert timestamps[1]["Ana Velm"] > timestamps[0]["Ana Velm"]


def test_recompute_updates_only_affected_days_and_is_idempotent(spark, warehouse):
    append_rows(
        warehouse,
        FACT,
        [make_fact_row("A"), make_fact_row("OTHER DAY", call_timestamp=at(days=1))],
    )
    marts.refresh_marts(warehouse)
    unaffected_rows = to_multiset(
        warehouse.read(DAILY_MART).filter("metric_date = '2025-03-04'")
    )

    late_rows = [make_fact_row("LATE", upsell_amount=Decimal(5))]
    append_rows(warehouse, FACT, late_rows)
    for calls_before in (1, 2):
        recomputed_df = marts.recompute_affected_days(
            warehouse, make_dataframe(spark, FACT, late_rows)
        )
        assert to_tuples(
            recomputed_df.select(DAILY_MART_SPEC.key, "total_calls", "calls_before")
        ) == [(date(2025, 3, 3), 2, calls_before)]
    assert (
        to_multiset(warehouse.read(DAILY_MART).filter("metric_date = '2025-03-04'"))
        == unaffected_rows
    )
    marts.refresh_marts(warehouse)
    assert_marts_match_fact(warehouse)


def test_dashboard_export_overwrites_previous_only_on_success(
    spark, sample_dir, awkward_dir, tmp_path, capsys, monkeypatch
):
    def export(data_dir: str) -> dict:
        dataset = Dataset(spark, data_dir)
        return exports.export_dashboard(
            dataset.read(SILVER), dataset.read(FACT), str(tmp_path)
        )

    assert export(sample_dir) == (exported := export(awkward_dir))
    monkeypatch.setattr(
        exports.durations, "boxplot", lambda fact_df: fact_df.select("no such column")
    )
    with pytest.raises(Exception, match="no such column"):
        export(sample_dir)
    monkeypatch.undo()

    assert len(exported) == 11
    for name in exported:
        actual = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(actual, getattr(reports, name)(spark, awkward_dir))
    assert "only showing top 5 rows" in capsys.readouterr().out


def test_dashboard_export_reports_missing_columns_before_writing(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    fact_df = dataset.read(FACT).drop("is_conversion", "upsell_product")
    with pytest.raises(ValueError, match="is_conversion, upsell_product"):
        exports.export_dashboard(dataset.read(SILVER), fact_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_document_export_overwrites_previous(spark, tmp_path):
    for call_id in ("OLD", "NEW"):
        exports.export_documents(
            make_dataframe(spark, SILVER, [call(call_id, "")]), str(tmp_path)
        )
    expected = [("NEW", "Ana Velm", "2025-03-03T12:00:00", "")]
    assert to_tuples(exports.read_documents(spark, str(tmp_path))) == expected
    for recursive in (False, True):
        actual = spark.read.json(str(tmp_path), recursiveFileLookup=recursive)
        assert to_tuples(actual.select("call_id")) == [("NEW",)]


def test_load_export_counts_each_call_as_inserted_rejected_or_duplicate(
    spark, warehouse, tmp_path
):
    calls = [call("A", "second"), call(" A", "first\r\n\u2028🙂"), call("B", " ")]
    calls.append(call("C", agent_name=""))
    export_dir, load_counts = tmp_path / "export", []
    for _ in range(2):
        exports.export_documents(make_dataframe(spark, SILVER, calls), str(export_dir))
        # Add an intentionally corrupt line, a blank line and a valid line.
        (export_dir / "more.json").write_bytes(
            b"\xff{\n\n" + document("D").replace(b"\n", b"\r")
        )
        load_counts.append(
            tuple(exports.load_export(str(export_dir), warehouse).values())
        )
    assert load_counts == [(6, 3, 2, 1), (6, 0, 2, 4)]
    assert sorted_column_values(warehouse, SILVER) == ["A", "C", "D"]
    assert "first 🙂" in sorted_column_values(warehouse, SILVER, "transcript_text")
    reasons = sorted_column_values(warehouse, tables.FILE_QUARANTINE, "reason")
    assert reasons == ["bad_encoding", "empty_transcript"]


@pytest.mark.parametrize("breaks_at", [FACT, tables.FILE_QUARANTINE])
def test_reprocess_quarantine_is_idempotent_after_commit_failure(
    spark, warehouse, breaks_at
):
    def make_offset_document(call_id: str, utc_offset: str, **overrides) -> bytes:
        return document(
            call_id, timestamp=f"2025-03-03T12:00:00{utc_offset}", **overrides
        )

    def make_utf16_document(call_id: str, encoding: str) -> bytes:
        text = "\ufeff" + document(call_id).decode().replace("Hello", "🙂" * 50_000)
        return text.encode(encoding)

    cases = {
        "a": (codecs.BOM_UTF8 + document("A"), "bad_json", None, "loaded"),
        "b": (make_utf16_document("A", "utf-16-le"), "bad_encoding", None, "repeated"),
        "c": (make_utf16_document("C", "utf-16-be"), "bad_encoding", None, "loaded"),
        "d": (
            make_offset_document("KNOWN", "Z"),
            "bad_timestamp",
            None,
            "already_stored",
        ),
        "e": (
            make_offset_document("BIG", "-23:59", transcript_text=OVERFLOW_TRANSCRIPT),
            "bad_timestamp",
            None,
            "loaded",
        ),
        "f": (
            make_offset_document("F", "+24:00"),
            "bad_timestamp",
            "bad_timestamp",
            "rejected",
        ),
        "g": (codecs.BOM_UTF8 * 2 + document("G"), "bad_json", "bad_json", "rejected"),
        "h": (
            make_utf16_document("H", "utf-16-le") + b"\x00\xd8",
            "bad_encoding",
            "bad_encoding",
            "rejected",
        ),
        "i": (
            make_utf16_document("I", "utf-16-be")[:-1],
            "bad_encoding",
            "bad_encoding",
            "rejected",
        ),
        "j": (codecs.BOM_UTF8 + b"{}", "bad_json", "missing_call_id", "rejected"),
    }
    invalid_files = [
        make_call_file(f"{name}.json", payload) for name, (payload, *_) in cases.items()
    ]
    files = make_dataframe(
        spark,
        CALL_FILES,
        [*invalid_files, make_call_file("known.json", document("KNOWN"))],
    )
    run_load(files, warehouse)
    with failing_commits(breaks_at), pytest.raises(OSError):
        recovery.reprocess_quarantine(warehouse)

    reprocessed_df = recovery.reprocess_quarantine(warehouse).orderBy("source_file")
    outcomes = to_tuples(reprocessed_df.select("old_reason", "new_reason", "outcome"))
    assert outcomes == [case[1:] for case in cases.values()]
    assert sorted_column_values(warehouse, FACT) == ["A", "C", "KNOWN"]
    assert sorted_column_values(warehouse, tables.CALL_QUARANTINE) == ["BIG"]
    assert set(sorted_column_values(warehouse, SILVER, "call_timestamp")) == {at()}
    assert_marts_match_fact(warehouse)
    unresolved_df = warehouse.read(tables.FILE_QUARANTINE).filter("resolved_as IS NULL")
    assert dict(to_tuples(unresolved_df.select("payload", "reason"))) == {
        payload: reason for payload, _, reason, _ in cases.values() if reason
    }

    before = snapshot_tables(warehouse)
    run_load(files, warehouse)
    rerun_rows = recovery.reprocess_quarantine(warehouse).collect()
    assert {row.outcome for row in rerun_rows} == {"rejected"}
    assert snapshot_tables(warehouse) == before


@pytest.mark.parametrize(
    "breaks_at", [f"archive/{FACT}", f"ware house/{SILVER}", DAILY_MART]
)
def test_expired_calls_are_archived_exactly_once_after_commit_failure(
    spark, warehouse, tmp_path, breaks_at
):
    expired_fields = {
        "call_timestamp": at(microseconds=-1),
        "agent_name": "Gone",
        "created_at": None,
    }
    append_rows(
        warehouse,
        SILVER,
        [
            call("OLD", **expired_fields),
            call("UNSCORED", **expired_fields),
            call("NEW"),
        ],
    )
    append_rows(
        warehouse,
        FACT,
        [
            make_fact_row("OLD"),
            make_fact_row("NEW", **expired_fields),
            make_fact_row("ORPHAN", **expired_fields),
        ],
    )
    marts.refresh_marts(warehouse)
    before = {table: to_multiset(warehouse.read(table)) for table in (SILVER, FACT)}
    archive = Warehouse(spark, str(tmp_path / "archive"))

    with failing_commits(breaks_at), pytest.raises(OSError):
        retention.archive_expired(warehouse, archive, at())
    assert set(sorted_column_values(warehouse, FACT)) <= {
        *sorted_column_values(warehouse, SILVER),
        "ORPHAN",
    }
    retention.archive_expired(warehouse, archive, at())
    assert retention.archive_expired(warehouse, archive, at()) == {SILVER: 0, FACT: 0}

    for table in (SILVER, FACT):
        assert sorted_column_values(warehouse, table) == ["NEW"]
        assert (
            to_multiset(warehouse.read(table)) + to_multiset(archive.read(table))
            == before[table]
        )
    assert_marts_match_fact(warehouse)
