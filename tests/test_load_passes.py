"""Test scan and shuffle counts during loads, and that every code path stores the same calls."""

import re

import pytest

from callhouse import schemas
from callhouse.operators import keys, silver
from callhouse.plans import exports, intake
from callhouse.storage.table import Table, empty_dataframe
from callhouse.storage.warehouse import BRONZE, RECORD_QUARANTINE, SILVER
from tests.support import (
    assert_same_rows,
    at,
    call,
    make_dataframe,
    get_query_plan,
    record,
    to_tuples,
)


@pytest.fixture
def restore(spark, warehouse, like_a_cluster, tmp_path, capsys, monkeypatch):
    """Export and reload calls with the given IDs; return the counts and the silver input plan."""
    plans, original_append = [], Table.append

    def append_spy(table, df):
        projected = df.select(*schemas.CALL.names, "source_file")
        projected.collect()
        plans.append(get_query_plan(projected, capsys))
        return original_append(table, df)

    def export_and_load(call_ids):
        folder = str(tmp_path / "export")
        exports.export_documents(
            make_dataframe(spark, SILVER, map(call, call_ids)), folder
        )
        return tuple(exports.load_export(folder, warehouse).values()), plans[0]

    monkeypatch.setattr(Table, "append", append_spy)
    return export_and_load


def get_executed_operators(plan: str) -> list[str]:
    final_plan = plan.partition("== Initial Plan ==")[0]
    return re.findall(r"\b(Scan parquet|Exchange|SortMergeJoin)\b", final_plan)


def test_large_export_without_duplicates_loads_in_one_scan(restore, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 2)
    counts, plan = restore("ABCDE")
    assert counts == (5, 5, 0, 0)
    assert get_executed_operators(plan) == ["Scan parquet"]
    assert "SortMergeJoin" not in plan


def test_large_export_with_few_duplicates_loads_in_one_scan(restore, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 2)
    counts, plan = restore([*"ABCDE", " A"])
    assert counts == (6, 5, 0, 1)
    assert get_executed_operators(plan).count("Scan parquet") == 1


def test_large_export_with_many_duplicates_loads_in_one_scan(restore, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 2)
    counts, plan = restore([*"ABCDE", " A", " B", " C"])
    assert counts == (8, 5, 0, 3)
    assert get_executed_operators(plan).count("Scan parquet") == 1


@pytest.mark.parametrize("broadcast_keys", [keys.BROADCAST_KEYS, 8, 0])
@pytest.mark.parametrize("single_calls", [1, 20])
def test_all_deduplication_strategies_keep_the_same_rows(
    spark, like_a_cluster, monkeypatch, broadcast_keys, single_calls
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast_keys)
    expected = [record("copied"), record("untimed", received_at=None)]
    expected += [record("", source_file=None, received_at=None, transcript_text=None)]
    expected += [record(f"C{n}") for n in range(single_calls)]
    dropped = [
        record("copied"),
        record("copied", received_at=at(hours=1)),
        record("untimed"),
    ]
    dropped += [record(None), *map(record, "SSTUV")]
    batch = make_dataframe(spark, BRONZE, dropped + expected)
    stored = make_dataframe(spark, SILVER, map(call, [None, *"STUVVW"]))
    actual = keys.deduplicate_new_rows(
        batch, stored, "call_id", silver.ARRIVAL_ORDER, batch.count()
    )
    assert_same_rows(actual, make_dataframe(spark, BRONZE, expected))


def test_records_are_validated_in_one_pass_and_reread_only_for_new_calls(
    spark, warehouse
):
    rows = [*map(record, "ABCC"), record(None)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # As with a micro-batch, this source allows neither predicate pushdown nor column pruning.
    records = make_dataframe(spark, BRONZE, rows).mapInArrow(
        count_rows, schemas.RAW_RECORDS
    )
    for inserted, passes in [(3, 3), (0, 1)]:
        rows_read.value = 0
        stats = intake.load_records(records, warehouse, silver.ARRIVAL_ORDER)
        assert stats == intake.RecordIngestStats(5, {"missing_call_id": 1}, inserted)
        assert rows_read.value == passes * len(rows)


@pytest.mark.parametrize("broadcast_keys", [keys.BROADCAST_KEYS, 0])
def test_invalid_records_are_quarantined_unchanged_and_never_displace_valid_ones(
    spark, warehouse, like_a_cluster, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast_keys)
    # Synthetic errors: a missing transcript, an invalid timestamp and a duplicated all-null record.
    invalid = [record("A", received_at=at(hours=-2), transcript_text=None)]
    invalid += [record("B", raw_timestamp="soon"), {}, {}]
    valid = [record(" A", received_at=at(hours=-1)), *map(record, "ACCD")]
    records = make_dataframe(spark, BRONZE, invalid + valid)

    stats = intake.load_records(records, warehouse, silver.ARRIVAL_ORDER)
    reasons = {"missing_transcript_text": 1, "bad_timestamp": 1, "missing_call_id": 2}
    assert stats == intake.RecordIngestStats(9, reasons, 3)
    quarantined = warehouse.read(RECORD_QUARANTINE).select(*records.columns)
    assert_same_rows(quarantined, make_dataframe(spark, BRONZE, invalid))
    sources = sorted(to_tuples(warehouse.read(SILVER).select("call_id", "source_file")))
    assert sources == [
        ("A", "bronze/ A.json"),
        ("C", "bronze/C.json"),
        ("D", "bronze/D.json"),
    ]


def test_batches_without_valid_records_do_not_write_to_silver(spark, warehouse):
    for empty_df in (
        empty_dataframe(spark, schemas.RAW_RECORDS),
        make_dataframe(spark, BRONZE, []),
    ):
        assert intake.load_records(empty_df, warehouse) == intake.RecordIngestStats(
            0, {}, 0
        )
    stats = intake.load_records(make_dataframe(spark, BRONZE, [record(" ")]), warehouse)
    assert stats == intake.RecordIngestStats(1, {"empty_call_id": 1}, 0)
    assert warehouse.table(SILVER).version == 0
