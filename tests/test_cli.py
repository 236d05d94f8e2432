"""End-to-end CLI tests on synthetic calls."""

import json

import pytest

from callhouse.cli import main
from callhouse.storage.warehouse import SILVER, Warehouse
from tests.support import make_call_file, document, make_dataframe, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        main([str(argument) for argument in argv], spark)
        return capsys.readouterr().out

    return run_command


def test_commands_run_end_to_end(run, tmp_path):
    files = [make_call_file(f"{n}.json", document(f"C{n}")) for n in range(5)]
    source = write_files(tmp_path / "source", files)
    warehouse = tmp_path / "warehouse"
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"conversion_patterns": ["no deal"]}')
    conversions_sql = "SELECT 'sold ' || total_conversions FROM gold_agent_performance WHERE agent_name = :a"

    assert (
        json.loads(run("load", source, warehouse, "--batch-size", 2))["files_listed"]
        == 2
    )
    run("stream", source, warehouse)
    assert json.loads(run("incremental", warehouse))["gold_records_created"] == 0
    assert "backlog_after" in run("catch-up", warehouse)
    assert "sold 5" in run(
        "sql", warehouse, conversions_sql, "--parameter", "a=Ana Velm"
    )
    assert "Ana Velm" in run("status", source, warehouse)
    assert "foreign_key" in run("audit", warehouse)
    assert "2025-03-03 11:15:00" in run("monitor", warehouse, "wallboard")
    assert "stored_at" in run("monitor", warehouse, "delays")
    assert "kpi_cards" in run("dashboard", warehouse, tmp_path / "dashboard")
    assert json.loads(run("export", warehouse, tmp_path / "export"))["documents"] == 5
    assert "updated" in run("rescore", warehouse, "--rules", rules_path)
    assert "sold 0" in run(
        "sql", warehouse, conversions_sql, "--parameter", "a=Ana Velm"
    )
    assert "outcome" in run("reprocess", warehouse)
    run("compact", warehouse)
    assert (
        json.loads(run("archive", warehouse, tmp_path / "archive", "2026-01-01"))[
            SILVER
        ]
        == 5
    )
    assert json.loads(run("restore", tmp_path / "export", warehouse))["inserted"] == 5


def test_layers_can_be_loaded_separately(run, tmp_path):
    files = [make_call_file("good.json", document()), make_call_file("cut.json", b"{")]
    source = write_files(tmp_path / "source", files)
    warehouse = tmp_path / "warehouse"
    assert json.loads(run("ingest", source, warehouse))["unreadable"] == 1
    assert json.loads(run("clean", warehouse))["inserted"] == 1
    assert json.loads(run("incremental", warehouse))["gold_records_created"] == 1


def test_loads_files_packed_into_parquet(run, spark, tmp_path):
    source = tmp_path / "packed"
    warehouse = tmp_path / "warehouse"
    make_dataframe(
        spark, "call_files", [make_call_file("a.json", document())]
    ).write.parquet(str(source))
    run("stream", source, warehouse, "--packed")
    rerun_report = json.loads(run("load", source, warehouse, "--packed"))
    assert (rerun_report["files_listed"], rerun_report["silver_records_processed"]) == (
        1,
        0,
    )


def test_named_query_writes_all_rows(run, spark, awkward_dir, tmp_path):
    run("query", "weekday_hour_profile", awkward_dir, "--output", tmp_path / "hours")
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 168


def test_missing_source_does_not_raise(run, tmp_path):
    source = tmp_path / "nowhere"
    warehouse = tmp_path / "warehouse"
    assert (
        json.loads(run("load", source, warehouse, "--prefix", "any"))["files_listed"]
        == 0
    )
    assert "total_files" in run("status", source, warehouse)


def test_score_command_uses_saved_models(run, spark, awkward_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    model_dir = tmp_path / "models"
    Warehouse(spark, str(warehouse)).adopt(SILVER, f"{awkward_dir}/{SILVER}.parquet")
    with pytest.raises(FileNotFoundError, match="train them first"):
        run("score", warehouse, model_dir)
    run("train", warehouse, f"{awkward_dir}/call_reviews.parquet", model_dir)
    counts = [
        json.loads(run("score", warehouse, model_dir))["calls_scored"] for _ in range(2)
    ]
    assert counts == [Warehouse(spark, str(warehouse)).table(SILVER).count(), 0]


def test_command_propagates_step_failure(run, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("restore", tmp_path / "nowhere", tmp_path / "warehouse")
