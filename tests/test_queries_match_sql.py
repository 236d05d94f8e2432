"""Test that every query with reference SQL returns the same rows as that SQL."""

import codecs
from contextlib import suppress
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from callhouse import queries
from callhouse.queries import records_sql, shared_sql
from tests.support import assert_same_rows, run_sql, write_dataset

QUERIES = queries.get_query_registry()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, like_a_cluster, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        fixed_row_counts = {"sampled_rule_preview": 4, "daily_volume_forecast": 28}
        assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
            name, 0
        )


def strip_bom(payload: bytes) -> bytes:
    for encoding in ("utf-8", "utf-16-le", "utf-16-be"):
        if payload.startswith(codecs.encode("\ufeff", encoding)):
            with suppress(UnicodeDecodeError):
                return payload.decode(encoding)[1:].encode()
    return payload


def test_reprocessed_files_match_sql_on_python_decoded_payloads(
    spark, sample_dir, tmp_path
):
    join_clause = f"({records_sql.FILE_QUARANTINE}) ON object_key = source_file"
    quarantined = run_sql(
        sample_dir, f"FROM call_files SEMI JOIN {join_clause}"
    ).to_pylist()
    decoded = [file | {"payload": strip_bom(file["payload"])} for file in quarantined]
    files_sql = (
        f"FROM '{write_dataset(tmp_path, {'call_files': decoded})}/call_files.parquet'"
    )
    timezone_pattern = "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$"
    parsed_sql = f"""(
        SELECT * REPLACE (regexp_replace(raw_timestamp, '{timezone_pattern}', '') AS raw_timestamp)
        FROM ({shared_sql.parse_files(files_sql)}))"""
    columns = ("call_id", "agent_name", "call_timestamp", "transcript_text")
    statement = f"""
        WITH fates AS MATERIALIZED (
            SELECT *, CASE
                WHEN reason IS NOT NULL THEN 'rejected'
                WHEN call_id IN (SELECT call_id
                                 FROM ({shared_sql.silver_after_load(shared_sql.VALIDATED_FILES)}))
                    THEN 'already_stored'
                WHEN source_file = min(source_file) OVER (PARTITION BY call_id, reason)
                    THEN 'loaded'
                ELSE 'repeated' END AS outcome
            FROM ({shared_sql.validate_records(parsed_sql, "file_reason")}))
        SELECT source_file, old.reason, fates.reason, outcome,
               {", ".join(f"if(outcome = 'rejected', NULL, fates.{name})" for name in columns)},
               is_conversion, upsell_amount, sentiment_score
        FROM fates JOIN ({records_sql.FILE_QUARANTINE}) AS old USING (source_file)
        LEFT JOIN ({shared_sql.build_fact("SELECT * FROM fates WHERE outcome = 'loaded'")}) AS scored
            ON outcome = 'loaded' AND scored.call_id = fates.call_id"""
    actual = QUERIES["quarantine_reprocess"](spark, sample_dir)
    assert_same_rows(actual, run_sql(sample_dir, statement))
