"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from callhouse import queries
from callhouse.operators import backlog, keys, scoring, silver
from callhouse.plans import intake, retention
from callhouse.sources.dataset import CALL_FILES, Dataset
from callhouse.storage.scratch import checkpointed
from callhouse.storage.warehouse import BRONZE, FACT, SILVER
from tests.support import get_query_plan

READ_ONLY_QUERIES = [
    name
    for name, query in queries.get_query_registry().items()
    if query.__module__.endswith((".reports", ".scores", ".audits"))
]


@pytest.fixture
def data(spark, awkward_dir, like_a_cluster) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def plan_of_query(data, capsys):
    return lambda name: get_query_plan(
        queries.get_query_registry()[name](data.spark, data.folder), capsys
    )


def shuffled_columns(plan: str) -> str:
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_python_udfs_and_non_equi_joins(plan_of_query, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas", plan_of_query(name)
    )


def test_scoring_scans_transcript_once_per_rule_family_without_shuffle(data, capsys):
    plan = get_query_plan(
        scoring.fact_rows(scoring.score_calls(data.read(SILVER))), capsys
    )
    assert "Exchange" not in plan
    for fragment in ("lower(", "ahead|yes", "warranty", "[^a-z]"):
        assert plan.count(fragment) == 1


def test_filtering_invalid_records_does_not_clean_or_parse_twice(data, capsys):
    cleaning_plan = get_query_plan(silver.clean_calls(data.read(BRONZE)), capsys)
    assert cleaning_plan.count("regexp_replace(transcript_text") == 1
    validated = silver.validate_files(data.read(CALL_FILES))
    parse_count = get_query_plan(validated, capsys).count("from_json")
    assert (
        get_query_plan(validated.where("reason IS NULL"), capsys).count("from_json")
        == parse_count
    )


@pytest.mark.parametrize(
    "name",
    """unprocessed_calls_newest repeated_call_audit ingest_funnel_daily sentiment_keyword_effects
    warehouse_constraint_audit agent_talk_share""".split(),
)
def test_transcripts_are_not_shuffled(plan_of_query, name):
    shuffled = shuffled_columns(plan_of_query(name))
    assert shuffled and "_text" not in shuffled


@pytest.mark.parametrize(
    "name", ["source_inventory", "source_next_batch", "warehouse_status"]
)
def test_listings_push_down_prefix_filter_and_prune_content_columns(
    plan_of_query, name
):
    plan = plan_of_query(name)
    assert "StringStartsWith(object_key,bronze/)" in plan
    assert "payload" not in plan and "transcript_text" not in plan


def test_small_backlog_is_fetched_without_shuffling_stored_calls(data, capsys):
    unscored = backlog.get_unscored_calls_by_id(data.read(SILVER), data.read(FACT))
    assert not shuffled_columns(get_query_plan(unscored, capsys))


def test_large_load_deduplicates_without_shuffling_transcripts(
    data, warehouse, capsys, monkeypatch
):
    def checkpoint_spy(df):
        plans.append(get_query_plan(df, capsys))
        return checkpointed(df)

    plans = []
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(keys, "checkpointed", checkpoint_spy)
    assert intake.load_records(data.read(BRONZE), warehouse).inserted
    records = silver.with_clean_id(silver.valid_records(data.read(BRONZE)))
    stored = warehouse.read(SILVER)
    new_rows = keys.deduplicate_new_rows(
        records, stored, "call_id", silver.LISTING_ORDER, None
    )
    assert new_rows is None and len(plans) == 2
    for shuffled in map(shuffled_columns, plans):
        assert "call_id" in shuffled and "_text" not in shuffled


def test_expired_fact_rows_are_flagged_without_shuffle(data, capsys):
    is_expired = F.year("call_timestamp") < 2025
    plan = get_query_plan(
        retention.with_expired_flag(data.read(FACT), data.read(SILVER), is_expired),
        capsys,
    )
    assert not shuffled_columns(plan) and "transcript_text" not in plan


def test_stratified_sample_applies_group_limit_before_shuffle(plan_of_query):
    assert re.search(r"row_number\(\), 3, Partial", plan_of_query("review_sample"))


def test_anti_join_broadcasts_only_when_batch_is_known_to_be_small(data, capsys):
    def get_plan(batch_rows):
        batch, stored = data.read(SILVER), data.read(FACT)
        return get_query_plan(
            keys.anti_join_stored(batch, stored, ["call_id"], batch_rows), capsys
        )

    assert "SortMergeJoin" not in get_plan(100)
    assert "Broadcast" not in get_plan(None)
    assert "Broadcast" not in get_plan(keys.BROADCAST_KEYS + 1)


def test_month_filter_prunes_partitions(data, warehouse, capsys):
    warehouse.table(FACT).append(data.read(FACT))
    march = warehouse.read(FACT).where(F.col("call_month") == "2025-03-01")
    assert re.search(
        r"PartitionFilters: .*call_month.* = 2025-03-01", get_query_plan(march, capsys)
    )
