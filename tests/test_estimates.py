"""Sketch and sample estimates stay within their documented error bounds."""

import random
import re
from collections import Counter
from math import sqrt

import numpy as np
import pytest

from callhouse.queries import reports, scores, scores_sql
from callhouse.storage.warehouse import SILVER
from tests.support import to_multiset, call, run_sql, to_tuples, write_dataset


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir, like_a_cluster) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def check_active_agents(spark, data_dir):
    periods = {
        grain: f"date_trunc('{grain}', call_timestamp)" for grain in ("day", "month")
    }
    statement = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT agent_name)
            FROM {SILVER} GROUP BY 2"""
        for grain, start in {**periods, "all": "NULL"}.items()
    )
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(data_dir, statement))}
    estimates = {
        row[:3]: row[3]
        for row in to_tuples(reports.approx_active_agents(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)
    assert min(estimates.values()) >= 1


def check_frequent_phrases(spark, data_dir):
    exact = Counter()
    for _, _, speaker, text in to_tuples(run_sql(data_dir, scores_sql.SPEAKER_TURNS)):
        words = re.findall(r"\w+", text.lower()) if speaker == "customer" else []
        exact.update(
            " ".join(words[start : start + 3]) for start in range(len(words) - 2)
        )
    total = exact.total()
    estimates = dict(to_tuples(scores.approx_frequent_phrases(spark, data_dir)))
    assert {
        phrase for phrase, count in exact.items() if count * 1000 >= total
    } <= estimates.keys()
    for phrase, estimate in estimates.items():
        assert exact[phrase] >= 0.0008 * total
        assert abs(estimate - exact[phrase]) <= 0.0002 * total


def test_approx_active_agents_within_error_bounds(spark, data_dir):
    check_active_agents(spark, data_dir)


def test_approx_frequent_phrases_within_error_bounds(spark, data_dir):
    check_frequent_phrases(spark, data_dir)


def test_empty_name_counts_as_active_agent(spark, tmp_path):
    check_active_agents(
        spark, write_dataset(tmp_path, {SILVER: [call("C", agent_name="")]})
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    # Synthetic turns: random numbers as words, plus recurring phrases with frequencies above and
    # below the threshold.
    rng = random.Random(8)

    def make_transcript() -> str:
        noise = " ".join(str(rng.randrange(1_000)) for _ in range(12))
        return (
            f"Customer: {noise} Customer: stock phrase {int(rng.expovariate(1 / 30))}"
        )

    calls = [
        call(f"C{n}", make_transcript(), agent_name=f"A{n}") for n in range(40_000)
    ]
    data_dir = write_dataset(tmp_path, {SILVER: calls})
    check_frequent_phrases(spark, data_dir)
    check_active_agents(spark, data_dir)


def test_approx_duration_quantiles_within_error_bounds(spark, data_dir):
    durations_pdf = reports.duration_vs_upsell(spark, data_dir).toPandas()
    rows = sorted(to_tuples(reports.approx_duration_quantiles(spark, data_dir)))
    assert [row[1] for row in rows] == [25, 50, 75, 95, 99] * 2
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for label, percentile, call_count, seconds in rows:
        durations = np.array(
            durations_pdf.call_duration_seconds[durations_pdf.conversion_label == label]
        )
        assert call_count == len(durations) and seconds in durations
        assert (durations < seconds).sum() <= (
            percentile / 100 + 0.001
        ) * call_count + 1
        assert (durations <= seconds).sum() >= (
            percentile / 100 - 0.001
        ) * call_count - 1


def test_sampled_preview_is_deterministic_and_within_error_bounds(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT count(*) AS calls, count_if(is_conversion) / calls AS conversion,
                   count_if(upsell_amount > 0) / calls AS upsell,
                   count_if(sentiment_score = 'positive') / calls AS positive,
                   count_if(sentiment_score = 'negative') / calls AS negative
            FROM ({scores_sql.CONVERSION_DETECT})
            JOIN ({scores_sql.UPSELL_EXTRACT}) USING (call_id)
            JOIN ({scores_sql.SENTIMENT_ANALYZE}) USING (call_id)""",
    ).to_pylist()[0]
    preview = to_multiset(scores.sampled_rule_preview(spark, data_dir))
    assert len(preview) == 4
    assert preview == to_multiset(scores.sampled_rule_preview(spark, data_dir))
    for measure, total, sample_size, share in preview:
        assert total == exact["calls"]
        assert abs(sample_size - total / 10) <= 1.5 * sqrt(total)
        assert (
            abs(share - exact[measure]) <= 2 / sqrt(sample_size)
            if sample_size
            else share is None
        )
