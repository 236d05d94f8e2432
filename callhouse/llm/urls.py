"""URL filtering with host/path rules and a character-level classifier for unmatched URLs.

One variable-order Markov model with Witten-Bell smoothing is trained on the URLs that the rules
allow, and another on those they block; see Begleiter, El-Yaniv and Yona, "On Prediction Using
Variable Order Markov Models" (2004). A URL's score is the difference between its two per-character
log-likelihoods, calibrated to a probability on held-out URLs. Implemented entirely with DataFrame
operations.
"""

from collections.abc import Sequence
from math import log
from statistics import fmean
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callhouse.llm.tables import stored
from callhouse.operators.keys import skew_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# Start padding character, end-of-URL marker, and the alphabet size assumed for smoothing.
START, END, ALPHABET_SIZE = "\x02", "\x03", 128
CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, and the longest matching `rule` with its `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased; the path
    runs from there to `?`, `#` or the end. Both are empty for a null URL or one without `://`. Ties
    in rule length go to the first rule. If no rule matches, `rule` and `verdict` are null.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    raw_host, raw_path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )

    def longest_match_value(values: list[str]) -> Column:
        result = F.lit(None).cast("string")
        ranked = sorted(
            zip(rules, values), key=lambda pair: -len(pair[0].host + pair[0].path)
        )
        for rule, value in reversed(ranked):
            host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
            result = F.when(host_matches & path.startswith(rule.path), value).otherwise(
                result
            )
        return result

    return pages.withColumns(
        {
            "host": F.translate(raw_host, ascii_uppercase, ascii_lowercase),
            "path": raw_path,
        }
    ).withColumns(
        {
            "rule": longest_match_value([rule.host + rule.path for rule in rules]),
            "verdict": longest_match_value([rule.verdict for rule in rules]),
        }
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 4,
    min_context_count: int = 3,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add the columns of `apply_rules`, `log_ratio` and `block_probability`; fill in `verdict`.

    A URL that matches no rule is blocked if its probability is strictly above `block_threshold`.
    If either verdict has no training examples, the probability is null and the URL is allowed.
    A null URL is scored as an empty one. All rows are returned; URLs are deduplicated for training.
    """
    key = F.unhex(F.md5(F.coalesce("url", F.lit(""))))
    labeled = apply_rules(pages, rules)
    held_out = F.pmod(F.xxhash64(key), F.lit(CALIBRATION_FOLDS)) == 0
    urls = labeled.select(
        key.alias("key"),
        _normalize_url("url").alias("url"),
        "verdict",
        held_out.alias("held_out"),
    )
    urls = stored(urls.distinct(), "urls")
    ratios = stored(
        _compute_url_log_ratios(urls, max_order, min_context_count), "ratios"
    )
    scores = ratios.select(
        "key", "log_ratio", _calibrate_probability(ratios).alias("probability")
    )

    full_rows = labeled.drop("log_ratio", "block_probability")
    full_rows = full_rows.select(key.alias("key"), F.struct("*").alias("row"))
    scored = skew_join(full_rows, scores, "key", ratios.count(), "left").select(
        "row.*", "log_ratio", F.col("probability").alias("block_probability")
    )
    prediction = F.when(F.col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL for the models: lowercase it and replace every digit with 0."""
    return F.translate(F.lower(F.coalesce(url_col, F.lit(""))), "123456789", "0" * 9)


def _compute_url_log_ratios(
    urls: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute the mean per-character log(P(block) / P(allow)) for each distinct URL."""
    padded = F.concat(F.lit(START * max_order), "url", F.lit(END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    url_ngrams = urls.select(
        "key", "verdict", "held_out", F.explode(ngrams).alias("gram")
    )
    counts = url_ngrams.groupBy("gram").agg(
        *(
            F.count_if((F.col("verdict") == v) & ~F.col("held_out")).alias(v)
            for v in VERDICTS
        )
    )
    ratios = stored(
        _compute_ngram_log_ratios(
            stored(counts, "grams"), max_order, min_context_count
        ),
        "grams",
    )
    # Decimal sums are order-independent, which keeps the verdicts deterministic.
    mean = F.avg(F.col("log_ratio").cast("decimal(14,9)")).cast("double")
    return (
        skew_join(url_ngrams, ratios, "gram", ratios.count())
        .groupBy("key", "verdict", "held_out")
        .agg(mean.alias("log_ratio"))
    )


def _compute_ngram_log_ratios(
    ngrams: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute the log ratio of the two models' probabilities for each n-gram's last character.

    The order is variable: a model only uses contexts seen at least `min_context_count` times.
    """
    lengths = F.sequence(F.lit(1), F.lit(max_order + 1))
    suffix_array = F.transform(lengths, lambda length: F.right("gram", length))
    suffixes = ngrams.withColumn("ending", F.explode(suffix_array))
    suffix_stats = suffixes.groupBy("ending").agg(
        *(F.sum(v).alias(v) for v in VERDICTS)
    )
    # Each context partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def smoothing_stats(verdict: str) -> Column:
        return F.struct(
            F.col(verdict).alias("count"),
            F.sum(verdict).over(context_window).alias("total"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("variety"),
        ).alias(verdict)

    def interpolate(backoff_prob: Column, stats: Column) -> Column:
        smoothed = (stats["count"] + stats["variety"] * backoff_prob) / (
            stats["total"] + stats["variety"]
        )
        return F.when(stats["total"] >= max(min_context_count, 1), smoothed).otherwise(
            backoff_prob
        )

    def probability(verdict: str) -> Column:
        return F.aggregate(
            F.col("orders")[verdict], F.lit(1 / ALPHABET_SIZE), interpolate
        )

    stats_at_order = F.struct(
        F.length("ending").alias("length"), *map(smoothing_stats, VERDICTS)
    )
    suffix_stats = stored(
        suffix_stats.select("ending", stats_at_order.alias("at_order")), "events"
    )
    return (
        skew_join(
            suffixes.select("gram", "ending"),
            suffix_stats,
            "ending",
            suffix_stats.count(),
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list("at_order")).alias("orders"))
        .select(
            "gram", F.log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
        )
    )


def _calibrate_probability(ratios: DataFrame) -> Column:
    """Calibrate `log_ratio` to a block probability using held-out URLs of both verdicts.

    Their scores are modeled as two normal distributions with equal variance, which gives a logistic
    curve. If there are too few samples to fit it, the log ratio is used directly as the log odds.
    """
    held_out_score = F.when(F.col("held_out"), F.col("log_ratio"))
    summaries = ratios.groupBy("verdict").agg(
        F.count_if(~F.col("held_out")).alias("taught"),
        F.count(held_out_score).alias("tried"),
        F.avg(held_out_score).alias("mean"),
        F.var_pop(held_out_score).alias("variance"),
    )
    by_verdict = {
        row.verdict: row for row in summaries.filter(F.col("taught") > 0).collect()
    }
    if not by_verdict.keys() >= set(VERDICTS):
        return F.lit(None).cast("double")
    allow = by_verdict[ALLOW]
    block = by_verdict[BLOCK]
    log_odds = F.col("log_ratio")
    if min(allow.tried, block.tried) > 1 and block.mean > allow.mean:
        variance = fmean(
            [allow.variance, block.variance], weights=[allow.tried, block.tried]
        )
        slope = (block.mean - allow.mean) / max(variance, 1e-6)
        log_odds = slope * (log_odds - (allow.mean + block.mean) / 2) + log(
            block.tried / allow.tried
        )
    return F.round(1 / (1 + F.exp(-log_odds)), 6)
