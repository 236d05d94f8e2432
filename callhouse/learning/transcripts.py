"""Transcript models trained on reviewed calls to predict labels the fixed rules approximate."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.functions.cleaning import word_count
from callhouse.functions.clock import to_calendar_date
from callhouse.functions.sentiment import LABELS
from callhouse.functions.turns import (
    extract_speaker_text,
    turn_count,
    extract_untagged_prefix,
)
from callhouse.learning.terms import build_term_vector
from callhouse.operators.frames import with_columns_evaluated_once
from callhouse.operators.scoring import with_scored_text, with_sentiment
from callhouse.rules import Rules
from callhouse.storage.scratch import checkpointed
from callhouse.tuning.reviews import get_latest_labels

NUM_HASH_FEATURES = 2**14

# One empty transcript per possible target is added to the training set with this weight. This prior
# keeps the model well defined when a class is missing or there are no reviews.
PRIOR_WEIGHT = 1e-3

# Floating-point sums across tasks vary slightly between runs; rounding keeps scores reproducible.
SCORE_DECIMALS = 6

_FEATURE_RULES = Rules(straighten_apostrophes=True, keep_contractions=True)


class TranscriptModel(ABC):
    """Base class for models that predict one review label from the call transcript alone."""

    label_column = "label"
    score_column: str
    saved_as: type
    prior_targets: tuple[float, ...]

    @abstractmethod
    def heard(self) -> Column:
        """Return the review's label, or null if it has no valid label."""

    @abstractmethod
    def with_features(self, calls_df: DataFrame) -> DataFrame:
        """Add the `features` vector column, computed from `transcript_text`."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the estimator to fit."""

    @abstractmethod
    def score_of_prediction(self) -> Column:
        """Derive the published score from the fitted model's output columns."""

    def target(self, label: Column) -> Column:
        """Encode the label as a numeric training target."""
        return label.cast("double")

    def weight(self, transcript: Column) -> Column:
        """Return the sample weight of a training example."""
        return F.lit(1.0)

    def train(
        self, calls_df: DataFrame, reviews_df: DataFrame, split_date: date, folder: str
    ) -> None:
        """Fit the model to the labelled calls before `split_date` and save it to a new folder."""
        text = F.col("transcript_text")
        examples_df = (
            calls_df.filter(_is_before(split_date))
            .join(self._labels(reviews_df), "call_id")
            .select(text, self.target(F.col(self.label_column)), self.weight(text))
        )
        prior_df = calls_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(""), F.explode(F.lit(list(self.prior_targets))), F.lit(PRIOR_WEIGHT)
        )
        weighted_df = examples_df.union(prior_df).toDF(
            "transcript_text", "label", "weight"
        )
        features_df = self.with_features(weighted_df).select(
            "features", "label", "weight"
        )
        # Rebalance: vectors are far smaller than transcripts, and each partition adds overhead to
        # every training iteration.
        train_df = checkpointed(features_df.hint("rebalance"))
        self.estimator().setWeightCol("weight").fit(train_df).save(folder)

    def score(self, calls_df: DataFrame, folder: str) -> DataFrame:
        """Add the score column using the model saved in `folder`, without retraining."""
        predictions_df = self.saved_as.load(folder).transform(
            self.with_features(calls_df)
        )
        return predictions_df.select(
            *calls_df.columns, self.score_of_prediction().alias(self.score_column)
        )

    def train_and_score(
        self, calls_df: DataFrame, reviews_df: DataFrame, split_date: date, folder: str
    ) -> DataFrame:
        """Train, then return each call's score, label and `split` (train, test or unlabelled)."""
        self.train(calls_df, reviews_df, split_date, folder)
        split = (
            F.when(F.col(self.label_column).isNull(), "unlabelled")
            .when(_is_before(split_date), "train")
            .otherwise("test")
        )
        return (
            self.score(calls_df, folder)
            .join(self._labels(reviews_df), "call_id", "left")
            .select(
                "call_id", split.alias("split"), self.label_column, self.score_column
            )
        )

    def _labels(self, reviews_df: DataFrame) -> DataFrame:
        return get_latest_labels(reviews_df, **{self.label_column: self.heard()})


class _WordClassifier(TranscriptModel):
    """Logistic regression on a transcript's speaker-prefixed bag-of-words features."""

    saved_as = LogisticRegressionModel

    def estimator(self) -> Estimator:
        return LogisticRegression(regParam=0.01, standardization=False, maxIter=20)

    def with_features(self, calls_df: DataFrame) -> DataFrame:
        features = build_term_vector(F.col("scored_text"), NUM_HASH_FEATURES)
        return with_scored_text(calls_df, _FEATURE_RULES).withColumn(
            "features", features
        )


class ConversionClassifier(_WordClassifier):
    """Predicts the probability that a call converted."""

    score_column = "probability"
    prior_targets = (0.0, 1.0)

    def heard(self) -> Column:
        return F.col("converted")

    def score_of_prediction(self) -> Column:
        return F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)


class SentimentClassifier(_WordClassifier):
    """Predicts call sentiment. Unigrams miss negation, so the rule-based label is a feature too."""

    score_column = "predicted"
    prior_targets = (0.0, 1.0, 2.0)

    def heard(self) -> Column:
        label = F.col("sentiment_label")
        return F.when(label.isin(*LABELS), label)

    def target(self, label: Column) -> Column:
        return (F.array_position(F.lit(list(LABELS)), label) - 1).cast("double")

    def with_features(self, calls_df: DataFrame) -> DataFrame:
        text = F.col("whole_text")
        negation_window = _FEATURE_RULES.negation_reach
        non_agent_text_df = with_columns_evaluated_once(
            with_scored_text(calls_df, _FEATURE_RULES).withColumnRenamed(
                "scored_text", "whole_text"
            ),
            scored_text=F.concat_ws(
                " ",
                extract_untagged_prefix(text),
                extract_speaker_text(text, "customer", negation_window),
            ),
        )
        rule_label_term = F.concat(F.lit("keywords say "), "sentiment_score")
        features = build_term_vector(text, NUM_HASH_FEATURES, rule_label_term)
        return with_sentiment(non_agent_text_df, _FEATURE_RULES).withColumn(
            "features", features
        )

    def score_of_prediction(self) -> Column:
        return F.get(F.lit(list(LABELS)), F.col("prediction").cast("int"))


class TalkTimeModel(TranscriptModel):
    """Predicts talk time in seconds by linear regression on word, turn and hold counts."""

    label_column = "talk_seconds"
    score_column = "predicted_seconds"
    saved_as = LinearRegressionModel
    prior_targets = (0.0,)

    def heard(self) -> Column:
        return F.when(F.col("talk_seconds") > 0, F.col("talk_seconds"))

    def weight(self, transcript: Column) -> Column:
        # Errors grow with call length; without weights, a few very long calls would dominate the fit.
        return F.pow(F.length(transcript) / 1000 + 0.5, -2)

    def with_features(self, calls_df: DataFrame) -> DataFrame:
        text = F.col("transcript_text")
        hold_count = F.regexp_count(text, F.lit(r"\[(?i:on +hold)\]"))
        count_features = F.array(word_count(text), turn_count(text), hold_count)
        return calls_df.withColumn(
            "features", array_to_vector(count_features.cast("array<double>"))
        )

    def estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=1e-3)

    def score_of_prediction(self) -> Column:
        return F.round(F.greatest("prediction", F.lit(0.0)), SCORE_DECIMALS)


def _is_before(cutoff_date: date) -> Column:
    return to_calendar_date(F.col("call_timestamp")) < cutoff_date
