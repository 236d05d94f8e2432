"""Machine learning jobs. Calls on or after `HOLD_OUT_FROM` are held out for testing.

Models are saved under `model_dir` if given, or in a scratch folder deleted on application exit.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callhouse.learning import agents, topics, transcripts, vocabulary, volume
from callhouse.operators.marts import AGENT_MART_SPEC
from callhouse.plans import intake, predictions
from callhouse.sources.dataset import REVIEWS, Dataset
from callhouse.storage.scratch import scratch_folder
from callhouse.storage.warehouse import BRONZE, FACT, PREDICTIONS_TABLE, SILVER

HOLD_OUT_FROM = date(2025, 4, 7)


def conversion_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier on reviewed calls, and predict each call's conversion probability."""
    return _train_and_score(
        transcripts.ConversionClassifier(), Dataset(spark, data_dir), model_dir
    )


def sentiment_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier on reviewed calls, and predict each call's sentiment label."""
    return _train_and_score(
        transcripts.SentimentClassifier(), Dataset(spark, data_dir), model_dir
    )


def talk_time_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model on calls with measured durations, and predict each call's duration."""
    return _train_and_score(
        transcripts.TalkTimeModel(), Dataset(spark, data_dir), model_dir
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the three models, then score newly loaded calls with both models and rules."""
    dataset = Dataset(spark, data_dir)
    output_dir = model_dir or scratch_folder(spark, "models")
    calls_df = dataset.read(SILVER, spread=True)
    warehouse = dataset.working_copy(SILVER)
    predictions.train_models(calls_df, dataset.read(REVIEWS), HOLD_OUT_FROM, output_dir)

    start_version = warehouse.table(SILVER).version
    intake.load_records(dataset.read(BRONZE, spread=True), warehouse)
    new_calls_df = warehouse.table(SILVER).since(start_version, spread=True).rows
    predictions.store_predictions(
        new_calls_df, output_dir, warehouse.table(PREDICTIONS_TABLE)
    )
    return warehouse.read(PREDICTIONS_TABLE)


def agent_adjusted_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent conversion rates adjusted for day effects and small sample sizes."""
    return agents.compute_adjusted_conversion(
        Dataset(spark, data_dir).read(FACT), penalty=5.0
    )


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four segments by performance."""
    return agents.segment_agents(
        AGENT_MART_SPEC.of(Dataset(spark, data_dir).read(FACT)), count=4
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily call volume."""
    return volume.forecast_volume(
        Dataset(spark, data_dir).read(FACT), HOLD_OUT_FROM, days=28
    )


def call_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify call topics, and return the volume, conversion and sentiment of each."""
    dataset = Dataset(spark, data_dir)
    return topics.build_topic_report(
        dataset.read(SILVER, spread=True), dataset.read(FACT)
    )


def sentiment_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new sentiment keywords that customers use in similar contexts to existing ones."""
    return vocabulary.suggest_sentiment_words(
        Dataset(spark, data_dir).read(SILVER, spread=True)
    )


def _train_and_score(
    model: transcripts.TranscriptModel, dataset: Dataset, model_dir: str | None
) -> DataFrame:
    output_dir = model_dir or f"{scratch_folder(dataset.spark, 'models')}/model"
    calls_df = dataset.read(SILVER, spread=True)
    return model.train_and_score(
        calls_df, dataset.read(REVIEWS), HOLD_OUT_FROM, output_dir
    )
