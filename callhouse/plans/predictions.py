"""Train and save the three transcript models, and reuse them for batch inference."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from callhouse import schemas
from callhouse.learning.transcripts import (
    ConversionClassifier,
    SentimentClassifier,
    TalkTimeModel,
)
from callhouse.operators import scoring
from callhouse.operators.backlog import get_unscored_calls_by_id
from callhouse.plans.steps import run_in_parallel
from callhouse.storage.folders import Folder
from callhouse.storage.scans import repartition_evenly
from callhouse.storage.table import Table

# Order matters: the last model's score column shares its name with an intermediate column that
# the other models use.
MODELS = {
    "talk_time": TalkTimeModel(),
    "sentiment": SentimentClassifier(),
    "conversion": ConversionClassifier(),
}


def train_models(
    calls: DataFrame, reviews: DataFrame, cutoff: date, folder: str
) -> None:
    """Train the models on reviewed calls before `cutoff`, overwriting those saved in `folder`."""
    spark = calls.sparkSession
    with Folder(spark, folder).replacing(MODELS) as staging_dir:
        training_steps = (
            partial(model.train, calls, reviews, cutoff, f"{staging_dir}/{name}")
            for name, model in MODELS.items()
        )
        run_in_parallel(spark, *training_steps)


def store_predictions(calls: DataFrame, folder: str, predictions: Table) -> int:
    """Append model and rule-based predictions for calls not yet in the predictions table.

    Returns the number of rows added. Uses only saved models and raises if any is missing.
    """
    model_dir = Folder(calls.sparkSession, folder)
    if missing := [name for name in MODELS if not model_dir.has(name)]:
        raise FileNotFoundError(
            f"{folder} has no model of {', '.join(missing)}; train them first"
        )

    scored = calls.select("call_id", "transcript_text")
    if predictions.folders:
        scored = get_unscored_calls_by_id(scored, predictions.read())
    scored = repartition_evenly(scored, "call_id")
    for name, model in MODELS.items():
        scored = model.score(scored, f"{model_dir.uri}/{name}")
    prediction_rows = scoring.with_rule_predictions(scored).withColumnsRenamed(
        {
            "predicted": "predicted_sentiment",
            "is_conversion": "rule_conversion",
            "sentiment_score": "rule_sentiment",
        }
    )
    return predictions.append(prediction_rows.select(*schemas.PREDICTIONS.names))
