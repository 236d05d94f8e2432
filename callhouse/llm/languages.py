"""Language identification with a byte-level recurrent network and mean pooling over each text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.llm.gru import PAD, Network, predict_probabilities, init_network, train
from callhouse.llm.texts import to_flat_bytes, map_texts, concat_ranges, text_or_empty

UNDETERMINED = "und"
# Texts are split into fixed-size byte windows so that any length can be processed in parallel.
WINDOW_BYTES = 64
INFERENCE_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 96
LEARNING_RATE = 0.03
MAX_LANGUAGES = 1_000


class LanguageModel(NamedTuple):
    """Language labels and the trained network, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: Network | None


def train_language_model(
    docs: DataFrame,
    sample_size: int = 8_000,
    excerpt_chars: int = 1_000,
    hidden_size: int = 12,
    steps: int = 300,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with no label or no letters.

    Uses a sample of at most `sample_size` texts, roughly balanced across languages, with an excerpt
    of at most `excerpt_chars` characters from each. Both are selected by text hash, so the model is
    independent of ids, row order and partitioning. Increase `hidden_size` and `steps` to
    distinguish many similar languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    # Sample keys are uniform over [0, language row count), so about `quota` fall below `quota`.
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**52))
    quota = sample_size / max(len(lang_counts), 1)
    sample_key = text_hash / 2**52 * F.col("count")
    start = text_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)) + 1
    excerpt = F.substring("text", start.cast("int"), excerpt_chars)
    sample = (
        labelled.select("lang", text_or_empty("text").alias("text"))
        .join(F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang")
        .filter(sample_key < quota)
        .select(sample_key.alias("lot"), excerpt.alias("text"), "lang")
        .distinct()
        .orderBy("lot", "text", "lang")
        .limit(sample_size)
        .toArrow()
    )
    sample = sample.filter(_has_letter(sample["text"]))
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    batches = _iter_training_batches(
        sample["text"].combine_chunks(), labels, steps, rng
    )
    network = train(init_network(hidden_size, len(languages), rng), batches)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the mean probability over all bytes of `text`. No shuffle.

    Returns `und` with score 0 if the text is null or has no letters, or if the model is untrained.
    Ties are broken by language name. Predictions depend only on the lowercased text, so duplicate
    rows get the same result.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        if model.network:
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            scores[:, 1:] = (
                pooled_probabilities(model.network, texts) * has_letter[:, None]
            )
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).round(4)], ["name", "score"]
        )

    prediction = map_texts(
        "text", predict_batch, "name string, score double", 4 * 2**20
    )
    return docs.withColumns(
        {"lang_pred": prediction["name"], "score": prediction["score"]}
    )


def pooled_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return language probabilities averaged over each text's bytes, or zeros for an empty text."""
    data, bounds = to_flat_bytes(pc.utf8_lower(texts))
    window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = bounds[text_idx] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    sums = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(text_idx), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        windows = _extract_windows(data, starts[batch], bounds[text_idx[batch] + 1])
        probabilities = predict_probabilities(network, windows)
        probabilities *= (windows != PAD).astype(np.float32)[:, None]
        np.add.at(sums, text_idx[batch], probabilities.sum(axis=0).T.astype(float))
    return sums / np.maximum(np.diff(bounds), 1)[:, None]


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.match_substring_regex(texts, r"\pL")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.intp(PAD)
    )


def _iter_training_batches(
    texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield random windows (some truncated to mimic short texts), labels and a decaying learning rate."""
    data, bounds = to_flat_bytes(pc.utf8_lower(texts))
    for step in range(steps):
        starts = rng.integers(len(data), size=TRAINING_BATCH_SIZE)
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        ends = np.minimum(
            bounds[text_idx + 1],
            starts + rng.integers(4, 2 * WINDOW_BYTES, len(starts)),
        )
        yield _extract_windows(data, starts, ends), labels[text_idx], LEARNING_RATE * (
            1 - step / steps
        )
