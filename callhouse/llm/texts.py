"""Vectorized helpers for batches of text: byte buffers, word spans and 64-bit hashes.

The values of all texts are stored in one flat array. For n texts, a `bounds` array holds n + 1
offsets, and the values of text `i` are the slice `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text processed per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2**20
# Per-row overhead, so that chunks of empty texts are also bounded in size.
ROW_BYTES = 128
# Spark's default allows 64 MB batches, and the JVM and Python each hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    text: Column | str,
    chunk_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `chunk_fn` in an Arrow UDF, passing it size-limited chunks of non-null texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(texts[chunk]) for chunk in _iter_chunk_slices(texts, chunk_bytes)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, result_type)(text_or_empty(text))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into size-limited chunks. The `text` column must be non-null."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in _iter_chunk_slices(batch["text"], chunk_bytes)
        )


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding `chunk_bytes` by at most its last text."""
    starts = sizes_to_bounds(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    return starmap(
        slice, pairwise([*find_run_starts(starts // chunk_bytes), len(texts)])
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at zero."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_per_group(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the bounds of a non-null string or binary array."""
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, binary_values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and bounds. Inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that no word or line spans two texts."""
    return pc.binary_join_element_wise(
        texts, *(pa.scalar(s, texts.type) for s in ("", "\n"))
    )


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word starts and ends, splitting on ASCII whitespace. `data` must end in whitespace."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return edges[0::2], edges[1::2]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the bounds of each text's words."""
    data, bounds = to_flat_bytes(append_newlines(texts))
    starts, ends = find_word_spans(data)
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    bounds = sizes_to_bounds(block_counts)
    block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
    blocks = uint64_view[np.repeat(starts, block_counts) + 8 * block_indices]
    blocks[bounds[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix64(blocks + block_indices.view(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return mix64(np.diff(prefix_sums[bounds]) + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def pad_groups(
    hashes: np.ndarray, bounds: np.ndarray, pad_width: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each group with `pad_width` zeros and return the padded hashes and their bounds."""
    sizes = np.diff(bounds)
    padded_bounds = sizes_to_bounds(sizes + pad_width)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[1:] - sizes, sizes)] = hashes
    return padded, padded_bounds


def composite_keys(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Combine each hash and its group id into a single 64-bit key."""
    return hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values
