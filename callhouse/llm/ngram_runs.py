"""Binary encoding for sorted runs of hashed n-grams and their counts, with one row per run.

One row per n-gram would shuffle five times as many bytes. The low 32 bits of each key are stored
directly and the high bits are delta-encoded. Deltas (`gaps`) and counts use LEB128 varints.
"""

import numpy as np
import pyarrow as pa

from callhouse.llm.texts import (
    from_flat_bytes,
    sizes_to_bounds,
    to_flat_bytes,
    concat_ranges,
)

RUN_SCHEMA = "gaps binary, lows binary, counts binary"


def pack_runs(
    keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Encode non-empty runs of ascending keys into the columns of `RUN_SCHEMA`."""
    high_bits = keys >> 32
    deltas = np.diff(high_bits, prepend=0)
    deltas[bounds[:-1]] = high_bits[bounds[:-1]]
    return {
        "gaps": encode_varints(deltas, bounds),
        "lows": from_flat_bytes(keys.astype("<u4"), 4 * bounds),
        "counts": encode_varints(counts, bounds),
    }


def unpack_keys(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys of all rows into a flat array and return it with the row offsets."""
    low_bytes, byte_bounds = to_flat_bytes(runs["lows"].combine_chunks())
    bounds = byte_bounds // 4
    prefix_sums = sizes_to_bounds(decode_varints(runs["gaps"]))
    high_bits = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return high_bits << 32 | low_bytes.view("<u4"), bounds


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each group of non-negative integers as one binary value of LEB128 varints."""
    multibyte_idx = np.flatnonzero(values > 127)
    extra_bytes = np.searchsorted(
        128 ** np.arange(1, 9), values[multibyte_idx], "right"
    )
    leading_bytes = np.repeat(values[multibyte_idx], extra_bytes) >> 7 * concat_ranges(
        np.zeros_like(extra_bytes), extra_bytes
    )
    last_bytes = values.astype(np.uint8)
    last_bytes[multibyte_idx] = values[multibyte_idx] >> 7 * extra_bytes
    data = np.insert(
        last_bytes,
        np.repeat(multibyte_idx, extra_bytes),
        leading_bytes.astype(np.uint8) | 128,
    )
    return from_flat_bytes(
        data,
        bounds + sizes_to_bounds(extra_bytes)[np.searchsorted(multibyte_idx, bounds)],
    )


def decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    """Decode the LEB128 varints of all rows into a flat array, in row order."""
    data, _ = to_flat_bytes(column.combine_chunks())
    last_byte_idx = np.flatnonzero(data < 128)
    values = data[last_byte_idx].astype(np.int64)
    pending = np.flatnonzero(data[last_byte_idx - 1] > 127)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[last_byte_idx[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[last_byte_idx[pending] - lookback] > 127]
    return values
