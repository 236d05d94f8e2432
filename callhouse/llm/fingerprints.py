"""Document fingerprints based on locally consistent parsing of the document bytes.

See Cole and Vishkin, "Deterministic Coin Tossing" (1986), and Mehlhorn, Sundar and Uhrig,
"Maintaining Dynamic Sequences under Equality Tests in Polylogarithmic Time" (1997). Each level
collapses runs of a repeated symbol, splits the result into short phrases and hashes them; the
hashes are the next level's symbols. A phrase boundary depends only on a few neighbouring symbols,
so identical passages get identical hashes at every level and any offset, except near their ends.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse.llm.expressions import let
from callhouse.llm.texts import (
    GOLDEN_GAMMA,
    from_flat_bytes,
    to_flat_bytes,
    map_texts,
    mix64,
    composite_keys,
)

# Phrases span about three bytes at level 1, about nine at level 2, and so on.
MIN_INFORMATIVE_LEVEL = 2
SKETCH_BINS = 64
EMPTY_BIN = 0xFFFF
# Four coin-tossing rounds reduce 64-bit hashes to at most 128, 14, 8 and finally 6 colours.
COIN_TOSS_ROUNDS = 4
# With six colours, at most ten symbols separate two local maxima, so 16 weights cover any phrase.
POSITION_WEIGHTS = mix64(np.arange(16, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)
BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64) + GOLDEN_GAMMA)
CHUNK_BYTES = 2**18


class PhraseLevel(NamedTuple):
    """One parse level for a batch of texts: phrase hashes (`names`) and byte offsets (`starts`)."""

    names: np.ndarray
    starts: np.ndarray


def fingerprint(text: Column | str) -> Column:
    """Return a fixed-length hex string `root:sketch`. Null is treated as an empty string.

    The root hashes the whole text, so identical texts have identical fingerprints and collisions
    are negligible. The sketch stores 16 bits of the minimum phrase hash in each of 64 bins.
    """
    return map_texts(text, _compute_fingerprints, "string", CHUNK_BYTES)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase hashes from their fingerprints."""

    def extract_bins(column: Column | str) -> Column:
        return F.regexp_extract_all(
            F.substring_index(column, ":", -1), F.lit("...."), 0
        )

    def compare_bins(a: Column, b: Column) -> Column:
        return F.when(a != b, False).when(a != f"{EMPTY_BIN:x}", True)

    def match_ratio(matches: Column) -> Column:
        return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(matches)

    return let(
        F.array_compact(
            F.zip_with(extract_bins(left), extract_bins(right), compare_bins)
        ),
        match_ratio,
    )


def extract_phrases(
    text: Column | str, min_level: int = MIN_INFORMATIVE_LEVEL
) -> Column:
    """Return an array of phrases: `level`, `start` and `length` in UTF-8 bytes, and hash `name`.

    Explode it and group by `name` to find passages shared by documents. Empty text has no phrases.
    """
    fields = ["level", "start", "length", "name"]

    def process_chunk(texts: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(texts)
        level_tables = [np.zeros((5, 0), np.int64)]
        prev_counts = np.diff(offsets)
        for level, (hashes, starts) in enumerate(parse(data, offsets), 1):
            text_ids = np.searchsorted(offsets, starts, "right") - 1
            lengths = np.diff(starts, append=len(data))
            columns = (
                text_ids,
                np.full_like(text_ids, level),
                starts - offsets[text_ids],
                lengths,
            )
            if level >= min_level:
                level_tables.append(
                    np.stack([*columns, hashes.view(np.int64)])[
                        :, prev_counts[text_ids] > 1
                    ]
                )
            prev_counts = np.bincount(text_ids, minlength=len(texts))
        table = np.concatenate(level_tables, axis=1)
        text_ids, *columns = table[:, np.argsort(table[0], kind="stable")]
        list_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(columns, fields)
        )

    result_type = f"array<struct<{', '.join(f'{name} long' for name in fields)}>>"
    return map_texts(text, process_chunk, result_type, CHUNK_BYTES)


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[PhraseLevel]:
    """Yield levels from 1 until every text is one phrase. A fully reduced text keeps its hash."""
    hashes = BYTE_HASHES.take(data)
    starts = np.arange(len(data))
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[offsets < len(data)]] = True
    while len(hashes):
        is_run_start = is_text_start.copy()
        is_run_start[1:] |= hashes[1:] != hashes[:-1]
        run_starts = np.flatnonzero(is_run_start)
        hashes = _hash_runs(hashes, run_starts)
        is_text_start = is_text_start[run_starts]
        boundaries = np.flatnonzero(_find_phrase_boundaries(hashes, is_text_start))
        hashes = _hash_phrases(hashes, boundaries)
        starts = starts[run_starts[boundaries]]
        is_text_start = is_text_start[boundaries]
        yield PhraseLevel(hashes, starts)
        if is_text_start.all():
            return


def _hash_runs(hashes: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(run_starts, append=len(hashes))
    hashes = hashes[run_starts]
    repeated_idx = np.flatnonzero(lengths > 1)
    hashes[repeated_idx] = mix64(
        composite_keys(hashes[repeated_idx], lengths[repeated_idx])
    )
    return hashes


def _find_phrase_boundaries(
    hashes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of phrase starts: the start of each text and local maxima of the colours.

    A text's second and last symbols never start a phrase, so phrases have at least two symbols.
    """
    colours = hashes
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(COIN_TOSS_ROUNDS):
        colours = _reduce_colours(colours, text_starts)
    is_boundary = is_text_start.copy()
    is_peak = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_boundary[1:-1] |= is_peak & ~is_text_start[:-2] & ~is_text_start[2:]
    return is_boundary


def _reduce_colours(colours: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Encode the index and value of the lowest bit that differs from the left neighbour.

    Distinct adjacent colours remain distinct. The first symbol of each text uses bit 0.
    """
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)


def _hash_phrases(hashes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute order-sensitive phrase hashes using prefix sums. Singletons keep their hash."""
    lengths = np.diff(boundaries, append=len(hashes))
    position_deltas = np.ones(len(hashes), np.int8)
    position_deltas[boundaries[1:]] = 1 - lengths[:-1]
    terms = POSITION_WEIGHTS.take(np.cumsum(position_deltas, dtype=np.intp))
    terms *= hashes
    sums = np.cumsum(terms, out=terms).take(boundaries + lengths - 1)
    sums[1:] -= sums[:-1]
    phrase_hashes = mix64(sums)
    singleton_idx = np.flatnonzero(lengths == 1)
    phrase_hashes[singleton_idx] = hashes[boundaries[singleton_idx]]
    return phrase_hashes


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = to_flat_bytes(texts)
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * SKETCH_BINS, sentinel, np.uint64)
    roots = np.zeros(len(texts), np.uint64)

    def update_sketch(hashes: np.ndarray, counts_per_text: np.ndarray | int) -> None:
        bin_offsets = np.repeat(np.arange(len(texts)) * SKETCH_BINS, counts_per_text)
        np.minimum.at(
            min_hashes, bin_offsets + (hashes.view(np.int64) & SKETCH_BINS - 1), hashes
        )

    hashes = roots[:0]
    for level, (hashes, starts) in enumerate(parse(data, offsets), 1):
        if level >= MIN_INFORMATIVE_LEVEL:
            update_sketch(hashes, np.diff(np.searchsorted(starts, offsets)))
    roots[np.diff(offsets) > 0] = hashes
    update_sketch(roots, 1)

    sketch = np.where(
        min_hashes == sentinel, EMPTY_BIN, min_hashes // SKETCH_BINS % EMPTY_BIN
    )
    colon = np.full((len(texts), 1), ord(":"), np.uint8)
    root_hex, sketch_hex = (
        np.frombuffer(values.tobytes().hex().encode(), np.uint8).reshape(len(texts), -1)
        for values in (roots.astype(">u8"), sketch.astype(">u2"))
    )
    chars = np.hstack([root_hex, colon, sketch_hex])
    return from_flat_bytes(chars, np.arange(len(texts) + 1) * chars.shape[1]).cast(
        pa.string()
    )
