"""BagMinHash signatures for the bags (multisets) of word shingles in texts.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (KDD 2018). Weights are counts,
so they need no discretization. Each element has one Poisson process per weight level up to its
weight, each point is assigned to a random slot, and the signature is the minimum time per slot.
Two bags then match in a slot with probability equal to their weighted Jaccard similarity.

The processes form a tree over level ranges, which is expanded top-down. A range is pruned if its
first point exceeds the signature's maximum, which keeps high-weight elements cheap.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from callhouse.llm.texts import (
    map_texts,
    mix64,
    composite_keys,
    pad_groups,
    concat_ranges,
    find_run_starts,
    hash_windows,
    hash_words,
)

# When few processes remain, each samples several points per step, about this many in total.
POINT_BATCH_SIZE = 8192


class Bags(NamedTuple):
    """The distinct elements of `count` bags, as parallel arrays grouped by bag."""

    count: int
    owner: np.ndarray
    name: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owner, self.weight, self.count).astype(np.int64)


class _Ranges(NamedTuple):
    """Poisson processes over `width` levels; the element's weight covers the lowest `reached`."""

    owner: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    slot: np.ndarray
    width: np.ndarray
    reached: np.ndarray


class _Levels(NamedTuple):
    """Single-level Poisson processes, each at its most recent point."""

    owner: np.ndarray
    seed: np.ndarray
    time: np.ndarray


def band_keys(
    text: Column | str, shingle_size: int, num_bands: int, rows_per_band: int
) -> Column:
    """Return a struct of the text's shingle count (`size`) and its LSH band `keys`."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_size)
        signatures = (
            compute_signatures(bags, num_bands * rows_per_band)
            .astype(np.uint64)
            .ravel()
        )
        band_hashes = hash_windows(signatures, rows_per_band)[::rows_per_band]
        keys = composite_keys(
            band_hashes, np.tile(np.arange(num_bands), bags.count)
        ).view(np.int64)
        key_lists = pa.ListArray.from_arrays(
            np.arange(bags.count + 1) * num_bands, keys
        )
        return pa.StructArray.from_arrays([bags.sizes(), key_lists], ["size", "keys"])

    return map_texts(text, process_chunk, "size long, keys array<long>")


def shingle_bag(text: Column | str, shingle_size: int) -> Column:
    """Return the text's distinct shingles as an array of (`shingle`, `weight`) structs."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_size)
        fields = {"shingle": bags.name.view(np.int64), "weight": bags.weight}
        elements = pa.StructArray.from_arrays(fields.values(), list(fields))
        offsets = np.searchsorted(bags.owner, np.arange(bags.count + 1))
        return pa.ListArray.from_arrays(offsets, elements)

    return map_texts(text, process_chunk, "array<struct<shingle long, weight long>>")


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count each text's shingles of `shingle_size` words. A shorter text yields one shingle."""
    word_hashes, offsets = hash_words(texts)
    word_hashes, offsets = pad_groups(
        word_hashes, offsets, np.maximum(shingle_size - np.diff(offsets), 0)
    )
    shingle_counts = np.diff(offsets) - shingle_size + 1
    hashes = hash_windows(word_hashes, shingle_size)[
        concat_ranges(offsets[:-1], shingle_counts)
    ]
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)

    keys = composite_keys(hashes, text_ids)
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    weights = np.zeros(len(keys), np.int64)
    weights[order[run_starts]] = np.diff(run_starts, append=len(keys))
    distinct_idx = np.flatnonzero(weights)
    return Bags(
        len(texts), text_ids[distinct_idx], hashes[distinct_idx], weights[distinct_idx]
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one row of `num_slots` 32-bit values per bag. Each row depends only on its bag."""
    min_times = np.full((bags.count, num_slots), np.inf)
    ranges = _init_ranges(bags, num_slots)
    levels = _Levels(ranges.owner[:0], ranges.seed[:0], ranges.time[:0])
    while len(ranges.owner) or len(levels.owner):
        times = np.where(ranges.reached == ranges.width, ranges.time, np.inf)
        np.minimum.at(min_times.ravel(), ranges.owner * num_slots + ranges.slot, times)
        cutoffs = min_times.max(axis=1)
        is_active = ranges.time < cutoffs[ranges.owner]
        new_levels = _filter_processes(
            _Levels(*ranges[:3]), is_active & (ranges.width == 1)
        )
        active_levels = _filter_processes(levels, levels.time < cutoffs[levels.owner])
        levels = _advance_levels(
            _Levels(*map(np.concatenate, zip(active_levels, new_levels))), min_times
        )
        ranges = _split_ranges(
            _filter_processes(ranges, is_active & (ranges.width > 1)), num_slots
        )
    # Casting to float32 drops the low-order bits, where logarithms may differ between CPUs.
    return min_times.astype(np.float32).view(np.uint32)


def _init_ranges(bags: Bags, num_slots: int) -> _Ranges:
    """Sample the first point of level ranges 1, 2, 3-4, 5-8, etc., up to each element's weight."""
    depths = np.frexp(bags.weight - 1)[1].astype(np.int64) + 1
    element_idx = np.repeat(np.arange(len(depths)), depths)
    upper = 1 << concat_ranges(np.zeros_like(depths), depths)
    lower = upper >> 1
    seed = mix64(composite_keys(bags.name[element_idx], upper))
    wait, slot = _sample_points(seed, num_slots)
    covered = np.minimum(bags.weight[element_idx], upper) - lower
    return _Ranges(
        bags.owner[element_idx],
        seed,
        wait / (upper - lower),
        slot,
        upper - lower,
        covered,
    )


def _split_ranges(ranges: _Ranges, num_slots: int) -> _Ranges:
    """Bisect each range. A random half inherits its point and the other samples a later one."""
    parents = _Ranges(*(np.repeat(values, 2) for values in ranges))
    is_upper = np.arange(len(parents.owner)) & 1
    width = parents.width >> 1
    inherits_point = (parents.seed & np.uint64(1)) == is_upper
    seed = mix64(composite_keys(~parents.seed, is_upper))
    wait, slot = _sample_points(seed, num_slots)
    children = _Ranges(
        parents.owner,
        seed,
        np.where(inherits_point, parents.time, parents.time + wait / width),
        np.where(inherits_point, parents.slot, slot),
        width,
        np.clip(parents.reached - is_upper * width, 0, width),
    )
    return _filter_processes(children, children.reached > 0)


def _advance_levels(levels: _Levels, min_times: np.ndarray) -> _Levels:
    """Sample the next points of the single-level processes and update `min_times` in place."""
    num_slots = min_times.shape[1]
    num_points = min(POINT_BATCH_SIZE // max(len(levels.owner), 1) + 1, num_slots)
    seeds = composite_keys(levels.seed, np.arange(1, num_points + 1)[:, None])
    times, slot = _sample_points(seeds, num_slots)
    times[0] += levels.time
    times = np.cumsum(times, axis=0) if num_points > 1 else times
    np.minimum.at(
        min_times.ravel(), (levels.owner * num_slots + slot).ravel(), times.ravel()
    )
    return _Levels(levels.owner, seeds[-1], times[-1])


def _sample_points(seeds: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample an Exp(1) waiting time from 44 random bits and a slot from the remaining 20."""
    bits = mix64(seeds).view(np.int64)
    uniform = ((bits >> 20) + (2.0**43 + 0.5)) * 2.0**-44
    return -np.log(uniform), (bits & 2**20 - 1) * num_slots >> 20


def _filter_processes[Processes: (_Ranges, _Levels)](
    processes: Processes, mask: np.ndarray
) -> Processes:
    indices = np.flatnonzero(mask)
    return type(processes)(*(values[indices] for values in processes))
