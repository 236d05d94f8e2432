"""Hashed bag-of-words features for transcripts, with each token prefixed by its speaker.

The vectors match the output of a binary `HashingTF` on the terms `<speaker>:<token>`. Building a
string for every word of every call costs far more than the models themselves, so each task
tokenizes calls in batches and hashes each distinct term once per batch.
"""

import sys
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column

from callhouse.functions.batches import (
    Tokens,
    map_arrow_chunks,
    get_offsets_and_bytes,
    normalize_separators,
)
from callhouse.functions.turns import SPEAKERS

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPEAKER_PREFIXES = [f"{speaker}:" for speaker in ("unknown", *SPEAKERS)]


def build_term_vector(
    lowercase_text: Column, num_features: int, *extra_terms: Column
) -> Column:
    """Build a sparse binary vector from a lowercased transcript's terms and any `extra_terms`.

    Tokens before the first speaker tag are attributed to `unknown`. A speaker with multiple turns
    also gets the turn separator token `_`. Inputs must not be null, and `lowercase_text` is
    evaluated more than once.
    """

    def vectorize_batch(texts: pa.Array, *terms: pa.Array) -> pa.Array:
        row_indices, hashes = _hash_speaker_terms(texts)
        row_indices = np.concatenate(
            [row_indices, *(np.arange(len(texts)) for _ in terms)]
        )
        hashes = np.concatenate([hashes, *map(_murmur3, terms)])
        return _build_binary_vectors(
            row_indices, hashes % num_features, len(texts), num_features
        )

    return map_arrow_chunks(
        vectorize_batch, VectorUDT(), normalize_separators(lowercase_text), *extra_terms
    )


def _hash_speaker_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every speaker-prefixed term in `texts`."""
    tokens = Tokens(texts)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.firsts))
    speaker_name_ids = tokens.places_in(SPEAKERS) + 1
    name_indices = np.flatnonzero(speaker_name_ids > 0)
    byte_before = tokens.data[tokens.starts[name_indices] - 1]
    byte_after = tokens.data[tokens.ends[name_indices]]
    tag_indices = name_indices[(byte_before == ord(" ")) & (byte_after == ord(":"))]

    speaker_at_boundary = np.zeros(len(row_indices) + 1, np.int8)
    speaker_at_boundary[tag_indices] = speaker_name_ids[tag_indices]
    turn_bounds = np.sort(np.concatenate([tokens.firsts, tag_indices]))
    speaker_ids = np.repeat(speaker_at_boundary[turn_bounds[:-1]], np.diff(turn_bounds))

    vocabulary = pa.concat_arrays([tokens.words, pa.array(["_"])])
    hash_lookup = np.stack(
        [
            _murmur3(pc.binary_join_element_wise(prefix, vocabulary, ""))
            for prefix in _SPEAKER_PREFIXES
        ]
    )
    hashes = hash_lookup[speaker_ids, tokens.word]
    # Drop each speaker's first tag in a text; later tags become the turn separator token.
    hashes[tag_indices] = hash_lookup[speaker_ids[tag_indices], -1]
    _, first_tags = np.unique(
        row_indices[tag_indices] * len(_SPEAKER_PREFIXES) + speaker_ids[tag_indices],
        return_index=True,
    )
    return np.delete(row_indices, tag_indices[first_tags]), np.delete(
        hashes, tag_indices[first_tags]
    )


def _build_binary_vectors(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    num_rows: int,
    num_features: int,
) -> pa.Array:
    """Build `num_rows` sparse vectors with a 1 at each (row index, feature index) pair."""
    flat_indices = np.sort(
        (row_indices * num_features + feature_indices).astype(
            np.min_scalar_type(num_rows * num_features)
        )
    )
    flat_indices = np.concatenate(
        [flat_indices[:1], flat_indices[1:][flat_indices[1:] != flat_indices[:-1]]]
    )
    offsets = np.searchsorted(
        flat_indices, np.arange(num_rows + 1, dtype=flat_indices.dtype) * num_features
    )
    fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, num_features, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, (flat_indices % num_features).astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, np.ones(len(flat_indices))),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _murmur3(terms: pa.Array) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each term, using the same seed as `HashingTF`."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    def mix_block(block: np.ndarray) -> np.ndarray:
        return rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593

    offsets, data = get_offsets_and_bytes(terms)
    block_at = np.ndarray(len(data) + 1, "<u4", np.pad(data, (0, 4)), strides=1)
    cursors = offsets[:-1].copy()
    ends = offsets[1:]
    lengths = np.diff(offsets).astype(np.uint32)
    state = np.full(len(terms), 42, np.uint32)
    active = np.arange(len(terms))
    while len(active := active[cursors[active] + 4 <= ends[active]]):
        state[active] = (
            rotate_left(state[active] ^ mix_block(block_at[cursors[active]]), 13) * 5
            + 0xE6546B64
        )
        cursors[active] += 4
    state ^= mix_block(block_at[cursors] & ((1 << lengths % 4 * 8) - 1)) ^ lengths
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int32)
