"""Per-document word, character and repetition counts."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from callhouse.llm.texts import (
    sizes_to_bounds,
    count_per_group,
    append_newlines,
    to_flat_bytes,
    map_texts,
    composite_keys,
    bounds_to_group_ids,
    hash_spans,
    hash_windows,
    find_word_spans,
)

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8

CHARACTER_COUNTS = ("word_chars", "n_symbols", "n_letters", "n_capitals", "n_digits")
COUNT_FIELDS = (
    "n_words",
    "n_repeat_words",
    "n_echo_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_COUNTS,
)
SMALL, CAPITAL, DIGIT, SYMBOL, SPACE, OTHER = range(6)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all zero for null or empty text.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.

    - `n_words`, `n_lines`, `n_letters`, `n_capitals`, `n_digits`
    - `word_chars`: code points in words
    - `n_symbols`: characters in `SYMBOLS`
    - `n_dup_lines`: lines that duplicate an earlier line
    - `n_echo_words`: words equal to the previous word
    - `n_repeat_words`: words covered by any occurrence of a repeated word 8-gram

    Within a text, words, n-grams and lines are compared by their 64-bit hashes.
    """
    return map_texts(
        text, _compute_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )


def _compute_counts(texts: pa.Array) -> pa.Array:
    texts = append_newlines(texts)
    data, bounds = to_flat_bytes(texts)
    starts, ends = find_word_spans(data)
    counts = {
        **_word_counts(hash_spans(data, starts, ends), np.searchsorted(starts, bounds)),
        **_line_counts(data, bounds, starts),
        **_character_counts(data, sizes_to_bounds(pc.utf8_length(texts).to_numpy())),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _word_counts(word_hashes: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    group_ids = bounds_to_group_ids(bounds)
    keys = composite_keys(word_hashes, group_ids)
    equals_previous = np.zeros(len(word_hashes), bool)
    equals_previous[1:] = keys[1:] == keys[:-1]

    window_hashes = hash_windows(keys, REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        group_ids[: len(window_hashes)] == group_ids[REPEAT_WINDOW - 1 :]
    )
    starts_by_hash = valid_starts[np.argsort(window_hashes[valid_starts])]
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[starts_by_hash]) == 0)
    repeat_starts = starts_by_hash[
        np.concatenate([duplicate_indices, duplicate_indices + 1])
    ]
    in_repeat = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return {
        "n_words": np.diff(bounds),
        "n_echo_words": count_per_group(equals_previous, bounds),
        "n_repeat_words": count_per_group(in_repeat, bounds),
    }


def _line_counts(
    data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray
) -> dict[str, np.ndarray]:
    split_points = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(word_starts, split_points)))
    starts = split_points[nonblank_lines]
    ends = split_points[nonblank_lines + 1]
    line_bounds = np.searchsorted(starts, bounds)
    _, first_indices = np.unique(
        composite_keys(
            hash_spans(data, starts, ends), bounds_to_group_ids(line_bounds)
        ),
        return_index=True,
    )
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[first_indices] = False
    return {
        "n_lines": np.diff(line_bounds),
        "n_dup_lines": count_per_group(is_duplicate, line_bounds),
    }


def _character_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    # Most characters are a-z, so classify only the others and count letters by subtraction.
    positions = np.flatnonzero((code_points < ord("a")) | (code_points > ord("z")))
    code_points = code_points[positions]
    class_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup[unique_code_points] = [
        _classify_character(chr(cp)) for cp in unique_code_points
    ]
    shape = (len(bounds) - 1, OTHER + 1)
    flat_indices = (
        bounds_to_group_ids(np.searchsorted(positions, bounds)) * shape[1]
        + class_lookup[code_points]
    )
    class_counts = (
        np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape).T.copy()
    )
    return {
        "word_chars": np.diff(bounds) - class_counts[SPACE],
        "n_symbols": class_counts[SYMBOL],
        "n_letters": np.diff(bounds)
        - class_counts[[DIGIT, SYMBOL, SPACE, OTHER]].sum(axis=0),
        "n_capitals": class_counts[CAPITAL],
        "n_digits": class_counts[DIGIT],
    }


def _classify_character(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else SMALL
    if character.isdecimal():
        return DIGIT
    return (
        SYMBOL if character in SYMBOLS else SPACE if character in WHITE_SPACE else OTHER
    )
