"""Vectorised text scans using Arrow UDFs, for jobs where Java regexes would be the bottleneck."""

import sys
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from callhouse.functions.patterns import TOKEN_CHAR, build_phrase_regex_re2
from callhouse.rules import Rules

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target bytes of text per chunk; rows are never split. Bounds intermediate arrays on large batches.
CHUNK_BYTES = 2**19


def extract_phrase_excerpt(lower_text: Column, patterns: Sequence[str]) -> Column:
    """Return the leftmost rule pattern match in lowercased text, or an empty string if none."""
    phrase_regex = f"(?P<phrase>{build_phrase_regex_re2(patterns)})"

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        return pc.struct_field(
            pc.extract_regex(texts, phrase_regex), "phrase"
        ).fill_null("")

    return map_arrow_chunks(extract_excerpts, StringType(), lower_text)


def keyword_excerpt(lower_text: Column, rules: Rules) -> Column:
    """Reduce lowercased text to its keywords, negations and tokens in negation scope, in order.

    Sentiment is preserved. Requires non-null text and `rules.keep_contractions` to be disabled.
    """
    if rules.keep_contractions:
        raise ValueError("keyword_excerpt splits contractions")
    negations = [word.lower() for word in rules.negation_words]
    keywords = [word.lower() for word in (*rules.positive_words, *rules.negative_words)]
    scope_size = rules.negation_reach

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        is_negation = tokens.places_in(negations) >= 0
        keep_mask = is_negation | (tokens.places_in(keywords) >= 0)
        # A scope that crosses into the next row only adds neutral words, so counts are unaffected.
        for distance in range(1, scope_size + 1):
            keep_mask[distance:] |= is_negation[:-distance]
        indices = np.flatnonzero(keep_mask)
        offsets = indices.searchsorted(tokens.firsts)
        words = tokens.words.take(tokens.word[indices])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")

    return map_arrow_chunks(
        extract_excerpts, StringType(), normalize_separators(lower_text)
    )


def map_arrow_chunks(
    func: Callable, return_type: DataType, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF, in chunks of roughly `CHUNK_BYTES` of text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        _, starts = np.unique(
            get_offsets_and_bytes(texts)[0][:-1] // CHUNK_BYTES, return_index=True
        )
        chunks = (
            [column[a:b] for column in (texts, *extra_arrays)]
            for a, b in pairwise([*starts, None])
        )
        return pa.concat_arrays([func(*columns) for columns in chunks])

    return apply_in_chunks(text, *extra_cols)


def normalize_separators(text: Column) -> Column:
    """Replace each non-ASCII separator with a dot. Evaluates the input column more than once."""
    replaced = F.regexp_replace(text, rf"[^\x00-\x7f{TOKEN_CHAR}]", ".")
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(replaced)


class Tokens:
    """Ordered, dictionary-encoded tokens of strings preprocessed with `normalize_separators`.

    Token `n` is `words[word[n]]` and spans `starts[n]` to `ends[n]` in `data`, a byte buffer of the
    space-padded strings. Row `t` holds the tokens from `firsts[t]` up to `firsts[t + 1]`.
    """

    _IN_TOKEN = bytes(
        byte > 127 or chr(byte).isalnum() or chr(byte) == "_" for byte in range(256)
    )

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
        offsets, self.data = get_offsets_and_bytes(padded)
        token_mask = np.frombuffer(self.data.tobytes().translate(self._IN_TOKEN), bool)
        boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = self.starts.searchsorted(offsets)

        token_offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = map(pa.py_buffer, (token_offsets, self.data.compress(token_mask)))
        encoded = pa.LargeStringArray.from_buffers(
            len(self.starts), *buffers
        ).dictionary_encode()
        self.words = encoded.dictionary.cast(pa.string())
        self.word = encoded.indices.to_numpy()

    def places_in(self, vocabulary: Sequence[str]) -> np.ndarray:
        """Return each token's index in `vocabulary`, or -1 if it is not found."""
        indices = pc.index_in(self.words, pa.array(vocabulary, pa.string()))
        return indices.fill_null(-1).to_numpy().take(self.word)


def get_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets, including the final end offset, and its UTF-8 data buffer."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])
