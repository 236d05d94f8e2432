"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from callhouse.llm.texts import (
    from_flat_bytes,
    sizes_to_bounds,
    to_flat_bytes,
    configure_arrow_batch_size,
    concat_ranges,
    iter_row_chunks,
    text_or_empty,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of words whose token ids are cached per Python worker, at about 150 bytes each.
WORD_CACHE_SIZE = 300_000
# Maximum number of uncached words per tokenizer call and per concatenated input text.
WORDS_PER_CALL, WORDS_PER_TEXT = 5_000, 50
# UTF-8 lead bytes of all whitespace characters.
WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per piece with `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    `eos_token_id` is appended to each document, so null or empty text yields one token. Only
    documents longer than `capacity` are split, with the remainder in the first piece. `ids` holds
    little-endian uint32 values. Duplicate rows produce duplicate pieces, and columns other than
    `doc_id` and `text` are ignored. No shuffle is needed.

    `tokenizer_file` is a `tokenizers` JSON file and defaults to `DEFAULT_TOKENIZER` in
    `$TOKENIZER_DIR`. It is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_json.value)
        for chunk in iter_row_chunks(batches):
            ids, bounds = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids, bounds[1:], eos_token_id)
            yield _build_piece_batch(
                chunk["doc_id"], ids_with_eos, np.diff(bounds) + 1, capacity
            )
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


@lru_cache(maxsize=1)
def _get_encoder(description: str) -> "WordwiseEncoder":
    """Return an encoder cached per worker, since each discarded tokenizer leaks a few megabytes."""
    return WordwiseEncoder(description)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": from_flat_bytes(
                token_ids, sizes_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


class WordwiseEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Texts are split at two boundaries that a byte-level tokenizer never merges across: before the
    last space or line feed preceding a non-whitespace character, and between a letter and a period
    or comma. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

        config = json.loads(description)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._wordwise = (
            not config["normalizer"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or {*t["content"]} & {*" \n.,"}
                for t in added_tokens
            )
        )
        added_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in added_tokens
        )
        self._is_visible = ~_build_byte_mask(WHITE_SPACE_LEAD_BYTES + added_lead_bytes)
        self._safe_starts = {
            bytes([ord(" "), byte]) for byte in np.flatnonzero(self._is_visible)
        }
        # A byte-level vocabulary represents each byte as one character.
        token_sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab(False).items()
        }
        token_sizes |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the bounds of each text's tokens."""
        data, bounds = to_flat_bytes(texts)
        split_points = self._cuts(data, bounds) if self._wordwise else np.unique(bounds)
        words = from_flat_bytes(data, split_points).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._ids_of(unique_words), pa.large_binary())
        ids, id_bounds = to_flat_bytes(encoded.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_bounds[np.searchsorted(split_points, bounds)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        is_split[spaces[self._is_visible[data[spaces + 1]] & ~is_split[spaces + 1]]] = (
            True
        )
        is_split[
            punctuation[_build_byte_mask(ascii_letters.encode())[data[punctuation - 1]]]
        ] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > WORD_CACHE_SIZE or not self._wordwise:
            self._known.clear()
        cache = self._known
        for misses in batched(
            [word for word in words if word not in cache], WORDS_PER_CALL
        ):
            if self._wordwise:
                space_prefixed = [
                    word for word in misses if word[:2] in self._safe_starts
                ]
                cache.update(zip(space_prefixed, self._encode_together(space_prefixed)))
            remaining = [word for word in misses if word not in cache]
            cache.update(
                zip(
                    remaining,
                    (array("I", ids).tobytes() for ids in self._encode(remaining)),
                )
            )
        return [cache[word] for word in words]

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words that start at a safe split point, concatenated to reduce per-text overhead."""
        texts = map(b"".join, batched(words, WORDS_PER_TEXT))
        ids = np.fromiter(chain.from_iterable(self._encode(texts)), TOKEN_ID_DTYPE)
        word_bounds = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), sizes_to_bounds([*map(len, words)])
        )
        return (
            from_flat_bytes(ids, word_bounds * TOKEN_ID_DTYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode(self, texts: Iterable[bytes]) -> Iterator[list[int]]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
