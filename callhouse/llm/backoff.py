"""Stupid Backoff language model scoring, as a partitioned join of n-grams with their counts.

See Brants et al., "Large Language Models in Machine Translation" (2007). A word's score is the
relative frequency of its longest observed n-gram, multiplied by 0.4 for each backoff step.

1. Documents are hash-partitioned into blocks. N-grams are exploded and pre-aggregated per block, so
   even the most frequent n-gram is shuffled only once per block. Duplicate rows are collapsed into
   one weighted row.
2. N-grams are partitioned into shards by hash and joined with each shard's count table.
3. Counts are shuffled back to their blocks, where log scores are summed per document.

Counts are never collected, broadcast or pruned. Larger inputs add more blocks and shards rather
than making them bigger.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.llm.ngram_runs import (
    RUN_SCHEMA,
    encode_varints,
    pack_runs,
    unpack_keys,
    decode_varints,
)
from callhouse.llm.repeats import deduplicate_with_counts, restore_duplicates
from callhouse.llm.texts import (
    ROW_BYTES,
    sizes_to_bounds,
    count_per_group,
    map_texts,
    composite_keys,
    bounds_to_group_ids,
    pad_groups,
    concat_ranges,
    find_run_starts,
    hash_windows,
    hash_words,
)

BACKOFF_FACTOR = 0.4
# A task needs about forty times this in memory. Larger blocks mean fewer and longer runs.
BLOCK_BYTES = 6 * 2**20
# With ten trillion distinct n-grams, about one in 7,000 has a hash collision.
KEY_BITS = 56
LOOKUP_SCHEMA = "block long, shard long, counts binary"
SCORE_SCHEMA = "n_words long, n_backoffs long, n_unknown long, log10_score double"


class CountTable(NamedTuple):
    """Counts of all n-grams up to `order` words, stored as one row per shard (hash range)."""

    rows: DataFrame
    order: int
    shards: int


def count_ngrams(
    docs_df: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> CountTable:
    """Build a corpus's n-gram count table for scoring other documents. Its rows can be saved."""
    blocks_df, num_shards = _assign_blocks(docs_df, block_bytes)
    ngrams_by_shard = _shard_ngrams(blocks_df, order, num_shards).groupBy("shard")
    return CountTable(
        ngrams_by_shard.applyInArrow(
            _aggregate_shard_counts, f"shard long, {RUN_SCHEMA}"
        ),
        order,
        num_shards,
    )


def score_documents(
    docs_df: DataFrame, count_table: CountTable, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score documents against another corpus's counts. See `score_corpus` for the output format."""
    blocks_df, _ = _assign_blocks(docs_df, block_bytes)
    ngrams_by_shard = _shard_ngrams(
        blocks_df, count_table.order, count_table.shards
    ).groupBy("shard")
    cogrouped = ngrams_by_shard.cogroup(count_table.rows.groupBy("shard"))
    lookup_df = cogrouped.applyInArrow(_join_counts, LOOKUP_SCHEMA)
    return _aggregate_scores(blocks_df, lookup_df, count_table.order, leave_out=False)


def score_corpus(
    docs_df: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each document against the counts of all other documents (leave-one-out).

    Returns one row per input row: `doc_id`, `n_words`, `n_backoffs` (words whose full n-gram is
    unseen), `n_unknown` (out-of-vocabulary words, given a count of 1), `log10_score` and
    `perplexity`. Words are lowercased alphanumeric sequences, and start-of-text padding provides
    the context for the first words.

    Text with no words, including null, scores 0 and has null perplexity. Duplicate rows are
    separate documents that contribute to each other's counts. Null IDs are passed through, and
    other columns are ignored.
    """
    blocks_df, num_shards = _assign_blocks(docs_df, block_bytes)
    # This is a self-join, so a single shuffle covers both counting and lookup.
    lookup_df = (
        _shard_ngrams(blocks_df, order, num_shards)
        .groupBy("shard")
        .applyInArrow(lambda runs: _join_counts(runs, runs), LOOKUP_SCHEMA)
    )
    return _aggregate_scores(blocks_df, lookup_df, order, leave_out=True)


def _assign_blocks(docs_df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return distinct rows with `block`, `copies` and compressed `words`, plus the block count."""
    docs_df = deduplicate_with_counts(docs_df.select("doc_id", "text"), "doc_id")
    total_bytes = docs_df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    ).first()[0]
    num_blocks = max(
        -(-(total_bytes or 0) // block_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )

    def normalize_and_compress(texts: pa.Array) -> pa.Array:
        words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(map(compress, words.cast(pa.binary()).to_pylist()), pa.binary())

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    compressed_words = map_texts("text", normalize_and_compress, "binary")
    return (
        docs_df.select(
            block_id.alias("block"), "doc_id", "copies", compressed_words.alias("words")
        ),
        num_blocks,
    )


def _ngram_keys(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's matrix of n-gram keys and its document boundaries.

    Row `n` holds the key of the `n`-gram ending at each position; row 0 is the empty n-gram. Each
    document has one start-of-text position plus one position per word.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, block["words"].to_pylist()), pa.large_binary())
    word_hashes, bounds = pad_groups(*hash_words(texts), order)
    sizes = np.diff(bounds) - order + 1
    ends = concat_ranges(bounds[:-1] + order, sizes)
    keys = np.stack([hash_windows(word_hashes, n)[ends - n] for n in range(order + 1)])
    keys >>= np.uint64(64 - KEY_BITS)
    return keys.view(np.int64), sizes_to_bounds(sizes)


def _count_block_ngrams(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram keys and their counts, including duplicate rows."""
    ngrams, bounds = _ngram_keys(block, order)
    keys, counts = np.unique(ngrams, return_counts=True)
    extra_copies = np.repeat(block["copies"].to_numpy() - 1, np.diff(bounds))
    duplicate_positions = np.flatnonzero(extra_copies)
    for row in ngrams:
        np.add.at(
            counts,
            np.searchsorted(keys, row[duplicate_positions]),
            extra_copies[duplicate_positions],
        )
    return keys, counts


def _shard_ngrams(blocks_df: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Count each block's distinct n-grams and pack them into one sorted run per shard."""

    def build_shard_runs(block: pa.Table) -> pa.Table:
        keys, counts = _count_block_ngrams(block, order)
        shard_ids = keys // -(-(2**KEY_BITS) // num_shards)
        run_starts = find_run_starts(shard_ids)
        partition_cols = {
            "block": pa.repeat(block["block"][0], len(run_starts)),
            "shard": shard_ids[run_starts],
        }
        return pa.table(
            partition_cols | pack_runs(keys, counts, np.append(run_starts, len(keys)))
        )

    return blocks_df.groupBy("block").applyInArrow(
        build_shard_runs, f"block long, shard long, {RUN_SCHEMA}"
    )


def _sum_counts_by_key(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across `runs` and the total count for each key."""
    keys, _ = unpack_keys(runs)
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    key_starts = find_run_starts(keys)
    prefix_sums = sizes_to_bounds(decode_varints(runs["counts"])[sort_indices])
    return keys[key_starts], np.diff(prefix_sums[key_starts], append=prefix_sums[-1])


def _aggregate_shard_counts(runs: pa.Table) -> pa.Table:
    keys, totals = _sum_counts_by_key(runs)
    merged_run = pack_runs(keys, totals, np.array([0, len(keys)]))
    return pa.table({"shard": runs["shard"][:1]} | merged_run)


def _lookup_counts(
    query_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up counts with a sort-merge left join against ascending `keys`. Missing keys get 0."""
    query_counts = np.zeros(len(query_keys), np.int64)
    if len(keys):
        sort_indices = np.argsort(query_keys)
        query_keys = query_keys[sort_indices]
        positions = np.searchsorted(keys[:-1], query_keys)
        query_counts[sort_indices] = counts[positions] * (keys[positions] == query_keys)
    return query_counts


def _join_counts(query_runs: pa.Table, corpus_runs: pa.Table) -> pa.Table:
    """Return each run's corpus counts in key order, which avoids shuffling the keys back."""
    query_keys, bounds = unpack_keys(query_runs)
    counts = encode_varints(
        _lookup_counts(query_keys, *_sum_counts_by_key(corpus_runs)), bounds
    )
    return pa.table(
        {"block": query_runs["block"], "shard": query_runs["shard"], "counts": counts}
    )


def _aggregate_scores(
    blocks_df: DataFrame, lookup_df: DataFrame, order: int, leave_out: bool
) -> DataFrame:
    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ngrams, bounds = _ngram_keys(block, order)
        keys, doc_indices = np.sort(ngrams, axis=None), bounds_to_group_ids(bounds)
        keys, totals = keys[find_run_starts(keys)], decode_varints(
            lookup_results.sort_by("shard")["counts"]
        )
        counts = [
            _lookup_counts(row, keys, totals)
            - (_count_in_document(row, doc_indices) if leave_out else 0)
            for row in ngrams
        ]
        doc_cols = {"doc_id": block["doc_id"], "copies": block["copies"]}
        return pa.table(doc_cols | _compute_document_scores(counts, bounds))

    id_type = blocks_df.schema["doc_id"].dataType.simpleString()
    cogrouped = blocks_df.groupBy("block").cogroup(lookup_df.groupBy("block"))
    scores_df = cogrouped.applyInArrow(
        score_block, f"doc_id {id_type}, copies long, {SCORE_SCHEMA}"
    )
    return restore_duplicates(scores_df, "doc_id").withColumn(
        "perplexity", F.pow(10, F.try_divide(-F.col("log10_score"), F.col("n_words")))
    )


def _count_in_document(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each key within its own document."""
    doc_ngram_keys = composite_keys(keys.view(np.uint64), doc_indices)
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _compute_document_scores(
    counts: list[np.ndarray], bounds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the `SCORE_SCHEMA` columns from the n-gram counts for each length and position."""
    order, doc_starts = len(counts) - 1, bounds[:-1]
    corpus_word_count = np.repeat(
        counts[0][doc_starts] - counts[1][doc_starts], np.diff(bounds)
    )
    word_scores = np.maximum(counts[1], 1) / np.maximum(corpus_word_count, 1)
    for n in range(2, order + 1):
        context_counts = np.maximum(np.roll(counts[n - 1], 1), 1)
        word_scores = np.where(
            counts[n] > 0, counts[n] / context_counts, BACKOFF_FACTOR * word_scores
        )
    is_word = np.ones(len(word_scores), bool)
    is_word[doc_starts] = False
    return {
        "n_words": np.diff(bounds) - 1,
        "n_backoffs": count_per_group(is_word & (counts[order] == 0), bounds),
        "n_unknown": count_per_group(is_word & (counts[1] == 0), bounds),
        "log10_score": np.add.reduceat(
            np.log10(np.where(is_word, word_scores, 1)), doc_starts
        ),
    }
