"""Tests for parity with the reference tokenizer, packing plan bounds and a full round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callhouse.llm import queries
from callhouse.llm.packing import assemble_sequences, pack_pieces, build_packing_index
from callhouse.llm.packing_plans import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_packing,
)
from callhouse.llm.tokens import (
    DEFAULT_TOKENIZER,
    WordwiseEncoder,
    tokenize_into_pieces,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)


def read_tokenizer_config(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_config(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_sequences(placements, capacity: int) -> int:
    """Count sequences, asserting they are numbered from 0, contiguous and within capacity."""
    ends = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == ends[sequence_id]
        ends[sequence_id] += length
    assert list(ends) == list(range(len(ends))) and all(
        end <= capacity for end in ends.values()
    )
    return len(ends)


def get_placements(rows: list[dict]) -> list[tuple]:
    return [(row["sequence_id"], row["offset"], row["length"]) for row in rows]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_wordwise_encoding_matches_reference_tokenizer(name):
    rng = random.Random(5)
    parts = [*"   \n\n\t\r\x1c\x85\xa0\u1680\u2003\u3000..,'7é日🙂"]
    parts += ["'s", "ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(10_000)]
    encoder = WordwiseEncoder(read_tokenizer_config(name))
    for batch in (texts, texts[:50], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


@pytest.mark.parametrize("skew", [-2, 0, 2])
def test_fitted_pattern_counts_satisfy_optimality_conditions(skew):
    sizes = np.arange(1, 65)
    histogram = np.append(
        0, np.random.default_rng(6).poisson(500 * (sizes / 32) ** skew)
    )
    patterns = enumerate_full_patterns(64)
    counts = fit_pattern_counts(patterns, histogram)
    matrix = np.stack([np.bincount(pattern, minlength=65) for pattern in patterns])
    gradient = matrix @ (np.arange(65) * (histogram - counts @ matrix))
    assert counts.min() >= 0 and 0 < np.count_nonzero(counts) <= 64
    assert (
        gradient.max() < 1e-4 * histogram.max()
        and np.abs(gradient[counts > 0]).max() < 1e-2
    )


def test_pattern_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing would pair the long pieces with each other and need 1,050 sequences.
    runs = plan_packing({40: 900, 30: 1_800}, capacity=100, length_classes=100)
    assert (
        max(run.first_sequence + run.pieces // run.per_sequence for run in runs) == 900
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 60)),
    st.sampled_from([1, 7, 16, 50, 99]),
)
def test_plan_places_every_piece_exactly_once(histogram, length_classes):
    placements, ranks = [], []
    for run in plan_packing(histogram, 50, length_classes):
        for i in range(run.pieces):
            sequence, slot = divmod(i, run.per_sequence)
            offset = run.first_offset + slot * run.length
            placements.append((run.first_sequence + sequence, offset, run.length))
            ranks.append((run.length, run.first_rank + i))
    assert Counter(ranks) == {
        (length, r): 1 for length, n in histogram.items() for r in range(n)
    }
    count_sequences(placements, 50)


def test_documents_round_trip_through_packed_sequences(spark, like_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(150)),
        *["a common length"] * 100,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "length offset ids place row"
    )
    sequences = records(
        assemble_sequences(pack_pieces(tokenize_into_pieces(docs, 128), 128))
    )
    pieces = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sequence["length"] <= 128
        for piece in sequence["pieces"]:
            pieces[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    for doc_id, ids in enumerate(reference_token_ids(texts)):
        ordered_pieces = [pieces[doc_id][i] for i in range(len(pieces[doc_id]))]
        assert [token for piece in ordered_pieces for token in piece] == [*ids, 0]
        assert all(len(piece) == 128 for piece in ordered_pieces[1:])


def test_handles_duplicate_rows_null_ids_and_exact_fits(spark):
    rows = [(1, None), (1, None), (2, " a" * 7), (None, " a" * 8)]
    actual = records(
        build_packing_index(table(spark, DOCUMENTS_SCHEMA, rows), 8), "doc_id", "piece"
    )
    assert [tuple(row.values())[:4] for row in actual] == [
        *[(1, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 8)],
        *[(None, 0, 0, 1), (None, 1, 1, 8)],
    ]
    assert actual[0]["ids_crc32"] == zlib.crc32(bytes(4))
    assert count_sequences(get_placements(actual), 8) == 3


def test_empty_input_produces_no_pieces_and_oversized_pieces_are_rejected(spark):
    assert build_packing_index(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="between 1 and 2"):
        pack_pieces(tokenize_into_pieces(documents(spark, ["a b c"])), capacity=2)


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    placements = get_placements(records(queries.packed_pieces(spark, sample_dir)))
    assert (
        count_sequences(placements, 2048)
        <= 1.005 * sum(length for *_, length in placements) / 2048
    )
