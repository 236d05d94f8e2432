"""Tests that deduplicating rows with counts and restoring them is a lossless round trip."""

from collections import Counter

import pytest

from callhouse.llm import repeats
from callhouse.operators import keys
from tests.llm.support import DOCUMENTS_SCHEMA, documents, table
from tests.support import get_query_plan

ROW_COUNTS = Counter(
    {(1, "a"): 9, (1, "b"): 1, (2, "a"): 1, (3, None): 4, (None, "a"): 2, (None, ""): 1}
)


@pytest.mark.parametrize("broadcast_keys", [keys.BROADCAST_KEYS, 0])
def test_duplicates_are_counted_and_restored(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(keys, "HOT_KEYS", 1)
    monkeypatch.setattr(repeats, "COPIES_AT_ONCE", 4)
    df = table(spark, DOCUMENTS_SCHEMA, ROW_COUNTS.elements()).select("doc_id", "text")
    deduplicated_df = repeats.deduplicate_with_counts(df, "doc_id")
    assert Counter(
        (row[:2], row.copies) for row in deduplicated_df.collect()
    ) == Counter(ROW_COUNTS.items())
    assert (
        Counter(
            map(tuple, repeats.restore_duplicates(deduplicated_df, "doc_id").collect())
        )
        == ROW_COUNTS
    )


def test_rows_with_unique_keys_are_not_shuffled(spark, capsys):
    deduplicated_df = repeats.deduplicate_with_counts(
        documents(spark, ["a", "a", None]), "doc_id"
    )
    assert "Exchange" not in get_query_plan(deduplicated_df, capsys)
    assert [row.copies for row in deduplicated_df.collect()] == [1, 1, 1]
