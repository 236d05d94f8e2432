"""Helpers for building small test corpora. All words, texts and pages are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})

SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se ti vo".split()


def words(n_words: int, seed: int, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, syllables=SYLLABLES) -> str:
    return " ".join(words(n_words, seed, syllables))


# Null, empty, blank, single-character, non-ASCII and very long texts, plus one duplicate.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "🙂 日本語\xa0é\x00",
    "z" * 70_000,
    generate_text(200_000, 1),
    "x",
]


def table(spark, schema: pa.Schema, rows):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df, column_names: str):
    """Add dummy columns with the given space-separated names, which no operator should read."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def records(df, *order: str) -> list[dict]:
    arrow_table = df.toArrow()
    return arrow_table.sort_by(
        [(name, "ascending") for name in order or df.columns[:1]]
    ).to_pylist()


def values(df, column_name: str) -> list:
    """Collect one column's values, sorted by the DataFrame's first column."""
    return [row[column_name] for row in records(df)]
