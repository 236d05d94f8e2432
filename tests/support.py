"""Test data builders and result comparison helpers. All default values are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from callhouse import schemas
from callhouse.sources.dataset import TABLES
from callhouse.storage.folders import Folder

NOON = datetime(2025, 3, 3, 12)


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def document(call_id="C1", **overrides) -> bytes:
    defaults = {
        "call_id": call_id,
        "agent_name": "ana velm",
        "timestamp": "2025-03-03T12:00:00",
        "transcript_text": "Agent: Hello. Customer: Great, go ahead.",
    }
    return json.dumps(defaults | overrides, indent=2).encode()


def make_call_file(
    name: str, payload: bytes, modified_at: datetime = NOON, prefix="bronze/"
) -> dict:
    return {
        "object_key": prefix + name,
        "modified_at": modified_at,
        "size_bytes": len(payload),
        "payload": payload,
    }


def record(call_id, **overrides) -> dict:
    return {
        "source_file": f"bronze/{call_id}.json",
        "received_at": NOON,
        "call_id": call_id,
        "agent_name": "ana velm",
        "raw_timestamp": "2025-03-03 12:00:00",
        "transcript_text": "Agent: Hello.",
    } | overrides


def call(call_id, text="Agent: Hello.", **overrides) -> dict:
    return {
        "call_id": call_id,
        "agent_name": "Ana Velm",
        "call_timestamp": NOON,
        "transcript_text": text,
        "transcript_length": 13,
        "call_duration_seconds": 60,
        "created_at": NOON,
        "updated_at": NOON,
    } | overrides


def make_fact_row(call_id, **overrides) -> dict:
    scores = {
        "is_conversion": False,
        "upsell_amount": Decimal("0.00"),
        "sentiment_score": "neutral",
        "sentiment_confidence": Decimal("0.50"),
        "positive_keywords_count": 0,
        "negative_keywords_count": 0,
    }
    return call(call_id) | scores | overrides


def make_arrow_table(rows, schema) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, table_name: str, rows):
    """Create a DataFrame with the schema of the named dataset table."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLES[table_name]), TABLES[table_name]
    )


def write_dataset(folder: Path, tables: dict) -> str:
    """Write every dataset table as Parquet, leaving tables absent from `tables` empty."""
    for name, schema in TABLES.items():
        arrow_table = make_arrow_table(tables.get(name, []), schema)
        pyarrow.parquet.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_files(root: Path, files) -> str:
    """Write each call file's payload to its object key under `root`."""
    for file in files:
        path = root / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["payload"])
    return str(root)


def run_sql(data_dir: str, statement: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def apply_column_function(spark, function, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    schema = schemas.struct(text=schemas.STRING)
    df = spark.createDataFrame(
        make_arrow_table(({"text": text} for text in texts), schema), schema
    )
    return (
        df.select(function(F.col("text")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def to_tuples(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pyarrow.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(result) -> Counter:
    """Return the rows as an unordered multiset, rounding floats to ignore numerical noise."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in to_tuples(result)
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (
        not surplus and not missing
    ), f"surplus {surplus!s:.900}\nmissing {missing!s:.900}"


def failing_commits(folder_name: str):
    """Return a context manager in which the named table's data is written but commits fail."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
        if folder.uri.endswith(f"/{folder_name}"):
            raise OSError("storage went away")
        return original_publish(folder, name, text)

    return patch.object(Folder, "publish_text", publish_or_fail)


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
