"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains `documents.parquet` and `labels.parquet`. Each stage consumes the full output of
the previous one. Its result is checkpointed to the shared directory in `spark.checkpoint.dir`, so
losing an executor only requires recomputing part of one stage. The sequences and their tokens are
written to OUTPUT_DIR.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse.llm.mixing import (
    mix_documents,
    build_mixing_schedule,
    temperature_weights,
)
from callhouse.llm.near_duplicates import drop_near_duplicates
from callhouse.llm.packing import assemble_sequences, pack_pieces, build_packing_index
from callhouse.llm.pseudonyms import pseudonymize, get_session_key
from callhouse.llm.quality import apply_quality_rules, learn_quality_rules
from callhouse.llm.tables import read_table, stored
from callhouse.llm.tokens import tokenize_into_pieces
from callhouse.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null and empty texts.

    Duplicate rows are kept or dropped together. This and later stages drop input columns outside
    `DOCUMENT_COLUMNS`, pass through nulls in non-text columns, and return no rows for empty input.
    """
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII, keeping every row and recomputing `n_chars` for modified texts."""
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    pseudonymized_df = pseudonymize(docs, get_session_key(spark))
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature weight and drop excess rows. Null counts as a source."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_documents(docs, build_mixing_schedule(docs, temperature_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its position in 2048-token sequences. Null text is one token."""
    return build_packing_index(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir`."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the sequences indexed by `run`, one per row, with their token `ids` and `pieces`."""
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(_apply_stages(STAGES[:-1], spark, sf_dir)))
    )


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    sequences = build_training_sequences(
        build_session("corpus pipeline"), arguments.data_dir
    )
    sequences.write.parquet(arguments.output_dir)
