"""Sequence packing for token pieces, using patterns fitted to the length histogram."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.llm.expressions import div
from callhouse.llm.packing_plans import PlacementRun, plan_packing
from callhouse.llm.tables import stored
from callhouse.llm.tokens import tokenize_into_pieces
from callhouse.operators.ordering import rank_distributed


def build_packing_index(
    docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum instead of token ids.

    Token ids are never shuffled. To build the sequences, pass the output of `tokenize_into_pieces`
    through `pack_pieces` and `assemble_sequences`, which gives the same placements.
    """
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_file)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length_classes: int = 512
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Every row gets a
    unique placement, including duplicate rows and null ids. Raises ValueError if a length is null
    or not between 1 and `capacity`.

    Only the histogram is collected and only the plan is broadcast; `capacity` bounds both. Pieces
    of equal length are ranked by hash across range partitions, which avoids skew on common lengths
    and separates documents that were adjacent in the input.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    keyed = stored(
        pieces.select(
            F.when(length.between(1, capacity), length).alias("length"),
            F.xxhash64("doc_id", "piece").alias("lot"),
            F.struct("*").alias("row"),
        ),
        "pieces",
    )
    histogram = dict(keyed.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length between 1 and {capacity}")

    runs = plan_packing(histogram, capacity, length_classes)
    plan_schema = pa.schema([(name, pa.int64()) for name in PlacementRun._fields])
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([run._asdict() for run in runs], plan_schema)
    )
    rank_in_run = F.col("place") - 1 - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        rank_distributed(keyed, [F.col("lot")], within=["length"])
        .join(F.broadcast(plan), "length")
        .filter(rank_in_run.between(0, F.col("pieces") - 1))
        .select(
            "row.*",
            (F.col("first_sequence") + div(rank_in_run, per_sequence)).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + rank_in_run % per_sequence * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `length` and `pieces` metadata.

    Group size is bounded by the number of tokens in a sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
