"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

See Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).
Block `n` (zero-based) of a source with weight `w` is released at slot `floor(n / w)` and is due
before slot `ceil((n + 1) / w)`. Each slot is assigned the released block with the earliest deadline.
After any `t` slots, every source is then less than one block away from its target `w * t`.

With integer weights, the schedule is periodic and the period is their sum. One period is computed
in parallel chunks and joined to the blocks to assign slots, using only DataFrame operations.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil, gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse.llm.expressions import div, let
from callhouse.llm.tables import stored
from callhouse.operators.ordering import rank_distributed

# Weights are configuration: MAX_SOURCES and PERIOD bound the size of every collect and broadcast.
MAX_SOURCES = 2_000
# Weights are exact if their common denominator is at most PERIOD, otherwise rounded to 1 / PERIOD.
PERIOD = 1_000_000
# Number of slots assigned per step, and the maximum stored in one row of the period table.
SEGMENT = 512
# Blocks sort by deadline first. `lane` is the source index; `turn` and `phase` are the block index
# and slot index within a period.
BLOCK = "struct<deadline: long, lane: long, turn: long, release: long, phase: long>"

type Weights = Mapping[str | None, float]


def temperature_weights(docs: DataFrame, exponent: float = 0.7) -> Weights:
    """Return each source's document count raised to `exponent`, to downweight dominant sources."""
    source_counts = docs.groupBy("source").count().take(MAX_SOURCES + 1)
    _validate_source_count(len(source_counts))
    return {source: count**exponent for source, count in source_counts}


def build_mixing_schedule(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    shortfall: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with `source`, `weight`, `block`, `release`, `deadline` and `slot`.

    Each source's documents are shuffled by a hash of `seed` and `doc_id` and split into blocks of
    `block_size`. `position` is the document's zero-based index in the stream. Deadline ties are
    broken by source name.

    Documents are never repeated, so an exhausted source leaves its slots empty. The mix ends at the
    first empty slot where the total weight of exhausted sources exceeds `shortfall`; this tolerance
    stops a tiny source from ending it early. `in_mix` is false for documents scheduled after that.

    A null source uses the key `None`. Weights are normalized over the sources present in `docs`;
    documents from unweighted sources get no slot. Rows are deduplicated on `doc_id` and `source`,
    treating nulls as equal. Text and other columns are not read.
    """
    _validate_source_count(len(weights))
    if (
        block_size < 1
        or not 0 <= shortfall < 1
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "Blocks need a document, weights can't be negative, shortfall is a share"
        )
    spark = docs.sparkSession
    doc_keys = stored(
        docs.select("doc_id", F.col("source").cast("string")).distinct(), "sources"
    )

    weighted_sources = sorted(
        (s for s in weights if weights[s]), key=lambda s: (s is not None, s)
    )
    counts_df = (
        doc_keys.join(
            _build_lane_lookup(spark, weighted_sources), _source_join_condition()
        )
        .groupBy("source")
        .count()
    )
    source_counts = dict(counts_df.collect())
    sources = [source for source in weighted_sources if source in source_counts]
    shares = to_integer_shares([weights[source] for source in sources])
    full_blocks = [source_counts[source] // block_size for source in sources]
    period_length = sum(shares)
    horizon = max(
        (ceil((n + 1) * period_length / s) for n, s in zip(full_blocks, shares)),
        default=0,
    )
    period_df = stored(
        _schedule_first_period(spark, shares, min(horizon, period_length)), "period"
    )

    first_incomplete = spark.range(1).select(
        F.posexplode(_long_array_literal(full_blocks)).alias("lane", "block")
    )
    exhausted_weight, end_slot = 0.0, 0
    for block in sorted(
        _add_schedule_columns(first_incomplete, period_df, shares).collect(),
        key=lambda row: row.slot,
    ):
        if exhausted_weight <= shortfall:
            exhausted_weight = exhausted_weight + block.weight
            end_slot = block.slot

    with_lanes = doc_keys.join(
        _build_lane_lookup(spark, sources), _source_join_condition(), "left"
    ).drop("name")
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    ranked = rank_distributed(
        with_lanes.dropna(subset="lane"), [sort_key, F.col("doc_id")], within=["lane"]
    )
    rank = F.col("place") - 1
    scheduled = _add_schedule_columns(
        ranked.withColumn("block", div(rank, block_size)), period_df, shares
    )
    unweighted = with_lanes.filter(F.col("lane").isNull())
    return scheduled.unionByName(unweighted, allowMissingColumns=True).select(
        *("doc_id", "source", "weight", "block", "release", "deadline", "slot"),
        (F.col("slot") * block_size + rank % block_size).alias("position"),
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("in_mix"),
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows selected by `build_mixing_schedule`, in schedule order, with all columns.

    Duplicate rows share the same position.
    """
    keyed = docs.select(
        F.struct("doc_id", F.col("source").cast("string").alias("source")).alias("key"),
        F.struct("*").alias("row"),
    )
    positions = schedule.filter("in_mix").select(
        F.struct("doc_id", "source").alias("key"), "position"
    )
    return (
        keyed.join(positions.hint("shuffle_hash"), "key")
        .orderBy("position")
        .select("row.*")
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to block counts per period, with a minimum of one each."""
    total = sum(weights)
    ratios = [
        Fraction(float(weight / total)).limit_denominator(PERIOD) for weight in weights
    ]
    period_length = (
        min(lcm(*(ratio.denominator for ratio in ratios)), PERIOD)
        if all(ratios)
        else PERIOD
    )
    shares = [max(round(ratio * period_length), 1) for ratio in ratios]
    divisor = gcd(*shares)
    return [share // divisor for share in shares]


def _schedule_first_period(
    spark: SparkSession, shares: list[int], slots: int
) -> DataFrame:
    """Return each `lane`'s assigned slots (`phases`) below `slots`, with one row per `page`.

    Each chunk of slots is scheduled independently, starting with a warm-up that uses placeholders
    for the blocks already pending. These are all due by the end of the warm-up, so only their count
    affects later slots and the chunk matches a sequential schedule computed from slot 0.
    """
    period_length = sum(shares)
    shares_array = _long_array_literal(shares)
    warmup_slots = SEGMENT * (period_length // min(shares, default=1) // SEGMENT + 1)
    chunk_size = 4 * warmup_slots
    chunk_start = F.col("id")
    first_slot = F.greatest(chunk_start - warmup_slots, F.lit(0))
    last_slot = F.least(chunk_start + chunk_size, F.lit(slots)) - 1

    def schedule_segment(state: Column, segment_start: Column) -> Column:
        def update_state(blocks: Column) -> Column:
            pending = F.filter(blocks, lambda block: block["phase"].isNull())
            assigned = F.filter(
                blocks, lambda block: block["phase"].between(chunk_start, last_slot)
            )
            return F.struct(pending, F.array_append(state["placed"], assigned))

        queue = F.sort_array(
            F.concat(
                state["waiting"],
                _released_blocks(segment_start, shares_array, period_length),
            )
        )
        return let(
            let(queue, lambda blocks: _assign_slots_by_deadline(blocks, segment_start)),
            update_state,
        )

    backlog = F.aggregate(
        shares_array,
        -first_slot,
        lambda acc, share: acc
        + _count_released_before(first_slot, share, period_length),
    )
    placeholders = F.array_repeat(_block_struct(*[F.lit(0)] * 4), backlog.cast("int"))
    empty_array = F.array().cast(f"array<array<{BLOCK}>>")
    initial_state = F.struct(placeholders.alias("waiting"), empty_array.alias("placed"))
    final_state = F.aggregate(
        F.sequence(first_slot, last_slot, F.lit(SEGMENT)),
        initial_state,
        schedule_segment,
    )
    return (
        spark.range(0, slots, chunk_size)
        .select(F.inline_outer(F.flatten(final_state["placed"])))
        .groupBy("lane", div(F.col("turn"), SEGMENT).alias("page"))
        .agg(F.sort_array(F.collect_list("phase")).alias("phases"))
    )


def _released_blocks(segment_start: Column, shares: Column, period: int) -> Column:
    """Return the blocks of all sources released in the segment starting at `segment_start`."""

    def build_lane_blocks(share: Column, lane: Column) -> Column:
        def build_block(turn: Column) -> Column:
            return _block_struct(
                _deadline_slot(turn, share, period),
                lane,
                turn,
                _release_slot(turn, share, period),
            )

        start, end = (
            _count_released_before(segment_start + offset, share, period)
            for offset in (0, SEGMENT)
        )
        return F.transform(F.array_remove(F.sequence(start, end), end), build_block)

    return F.flatten(F.transform(shares, build_lane_blocks))


def _assign_slots_by_deadline(queue: Column, segment_start: Column) -> Column:
    """Assign each block, earliest deadline first, the first free slot at or after its release.

    `phase` is null if the segment has no such slot. Occupancy is tracked in a string where "."
    marks a free slot.
    """

    def assign_slot(state: Column, block: Column) -> Column:
        def mark_occupied(position: Column) -> Column:
            free_mask = F.coalesce(
                F.overlay(state["free"], F.lit("x"), position), state["free"]
            )
            return F.struct(
                free_mask, F.array_append(state["phases"], segment_start + position - 1)
            )

        earliest = F.greatest(block["release"] - segment_start, F.lit(0)) + 1
        first_free = F.position(F.lit("."), state["free"], earliest.cast("int"))
        return let(
            first_free, lambda position: mark_occupied(F.when(position > 0, position))
        )

    initial_state = F.struct(
        F.lit("." * SEGMENT).alias("free"), _long_array_literal([]).alias("phases")
    )
    phases = F.aggregate(queue, initial_state, assign_slot)["phases"]
    return F.zip_with(
        queue, phases, lambda block, phase: block.withField("phase", phase)
    )


def _add_schedule_columns(
    blocks: DataFrame, period_df: DataFrame, shares: list[int]
) -> DataFrame:
    """Add `weight`, `release`, `deadline` and `slot` to rows with a `lane` and a `block`."""
    block = F.col("block")
    share = _long_array_literal(shares)[F.col("lane")]
    period_length = sum(shares)
    paged = blocks.withColumn("page", div(block % share, SEGMENT))
    return paged.join(F.broadcast(period_df), ["lane", "page"]).select(
        *blocks.columns,
        (share / period_length).alias("weight"),
        _release_slot(block, share, period_length).alias("release"),
        _deadline_slot(block, share, period_length).alias("deadline"),
        (
            div(block, share) * period_length + F.col("phases")[block % share % SEGMENT]
        ).alias("slot"),
    )


def _block_struct(
    deadline: Column, lane: Column, turn: Column, release: Column
) -> Column:
    return F.struct(deadline, lane, turn, release, F.lit(None)).cast(BLOCK)


def _count_released_before(slot: Column, share: Column, period: int) -> Column:
    return div(slot * share + period - 1, period)


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return div((block + 1) * period + share - 1, share)


def _build_lane_lookup(spark: SparkSession, sources: list[str | None]) -> DataFrame:
    names = F.lit(sources).cast("array<string>")
    return F.broadcast(
        spark.range(0, 1, 1, 1).select(F.posexplode(names).alias("lane", "name"))
    )


def _source_join_condition() -> Column:
    return F.col("source").eqNullSafe(F.col("name"))


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<long>")


def _validate_source_count(count: int) -> None:
    if count > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources; group the small ones first"
        )
