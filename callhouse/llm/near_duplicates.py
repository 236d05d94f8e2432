"""Near-duplicate clustering with BagMinHash, LSH banding, exact verification and connected components.

1. Exact duplicates collapse into one node, identified by their minimum `doc_id`.
2. Nodes that share an LSH bucket join the candidate group of its minimum node, the leader.
3. Each candidate group is verified in tiles of bounded size. A tile computes exact multiset
   intersections and emits one edge per matched node instead of all matching pairs.
4. An oversized group, which doesn't fit in one tile, is hash-partitioned into tiles twice. This
   connects any number of near-identical texts with linear work. Nodes that could still match
   another cluster are then compared tile by tile, so the size limit never drops an edge.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callhouse.llm.bag_minhash import Bags, band_keys, shingle_bag, shingle_bags
from callhouse.llm.repeats import deduplicate_with_counts
from callhouse.llm.tables import stored
from callhouse.llm.texts import composite_keys, concat_ranges, text_or_empty
from callhouse.operators.components import connected_components
from callhouse.operators.keys import broadcast_if_small, first_per_key, skew_join

# Maximum number of cells of a tile's incidence matrix held in memory at once.
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their bags of `shingle_words`-word
    shingles is at least `threshold`. Words are split on ASCII whitespace and compared exactly.
    The default bands miss three in a million pairs at similarity 0.8, and fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_nodes: int = 512
    tile_shingles: int = 2**18


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `class_id`, the minimum id in its cluster, for each input row.

    A text under five words is a single shingle, and all null or blank texts form one cluster.
    Duplicate rows get the same `class_id`. Rows with a null id match nothing and get a null
    `class_id`. Other columns are ignored.
    """
    sketch = band_keys("text", config.shingle_words, config.bands, config.band_rows)
    digest = F.when(
        F.col("doc_id").isNotNull(), F.unhex(F.sha2(text_or_empty("text"), 256))
    )
    signatures = stored(
        docs.select("doc_id", digest.alias("digest"), sketch.alias("sketch")), "signed"
    )

    exact_duplicates = stored(
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("doc_id").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies"),
        "copied",
    )
    doc_nodes = skew_join(
        signatures, exact_duplicates, "digest", exact_duplicates.count(), "left"
    ).withColumn("node", F.coalesce("original", "doc_id"))
    nodes = doc_nodes.filter(F.col("node") == F.col("doc_id")).select(
        "node", "sketch.*"
    )
    roots = _find_connected_components(
        docs, stored(_find_candidate_groups(nodes, config), "members"), config
    )
    clusters = skew_join(
        doc_nodes.select("doc_id", "node"), roots, "node", roots.count(), "left"
    )
    return clusters.select("doc_id", F.coalesce("root", "node").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each cluster, preserving all columns.

    Rows sharing a `doc_id` are deduplicated. Rows with a null id are all kept.
    """
    by_doc_id = cluster_near_duplicates(docs, config).groupBy("doc_id")
    is_canonical = F.col("class_id") == F.col("doc_id")
    duplicate_ids = stored(
        by_doc_id.agg(
            F.max("class_id").alias("class_id"), F.count("doc_id").alias("rows")
        ).filter(~is_canonical | (F.col("rows") > 1)),
        "duplicates",
    )
    duplicate_count = duplicate_ids.count()
    keyed = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_ids, duplicate_count), "doc_id", "left_anti"
    )
    if not (repeated_canonical_ids := duplicate_ids.filter(is_canonical)).isEmpty():
        repeated_rows = keyed.join(
            broadcast_if_small(repeated_canonical_ids, duplicate_count),
            "doc_id",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            first_per_key(repeated_rows, ["doc_id"], ["row.text"])
        )
    return deduplicated.select("row.*")


def _find_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each candidate's `leader`, `node` and `size`, and its group's tile count (`parts`)."""
    banded = nodes.select("node", "size", F.explode("keys").alias("key"))
    leaders = (
        banded.groupBy("key")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter(F.col("leader") < F.col("last"))
    )
    # No downstream step needs a bucket's rows co-located, so Spark can split skewed buckets.
    members = banded.join(stored(leaders.drop("last"), "leaders").hint("merge"), "key")
    members = stored(members.select("leader", "node", "size").distinct(), "candidates")
    oversized_groups = (
        members.groupBy("leader").agg(_parts(config).alias("parts")).filter("parts > 1")
    )
    oversized_groups = stored(oversized_groups, "crowds")
    return skew_join(
        members, oversized_groups, "leader", oversized_groups.count(), "left"
    ).fillna({"parts": 1})


def _parts(config: SimilarityConfig, condition: Column | None = None) -> Column:
    """Build an aggregate for the tile count needed to meet the node and shingle limits on average.

    Any two texts fit in one tile, regardless of length.
    """
    load = F.least(F.col("size") / config.tile_shingles, F.lit(0.5))
    load = F.greatest(load, F.lit(1 / config.tile_nodes))
    return F.ceil(
        F.sum(load if condition is None else F.when(condition, load).otherwise(0))
    )


def _find_connected_components(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `node` and `root` for every node connected to a node with a smaller id."""
    member_count = members.count()
    is_oversized = F.col("parts") > 1
    texts = docs.select(
        F.col("doc_id").alias("node"), text_or_empty("text").alias("text")
    )
    candidate_nodes = members.groupBy("node").agg(
        F.bool_or(is_oversized).alias("in_crowd")
    )
    texts = stored(
        texts.join(broadcast_if_small(candidate_nodes, member_count), "node"), "texts"
    )
    # Tile sizing assumes one text per node, so drop duplicate rows.
    texts = deduplicate_with_counts(texts, "node").drop("copies")

    hash_rounds = F.explode(F.sequence(F.lit(1), F.least("parts", F.lit(2))))
    tile_key = F.array("deal", F.pmod(F.xxhash64("deal", "node"), "parts"))
    tiled = members.withColumn("deal", hash_rounds).withColumn("tile", tile_key)
    roots = connected_components(_verified_links(tiled, texts, config), member_count)

    oversized_members = members.filter(is_oversized)
    if oversized_members.isEmpty():
        return roots
    # Filter early: both joins below shuffle the texts and only need those in oversized groups.
    texts = texts.filter("in_crowd")
    labelled = oversized_members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved = stored(_unsettled(labelled, texts, config), "unsettled")
    extra_edges = _verified_links(
        _build_cross_cluster_tiles(unresolved, config), texts, config
    )
    return connected_components(roots.union(extra_edges), member_count)


def _unsettled(
    labelled: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of oversized groups that could still match a node in another cluster.

    A match requires at least a `threshold` fraction of the node's shingles to occur in other
    clusters. Documents that only share a passage are pruned by this bound and never compared.
    """
    shingles = texts.join(labelled.select("node", "root").distinct(), "node").select(
        "root", F.inline(shingle_bag("text", config.shingle_words))
    )
    cluster_shingles = shingles.groupBy("root", "shingle").agg(
        F.max("weight").alias("weight")
    )
    exclusive_shingles = (
        cluster_shingles.groupBy("shingle")
        .agg(
            F.min("root").alias("root"),
            F.min("weight").alias("weight"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 1)
    )
    signed_weights = cluster_shingles.select("root", "weight").union(
        exclusive_shingles.select("root", -F.col("weight"))
    )
    shared_weights = stored(
        signed_weights.groupBy("root").agg(F.sum("weight").alias("shared")), "shared"
    )
    with_bounds = skew_join(labelled, shared_weights, "root", shared_weights.count())
    return with_bounds.filter(F.col("shared") / F.col("size") >= config.threshold)


def _build_cross_cluster_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles covering all node pairs in a group, except pairs within its largest cluster."""
    cluster_sizes = members.groupBy("leader", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"]
    largest_clusters = stored(
        cluster_sizes.groupBy("leader").agg(largest_root.alias("core")), "cores"
    )
    group_count = largest_clusters.count()
    members = skew_join(members, largest_clusters, "leader", group_count)
    outside_largest = F.col("root") != F.col("core")
    part_counts = members.groupBy("leader").agg(
        _parts(config, outside_largest).alias("outer"),
        _parts(config, ~outside_largest).alias("inner"),
    )
    outer_parts = F.col("outer")
    inner_parts = F.col("inner")
    node_hash = F.xxhash64("node")
    part_id = F.when(outside_largest, F.pmod(node_hash, outer_parts)).otherwise(
        outer_parts + F.pmod(node_hash, inner_parts)
    )
    paired_part_ids = F.sequence(
        F.lit(0),
        F.when(outside_largest, outer_parts + inner_parts).otherwise(outer_parts) - 1,
    )
    return (
        skew_join(members, part_counts.filter(outer_parts > 0), "leader", group_count)
        .withColumn("other", F.explode(paired_part_ids))
        .withColumn("tile", F.sort_array(F.array(part_id, "other")))
    )


def _verified_links(
    tiled: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute exact similarities per tile and link each node to its component's minimum node."""
    shingle_words = config.shingle_words
    threshold = config.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        bags = shingle_bags(tile["text"].combine_chunks(), shingle_words)
        overlap = _intersection_sizes(bags)
        sizes = bags.sizes()
        roots = _find_component_roots(
            overlap / (sizes + sizes[:, None] - overlap) >= threshold
        )
        nodes = tile["node"]
        non_root_idx = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {"node": nodes.take(non_root_idx), "root": nodes.take(roots[non_root_idx])}
        )

    id_type = texts.schema["node"].dataType.simpleString()
    texts = texts.select("node", "text")
    tile_texts = tiled.select("leader", "tile", "node").join(
        texts.hint("merge"), "node"
    )
    return tile_texts.groupBy("leader", "tile").applyInArrow(
        verify_tile, f"node {id_type}, root {id_type}"
    )


def _intersection_sizes(bags: Bags) -> np.ndarray:
    """Compute intersection sizes between distinct bags as a product of incidence matrices.

    Each repeat of a shingle gets its own column. Columns present in only one bag are skipped.
    """
    bag_idx = np.repeat(bags.owner, bags.weight)
    occurrence = concat_ranges(np.zeros_like(bags.weight), bags.weight)
    keys = composite_keys(np.repeat(bags.name, bags.weight), occurrence)
    _, col_idx, bag_counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = bag_counts > 1
    bag_idx = bag_idx[is_shared[col_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]]

    overlap = np.zeros((bags.count, bags.count))
    num_columns = is_shared.sum()
    chunk_size = MATRIX_CELLS // bags.count
    for start in range(0, num_columns, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        incidence = np.zeros(
            (bags.count, min(chunk_size, num_columns - start)), np.float32
        )
        incidence[bag_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        min_labels := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ).sum() < roots.sum():
        roots = min_labels[min_labels]
    return roots
