"""Cluster documents into the connected components of their near-duplicate graph.

1. Exact duplicates are collapsed into one node with a ProbMinHash sketch. Nodes whose sketches
   match in a band share an LSH bucket.
2. Each node is compared with the pivot (most frequent text) of each of its buckets. This links
   even a very large group of near duplicates in linear time.
3. In buckets that still contain many clusters, such as texts sharing boilerplate, shingles are
   counted. Texts with too many unique shingles to be near duplicates are pruned from the bucket.
4. The remaining candidate pairs are compared in tiles, which distribute a large bucket across many
   tasks. No bucket is capped or skipped.

Every edge is verified against the full texts, and only texts with a likely match are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ridetally.llm.batches import map_batches, map_texts, spread
from ridetally.llm.components import connected_components
from ridetally.llm.crowds import (
    cannot_match_peers,
    cannot_match_any,
    compute_unique_shingle_ratios,
)
from ridetally.llm.tiles import ANY_BAND, TILE_SCHEMA, SimilarityConfig
from ridetally.operators.joins import Lookup, join_lookup
from ridetally.runtime import materialize, shuffle_partitions

_BUCKET_KEY = ["band", "bucket"]
_TILE_KEY = ["band", "tile"]
# Sentinel `party` value for texts that cannot match each other. Any other value is a cluster root.
_DISSIMILAR_MARKER = -1


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (smallest id in its cluster), `class_size` and `kept`.

    Matching ignores case and the type of whitespace. A text shorter than one shingle matches only
    texts with the same words, and null, empty and blank texts form one cluster. Rows are identified
    by text, so ids may be duplicated or null; `class_id` is null only if every id in the cluster is
    null. `kept` flags the representative row that supplies `class_id`, and any duplicates of that
    row. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per `cluster_near_duplicates` cluster, with all input columns."""
    representatives_df = _assign_clusters(docs, config).filter("kept")
    by_digest = representatives_df.filter("class_size > 1").groupBy("digest")
    deduplicated_df = by_digest.agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return (
        representatives_df.filter("class_size = 1")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    search = _CandidateSearch(
        _with_digests(docs), _build_nodes(_with_digests(spread(docs)), config), config
    )
    members_df = search.bucket_members()
    roots_df = connected_components(search.links(search.pivot_tiles(members_df)))
    extra_edges_df = materialize(
        search.links(search.remaining_tiles(members_df, roots_df)), "links"
    )
    if not extra_edges_df.isEmpty():
        roots_df = connected_components(roots_df.union(extra_edges_df))
    clustered_df = join_lookup(
        search.rows, _build_clusters(search.nodes, roots_df), ["digest"], "left"
    )
    is_representative = col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    return clustered_df.withColumns(
        {
            "kept": col("class_size").isNull() | is_representative,
            "class_id": coalesce("class_id", "doc_id"),
            "class_size": coalesce("class_size", lit(1)),
        }
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    digest = unhex(sha2(text, 256)).substr(1, 16).alias("digest")
    return docs.select(struct("*").alias("row"), "doc_id", text.alias("text"), digest)


def _build_nodes(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one node per distinct text, with node ids assigned in descending order of frequency.

    `load` is the number of tile rows a text counts as: one, or more for long texts.
    """
    tile_fraction = least(octet_length("text") / config.tile_bytes, lit(1))
    load = greatest(ceil(tile_fraction * config.tile_rows), lit(1))
    sketched_df = df.withColumn("sketch", map_texts("text", config.sketch, "binary"))
    distinct_df = sketched_df.groupBy("digest", "sketch", load.alias("load")).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    ranked_df = distinct_df.orderBy(desc("copies"), "digest")
    return materialize(
        ranked_df.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _build_clusters(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Map each text in a multi-row cluster to its cluster; `leads` flags the representative."""
    components_df = roots_df.union(roots_df.select("root", "root").distinct())
    labelled_df = nodes_df.drop("sketch").join(components_df, "node", "left")
    duplicates_df = labelled_df.filter("root IS NOT NULL OR copies > 1")
    duplicates_df = materialize(
        duplicates_df.withColumn("root", coalesce("root", "node")), "classes"
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "leader"
    )
    clusters_df = duplicates_df.groupBy("root").agg(
        representative, F.sum("copies").alias("class_size")
    )
    return join_lookup(duplicates_df, clusters_df, ["root"]).select(
        "digest",
        col("leader.first_id").alias("class_id"),
        "class_size",
        (col("leader.digest") == col("digest")).alias("leads"),
    )


@dataclass(frozen=True)
class _CandidateSearch:
    """Generates candidate pairs among `nodes` and verifies them against the texts in `rows`."""

    rows: DataFrame
    nodes: DataFrame
    likeness: SimilarityConfig

    def bucket_members(self) -> DataFrame:
        """Return the nodes in each LSH bucket, excluding its `pivot` (the smallest node id)."""
        band_width = self.likeness.band_registers
        bands = explode(sequence(lit(0), lit(self.likeness.bands - 1)))
        bucket = xxhash64(
            col("sketch").substr(col("band") * band_width + 1, lit(band_width))
        )
        banded_df = self.nodes.withColumn("band", bands).withColumn("bucket", bucket)
        banded_df = banded_df.select(*_BUCKET_KEY, "node", "load")
        pivot = F.min("node").alias("pivot")
        buckets_df = banded_df.groupBy(*_BUCKET_KEY).agg(pivot, count("*").alias("n"))
        members_df = join_lookup(
            banded_df, buckets_df.filter("n > 1").drop("n"), _BUCKET_KEY
        )
        return materialize(members_df.filter(col("node") != col("pivot")), "buckets")

    def pivot_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles comparing each pivot with blocks of the nodes that share a bucket with it."""
        pairs_df = members_df.select("pivot", "node", "load").distinct()
        sizes_df = pairs_df.groupBy("pivot").agg(F.sum("load").alias("n"))
        tile = xxhash64("pivot", pmod(xxhash64("node"), self._blocks(col("n"))))
        tiled_df = join_lookup(pairs_df, sizes_df, ["pivot"]).withColumn("tile", tile)
        stacked_df = tiled_df.selectExpr(
            "tile", "stack(2, `pivot`, true, node, false) AS (node, leads)"
        )
        columns = lit(ANY_BAND), "tile", "node", "node", "leads", ~col("leads")
        return stacked_df.distinct().select(*columns)

    def remaining_tiles(self, members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
        """Build one tile per pair of blocks in each bucket that still has multiple clusters.

        Nodes in the same group (`party`) need no comparison, so a group too large for one block
        gets dedicated `pure` blocks that are never paired with each other. The self-comparison of
        a `mixed` block runs in the tile that pairs it with the next mixed block.
        """
        root = coalesce("root", "node")
        clustered_df = members_df.join(roots_df, "node", "left").withColumns(
            {"root": root, "party": root}
        )
        layout = self._layout(clustered_df)
        if layout.metrics["any_crowded"]:
            pruned_df = self._thinned(layout.join_to(clustered_df)).select(
                clustered_df.columns
            )
            layout = self._layout(clustered_df := materialize(pruned_df, "buckets"))
        num_mixed, num_pure, own_block, other_block = map(
            col, ("mixed", "pure", "own", "other")
        )
        node_hash = xxhash64("node")
        is_isolated = col("party") == col("apart")
        block = when(is_isolated, num_mixed + pmod(node_hash, num_pure)).otherwise(
            pmod(node_hash, num_mixed)
        )
        paired_blocks = sequence(
            lit(0), when(is_isolated, num_mixed).otherwise(num_mixed + num_pure) - 1
        )
        own_self_joins = (own_block < num_mixed) & (
            other_block == (own_block + 1) % num_mixed
        )
        other_self_joins = (other_block < num_mixed) & (
            own_block == (other_block + 1) % num_mixed
        )
        is_left = own_self_joins | (~other_self_joins & (own_block < other_block))
        tile = xxhash64(
            "bucket", least(own_block, other_block), greatest(own_block, other_block)
        )
        return (
            layout.join_to(clustered_df)
            .select("*", block.alias("own"), explode(paired_blocks).alias("other"))
            .filter(own_self_joins | (own_block != other_block))
            .select("band", tile, "node", "root", is_left, own_self_joins | ~is_left)
        )

    def links(self, tiles_df: DataFrame) -> DataFrame:
        """Return verified edges between clusters, given tiles with the `TILE_SCHEMA` columns."""
        tiles_df = tiles_df.toDF("band", "tile", "node", "root", "left", "right")
        sketched_df = tiles_df.join(self.nodes, "node").select(
            *tiles_df.columns, "sketch", "digest", xxhash64("first_id").alias("id_hash")
        )
        schema = f"{TILE_SCHEMA}, sketch binary, digest binary, id_hash bigint"
        screened_df = map_batches(
            _sort_within_tiles(_repartition_by_tile(sketched_df)),
            self.likeness.screen,
            schema,
        )
        candidates_df = _repartition_by_tile(
            self._with_texts(screened_df)
        ).dropDuplicates([*_TILE_KEY, "node"])
        return map_batches(
            _sort_within_tiles(candidates_df),
            self.likeness.verify,
            "node bigint, root bigint",
        )

    def _layout(self, clustered_df: DataFrame) -> Lookup:
        """Return block counts and the isolated group (`apart`) per bucket with unresolved pairs."""
        root_bounds = F.min("root").alias("low"), F.max("root").alias("high")
        groups_df = clustered_df.groupBy(*_BUCKET_KEY, "party").agg(
            F.sum("load").alias("load"), *root_bounds
        )
        oversized_load = when(col("load") > self.likeness.tile_rows, col("load"))
        layout_df = groups_df.groupBy(*_BUCKET_KEY).agg(
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("open"),
            max_by("party", oversized_load).alias("apart"),
            self._blocks(zeroifnull(F.max(oversized_load))).alias("pure"),
            self._blocks(F.sum("load") - zeroifnull(F.max(oversized_load))).alias(
                "mixed"
            ),
            (count("*") > self.likeness.crowd_classes).alias("crowded"),
        )
        return Lookup(
            layout_df.filter("open").drop("open"),
            _BUCKET_KEY,
            any_crowded=F.max("crowded"),
        )

    def _thinned(self, members_df: DataFrame) -> DataFrame:
        """Drop unmatchable texts from `crowded` buckets and group the mutually dissimilar ones."""
        crowded_df = self.nodes.join(
            members_df.filter("crowded").select("node").distinct(), "node"
        )
        keys_df = crowded_df.select(
            "node", "digest", xxhash64("first_id").alias("id_hash")
        )
        ratios_df = compute_unique_shingle_ratios(
            self._with_texts(keys_df), self.likeness.shingle_words
        )
        unique_ratio = expr("if(crowded, zeroifnull(own), 0)")
        threshold = self.likeness.threshold
        is_dissimilar = cannot_match_peers(unique_ratio, threshold) & (
            col("root") == col("node")
        )
        pruned_df = members_df.join(ratios_df, "node", "left").filter(
            ~cannot_match_any(unique_ratio, threshold)
        )
        return pruned_df.withColumn(
            "party", when(is_dissimilar, _DISSIMILAR_MARKER).otherwise(col("party"))
        )

    def _with_texts(self, keys_df: DataFrame) -> DataFrame:
        """Join in `text`, matching only its first `doc_id` so duplicates do not cause join skew."""
        texts_df = self.rows.select(
            "digest", xxhash64("doc_id").alias("id_hash"), "text"
        )
        return Lookup(keys_df, ["digest", "id_hash"]).join_to(texts_df, hot_keys=False)

    def _blocks(self, num_rows: Column) -> Column:
        return ceil(num_rows / self.likeness.tile_rows)


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df.sparkSession), *_TILE_KEY)


def _sort_within_tiles(tiles_df: DataFrame) -> DataFrame:
    return tiles_df.sortWithinPartitions(*_TILE_KEY, "node")
