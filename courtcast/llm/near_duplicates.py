"""Near-duplicate document clustering with locality-sensitive hashing (LSH) of DartMinHash signatures.

1. Compute all signatures in one pass and deduplicate exact copies, keeping the lowest id.
2. Bucket texts that match on a signature band, and split large buckets into blocks.
3. Within each block, select a few candidate neighbours per text using a similarity upper bound.
   Verify the candidates against the texts and run connected components to get initial clusters.
   Each band is split into blocks differently, so a cluster of any size connects in linear work.
4. In buckets that still span several clusters, compare the texts outside the largest cluster with
   the whole bucket, tile by tile. This ensures that no match within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from courtcast.functions import to_aliased_columns
from courtcast.llm.arrays import to_list_array, mix_hash, to_struct_array
from courtcast.llm.shingles import Shingles, SimilarityBound
from courtcast.llm.text import make_text_udf
from courtcast.operators.components import connected_components
from courtcast.operators.scans import map_groups
from courtcast.operators.skew import broadcast_if_small
from courtcast.session import written

# Each text uses one slot in a block, plus one extra slot per this many bytes.
_BYTES_PER_PARTITION = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the count-weighted Jaccard similarity of their word shingles is at least
    ``threshold``. A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** band_rows) ** bands``: by default 0.00006 at 0.8 and 0.0000003 at 0.85.
    ``block_size`` limits the work per task and does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_size: int = 512


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its near-duplicate cluster.

    Null text is treated as empty, and a text with no words matches only identical texts. Duplicate
    rows each produce an output row, and texts that share an id may end up in the same cluster.
    A row with a null id takes the cluster of an exact copy that has an id, or null if none exists.
    """
    digest_sql = "unhex(md5(coalesce(text, '')))"
    slots_sql = f"1 + coalesce(octet_length(text), 0) DIV {_BYTES_PER_PARTITION}"
    hashed_docs = written(
        docs.select(
            "doc_id",
            *to_aliased_columns(digest=digest_sql, places=slots_sql),
            _build_lsh_buckets_column(config),
        )
    )
    unique_docs = written(
        hashed_docs.groupBy("digest").agg(
            *to_aliased_columns(
                original="min(doc_id)",
                places="max(places)",
                buckets="any_value(buckets)",
            )
        )
    )
    members = written(_find_shared_buckets(unique_docs, config))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    texts = (
        docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi").distinct()
    )
    texts = written(
        texts.select("*", _build_sketch_column(config)).select(
            "doc_id", "text", "sketch.*"
        )
    )

    neighbours = written(_select_candidate_neighbours(members, texts, config))
    best_neighbours_sql = (
        "array(min(lowest), max(highest), max(struct(closeness, closest)).closest)"
    )
    best_neighbours = (
        neighbours.filter("closeness > 0")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(partners=best_neighbours_sql))
    )
    pairs = best_neighbours.selectExpr("doc_id AS a", "explode(partners) AS b")
    components = written(
        connected_components(_verify_candidate_pairs(pairs, texts, config))
    )

    # Skip texts that were already compared with their whole bucket and had no candidates.
    pending_members = neighbours.filter("blocks > 1 OR closeness > 0").select(
        *members.columns
    )
    pairs = _find_cross_cluster_pairs(
        _with_cluster_id(pending_members, "doc_id", components), texts, config
    )
    missed_edges = _verify_candidate_pairs(pairs, texts, config)
    if not missed_edges.isEmpty():
        components = written(connected_components(components.unionByName(missed_edges)))

    # Exact duplicates enter only this join. Both sides are materialized, so Spark can split skewed keys.
    clusters = written(
        _with_cluster_id(unique_docs, "original", components).select(
            "digest", "class_id"
        )
    )
    return hashed_docs.join(clusters, "digest").select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the lowest id in each cluster.

    Rows with a null id cannot be identified within a cluster, so all of them are kept.
    """
    clusters = cluster_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    id_stats = clusters.groupBy("doc_id").agg(
        *to_aliased_columns(stays="any(class_id = doc_id)", rows="count(*)")
    )
    duplicates = written(id_stats.filter("NOT stays OR rows > 1"))
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"))
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_lsh_buckets_column(config: SimilarityConfig) -> Column:
    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, config.shingle_words)
        nonempty_rows = np.flatnonzero(shingles.weight)
        signature_length = config.bands * config.band_rows
        hashes = mix_hash(
            shingles.signatures(signature_length)[nonempty_rows],
            np.arange(signature_length),
        )
        bucket_keys = hashes.reshape(-1, config.band_rows).sum(axis=1).view(np.int64)
        return to_list_array(
            np.repeat(nonempty_rows, config.bands), bucket_keys, len(texts)
        )

    return make_text_udf(compute_buckets, "ARRAY<BIGINT>")("text").alias("buckets")


def _build_sketch_column(config: SimilarityConfig) -> Column:
    def compute_sketch(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, config.shingle_words)
        return to_struct_array(weight=shingles.weight, parity=shingles.parities())

    return make_text_udf(compute_sketch, "STRUCT<weight: BIGINT, parity: BINARY>")(
        "text"
    ).alias("sketch")


def _find_shared_buckets(unique_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of buckets with multiple texts, with each bucket's number of ``blocks``."""
    members = unique_docs.filter("original IS NOT NULL").selectExpr(
        "original AS doc_id", "places", "explode(buckets) AS bucket"
    )
    bucket_sizes = members.groupBy("bucket").agg(
        *to_aliased_columns(
            texts="count(*)", blocks=f"int(ceil(sum(places) / {config.block_size}))"
        )
    )
    shared_buckets = written(bucket_sizes.filter("texts > 1").drop("texts"))
    return members.join(shared_buckets, "bucket").select("bucket", "blocks", "doc_id")


def _with_cluster_id(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("high", id_col), id_col, "left")
    return labelled.withColumn("class_id", coalesce("low", id_col)).drop("low")


def _select_candidate_neighbours(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add the ``lowest``, ``highest`` and ``closest`` candidate neighbour ids in each text's block.

    If a text has no candidates, all three are its own id and ``closeness`` is 0.
    """

    def select_neighbours(
        batch: pa.RecordBatch, block_ids: np.ndarray
    ) -> Iterator[list]:
        bound = SimilarityBound(batch["weight"], batch["parity"])
        lowest, highest, closest = (np.arange(len(batch)) for _ in range(3))
        best_scores = np.zeros(len(batch), np.float32)
        for a, b in _iter_row_pairs_by_offset(block_ids):
            scores = bound.between(a, b)
            is_candidate = scores >= config.threshold
            a = a[is_candidate]
            b = b[is_candidate]
            scores = scores[is_candidate]
            lowest[b], highest[a] = a, b
            for src, dst in (a, b), (b, a):
                is_closer = scores > best_scores[src]
                closest[src[is_closer]], best_scores[src[is_closer]] = (
                    dst[is_closer],
                    scores[is_closer],
                )
        doc_ids = batch["doc_id"].to_numpy()
        neighbour_columns = [
            doc_ids[lowest],
            doc_ids[highest],
            doc_ids[closest],
            best_scores,
        ]
        yield [batch["bucket"], batch["blocks"], doc_ids, *neighbour_columns]

    blocks = members.join(texts.drop("text"), "doc_id").selectExpr(
        "*", "xxhash64(bucket, pmod(xxhash64(bucket, doc_id), blocks)) AS block"
    )
    neighbour_schema = StructType.fromDDL(
        "lowest BIGINT, highest BIGINT, closest BIGINT, closeness FLOAT"
    )
    return map_groups(
        blocks,
        ["block"],
        ["doc_id"],
        select_neighbours,
        StructType([*members.schema, *neighbour_schema]),
    )


def _find_cross_cluster_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs ``a, b`` that share a bucket but are still in different clusters.

    Texts outside their bucket's largest cluster are split into ``stray_blocks``. Each tile pairs
    one of those blocks with one block of the whole bucket.
    """

    def find_candidate_pairs(
        batch: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[list]:
        bound = SimilarityBound(batch["weight"], batch["parity"])
        doc_ids = batch["doc_id"].to_numpy()
        cluster_ids = batch["class_id"].to_numpy()
        is_probe = batch["asks"].to_numpy(zero_copy_only=False)
        for a, b in _iter_row_pairs_by_offset(tile_ids):
            should_compare = (is_probe[a] | is_probe[b]) & (
                cluster_ids[a] != cluster_ids[b]
            )
            a, b = a[should_compare], b[should_compare]
            if (is_candidate := bound.between(a, b) >= config.threshold).any():
                yield [doc_ids[a[is_candidate]], doc_ids[b[is_candidate]]]

    members = written(members)
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        *to_aliased_columns(
            largest="max(struct(count, class_id)).class_id",
            share="1 - max(count) / sum(count)",
        )
    )
    block_assignments = members.join(
        written(bucket_stats.filter("share > 0")), "bucket"
    ).selectExpr(
        "*",
        "ceil(blocks * share) AS stray_blocks",
        "pmod(xxhash64(bucket, doc_id), blocks) AS block",
        "if(class_id = largest, NULL, pmod(xxhash64(doc_id, bucket), stray_blocks)) AS stray_block",
    )
    tiles_sql = """array_union(
        transform(sequence(0L, stray_blocks - 1), i -> struct(i, block AS j)),
        if(stray_block IS NULL, array(),
           transform(sequence(0L, blocks - 1), j -> struct(stray_block AS i, j))))"""
    tile_members = block_assignments.join(texts.drop("text"), "doc_id").selectExpr(
        "*", f"inline({tiles_sql})"
    )
    tile_members = tile_members.select(
        "doc_id",
        "class_id",
        "weight",
        "parity",
        *to_aliased_columns(tile="xxhash64(bucket, i, j)", asks="i <=> stray_block"),
    )
    return map_groups(
        tile_members,
        ["tile"],
        [],
        find_candidate_pairs,
        StructType.fromDDL("a BIGINT, b BIGINT"),
    )


def _iter_row_pairs_by_offset(
    group_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same group at offset 1, then offset 2, and so on."""
    rows = np.arange(len(group_ids))
    max_offsets = np.searchsorted(group_ids, group_ids, side="right") - rows - 1
    for offset in range(1, max_offsets.max() + 1):
        rows = rows[max_offsets[rows] >= offset]
        yield rows, rows + offset


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return pairs ``a, b`` whose exact similarity meets the threshold, as ``high, low`` edges."""

    def is_similar(a: pa.Array, b: pa.Array) -> pa.Array:
        size = config.shingle_words
        return pa.array(
            Shingles(a, size).similarity(Shingles(b, size)) >= config.threshold
        )

    edges = pairs.filter("a != b").select(
        *to_aliased_columns(high="greatest(a, b)", low="least(a, b)")
    )
    return written(
        edges.distinct()
        .join(texts.selectExpr("doc_id AS low", "text AS low_text"), "low")
        .join(texts.selectExpr("doc_id AS high", "text AS high_text"), "high")
        .filter(make_text_udf(is_similar, "BOOLEAN")("low_text", "high_text"))
        .select("high", "low")
    )
