"""Near-duplicate document detection using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are removed first. Texts whose signatures match in a band share an LSH bucket, and
two texts in a bucket form an edge if their exact weighted Jaccard similarity meets the threshold.
A duplicate class is a connected component of the resulting graph.

To avoid all-pairs comparison, each bucket member is compared with a single leader, which connects
a component of any size with one comparison per member. Two members with the same leader are then
compared only if they are still in different components and a similarity upper bound does not rule
them out, so no match is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tripyard.llm.components import connected_components, relabel_nodes
from tripyard.llm.screening import prefilter_by_keys
from tripyard.llm.shingle_weights import TfIdfConfig, build_weighted_sets
from tripyard.llm.texts import text_digest, to_valid_utf8
from tripyard.llm.weighted_minhash import (
    ELEMENT_DTYPE,
    compute_band_keys,
    common_weight,
)
from tripyard.operators.frames import union_all
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize, temporary_folder, new_work_folder

# A leader's members are self-joined in tiles of about this many rows per side, to avoid task skew.
TILE_MEMBERS = 500
# Tolerance for similarity comparisons, since weights are stored in single precision.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and weighting for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_size)**bands``. By
    default this false negative rate is 4 in 10,000 at the threshold, and 2 in 100 million at 0.9.
    """

    threshold: float = 0.8
    bands: int = 20
    band_size: int = 5
    weighting: TfIdfConfig = TfIdfConfig()


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs``.

    ``class_id`` is the minimum ``doc_id`` in the class, and is null only if all its ids are null.
    Full texts are compared, tokenized with :func:`tripyard.llm.texts.split_words`. Null texts are
    treated as empty, and a text without words matches only its exact duplicates. Duplicate rows
    share a class and each counts toward its size. Other columns are ignored, and empty input
    produces empty output.
    """
    digests, classes = _classify(docs, config)
    return lookup_join(digests, classes, {"digest": "digest"}).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per class found by :func:`find_duplicate_classes`.

    The row with the minimum ``doc_id`` is kept, with nulls last. Ties are broken by row content.
    """
    _, classes = _classify(docs, config)
    keyed = docs.select(
        struct("*").alias("row"), text_digest(to_valid_utf8()).alias("digest")
    )
    unique_docs, candidates = prefilter_by_keys(keyed, classes, ["digest"])
    classified = lookup_join(candidates, classes, {"digest": "digest"})
    is_canonical = col("has_first") & col("row.doc_id").eqNullSafe(col("class_id"))
    canonical = classified.filter(col("class_size").isNull() | is_canonical)
    is_tied = col("first_is_tied").eqNullSafe(True)
    parts = [unique_docs, canonical.filter(~is_tied)]
    if not classes.filter(is_tied).isEmpty():
        min_row = min_by("row", to_json("row")).alias("row")
        parts.append(canonical.filter(is_tied).groupBy("digest").agg(min_row))
    return union_all(part.select("row") for part in parts).select("row.*")


def _classify(docs: DataFrame, config: SimilarityConfig) -> tuple[DataFrame, DataFrame]:
    """Return each document's digest, and the class of each digest with exact or near duplicates."""
    spark = docs.sparkSession
    out_dir = new_work_folder(spark, "duplicates")
    texts = docs.select("doc_id", to_valid_utf8().alias("text"))
    texts = texts.withColumn("digest", text_digest(col("text")))
    digests = texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    digests = materialize(digests, f"{out_dir}/digests")
    with temporary_folder(spark, "duplicates") as folder:
        stats = materialize(_copies(digests), f"{folder}/copies")
        n_texts, n_bytes = stats.agg(count("*"), F.sum("bytes")).first()
        deduplicated = _deduplicate_texts(
            texts.select("digest", "text"), stats.filter("rows > 1")
        )
        threshold = config.threshold - _TOLERANCE
        sets = build_weighted_sets(
            deduplicated, n_texts, n_bytes or 0, config.weighting, threshold
        )
        components = _find_components(
            materialize(sets, f"{folder}/sets"), config, folder
        )
        return digests, materialize(
            _build_classes(stats, components, folder), f"{out_dir}/classes"
        )


def _copies(digests: DataFrame) -> DataFrame:
    """Aggregate per digest: ``bytes``, total ``rows``, and ``first`` (min id and its row count)."""
    id_counts = digests.groupBy("digest", "bytes", "doc_id").agg(
        count("*").alias("rows")
    )
    sort_key = struct(
        col("doc_id").isNull().alias("is_null"), "doc_id", "digest", "rows"
    )
    aggs = F.sum("rows").alias("rows"), F.min(sort_key).alias("first")
    return id_counts.groupBy("digest", "bytes").agg(*aggs)


def _deduplicate_texts(texts: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Drop exact duplicates, shuffling only the texts that may be in ``duplicate_digests``."""
    unique_texts, candidates = prefilter_by_keys(texts, duplicate_digests, ["digest"])
    return unique_texts.union(candidates.distinct())


def _find_components(
    sets: DataFrame, config: SimilarityConfig, folder: str
) -> DataFrame:
    """Return the ``component`` of each ``node`` (a digest) that has a near duplicate."""
    is_match = col("similarity") >= config.threshold - _TOLERANCE
    members = materialize(_assign_lsh_buckets(sets, config), f"{folder}/members")
    star_edges = materialize(
        _compared(_build_star_edges(members), sets), f"{folder}/stars"
    )
    components = connected_components(
        star_edges.filter(is_match), f"{folder}/star-steps"
    )
    components = materialize(components, f"{folder}/families")

    labelled = star_edges.select(col("a").alias("node"), col("b").alias("leader"), "*")
    labelled = relabel_nodes(relabel_nodes(labelled, "a", components), "b", components)
    labelled = materialize(labelled, f"{folder}/placed")
    candidates = materialize(
        _find_candidate_pairs(labelled, config.threshold), f"{folder}/rest"
    )
    cross_edges = materialize(_compared(candidates, sets), f"{folder}/bridges").filter(
        is_match
    )
    if cross_edges.isEmpty():
        return components
    cross_edges = cross_edges.select(
        col("family_a").alias("a"), col("family_b").alias("b")
    )
    merged = materialize(
        connected_components(cross_edges, f"{folder}/steps"), f"{folder}/merged"
    )
    new_nodes = lookup_join(
        merged, components.select("node"), {"node": "node"}, "left_anti"
    )
    return relabel_nodes(components, "component", merged).union(new_nodes)


def _assign_lsh_buckets(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    bands, band_size = config.bands, config.band_size

    @arrow_udf("array<long>")
    def compute_buckets(packed: pa.Array) -> pa.Array:
        keys = [
            compute_band_keys(_unpack_elements(value), bands, band_size)
            for value in packed
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    bucket = explode_outer(compute_buckets("elements")).alias("bucket")
    return sets.select(
        bucket, col("digest").alias("a"), expr("shared / weight AS typical")
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket member ``a`` with its leader ``b``, which has the highest shared weight ratio."""
    leader = F.max(struct("typical", "a")).a.alias("b")
    leaders = (
        members.groupBy("bucket")
        .agg(leader, count("*").alias("size"))
        .filter("size > 1")
    )
    with_leader = lookup_join(members, leaders, {"bucket": "bucket"}, "inner")
    return with_leader.filter("a != b").select("a", "b").distinct()


def _find_candidate_pairs(labelled_edges: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs of members that share a leader but are in different components.

    At least one of the two is not in the leader's component (``apart``). Pairs are pruned by an
    upper bound on their intersection weight, which has two parts: weight shared with the leader
    (``inside``) and the remaining weight shared with any text (``outside``). Each part is at most
    the smaller of the two members' values.
    """
    members = labelled_edges.selectExpr(
        "leader",
        """struct(
            node, a AS family, a != b AS apart, weight_a AS weight,
            common AS inside, shared_a - common AS outside
        ) AS one""",
    )
    counts = count_if("one.apart").alias("outsiders"), count("*").alias("everyone")
    unresolved = (
        members.groupBy("leader").agg(*counts).filter("outsiders > 0 AND everyone > 1")
    )
    members = lookup_join(members, unresolved, {"leader": "leader"}, "inner")

    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_MEMBERS)

    def assign_tiles(df: DataFrame, side: str, other: str) -> DataFrame:
        return df.select(
            "leader",
            pmod(xxhash64("one.node"), count_tiles(side)).alias(f"{side}_tile"),
            explode(sequence(lit(0), count_tiles(other) - 1)).alias(f"{other}_tile"),
            col("one").alias(side),
        )

    joined = assign_tiles(members.filter("one.apart"), "outsiders", "everyone").join(
        assign_tiles(members, "everyone", "outsiders"),
        ["leader", "outsiders_tile", "everyone_tile"],
    )
    a, b = col("outsiders"), col("everyone")
    max_overlap = least(a.inside, b.inside) + least(a.outside, b.outside)
    candidates = joined.filter(
        (a.family != b.family)
        & (~b.apart | (a.node < b.node))
        & (
            max_overlap
            >= (threshold - 2 * _TOLERANCE) * (a.weight + b.weight - max_overlap)
        )
    )
    pairs = candidates.select(a.node, b.node, a.family, b.family)
    return pairs.toDF("a", "b", "family_a", "family_b").distinct()


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each pair's weights, intersection weight (``common``) and Jaccard ``similarity``."""

    @arrow_udf("double")
    def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        values = map(
            common_weight, map(_unpack_elements, left), map(_unpack_elements, right)
        )
        return pa.array(list(values), pa.float64())

    for side in ("a", "b"):
        side_sets = sets.toDF(*(f"{name}_{side}" for name in sets.columns))
        pairs = lookup_join(pairs, side_sets, {side: f"digest_{side}"}, "inner")
    element_cols = "elements_a", "elements_b"
    with_overlap = pairs.withColumn("common", compute_overlap(*element_cols)).drop(
        *element_cols
    )
    return with_overlap.selectExpr(
        "*", "common / (weight_a + weight_b - common) AS similarity"
    )


def _unpack_elements(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), ELEMENT_DTYPE)


def _build_classes(
    digest_stats: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    members = lookup_join(digest_stats, components, {"digest": "node"})
    members = members.filter(col("component").isNotNull() | (col("rows") > 1))
    members = members.withColumn("component", coalesce("component", "digest"))
    aggs = F.min("first").alias("first"), F.sum("rows").alias("class_size")
    classes = materialize(members.groupBy("component").agg(*aggs), f"{folder}/totals")
    return lookup_join(
        members.select("digest", "component"), classes, {"component": "component"}
    ).select(
        "digest",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("first.digest") == col("digest")).alias("has_first"),
        (col("first.rows") > 1).alias("first_is_tied"),
    )
