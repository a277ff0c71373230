"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each text's minhashes are split into small collections, and every pair of collections forms the key of one hash
table. With the defaults, 96 minhashes produce 276 tables of eight minhashes each, where standard banding would need
2,208. The false negative rate is 6 in 100,000 at a similarity of 0.8 and under one in a million at 0.85.

Texts that share a bucket and meet the similarity threshold always end up in the same connected component, without
expanding buckets into all pairs. Each member is first compared with its bucket's leader. Only members that remain in
different components are then compared pairwise, in blocks of bounded size. Every edge is verified against the full
shingle sets.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tilth.llm.tasks import map_rows
from tilth.llm.texts import DOC_KEY, DOC_KEY_SCHEMA, doc_key, select_keyed_texts
from tilth.operators.components import connected_components, merge_components
from tilth.operators.joins import lookup_join, pack_keys
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics

MEMBERS_PER_BLOCK = 512
PARITY_WORDS = 16
SHINGLES_PER_BATCH = 2048

_SKETCH_SCHEMA = f"{DOC_KEY_SCHEMA}, wording binary, n_shingles bigint, halves array<bigint>, parity array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if their shingle sets have Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    collections: int = 24
    hashes_per_collection: int = 4

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the word shingles, after lowercasing ASCII letters and splitting on ASCII whitespace.

        A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
        """
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the component and identifies the document to keep. It is null only if all
    ids in the component are null. Texts that are null or have no words match nothing. Duplicate rows are all
    returned with the same result. Texts are never truncated, other columns are ignored, and empty input yields no
    rows. ``block`` limits the work per task and does not affect the result.
    """
    assigned = _assign_canonical_docs(docs, similarity, block).withColumn(
        "component_id", col("keeper.doc_id")
    )
    return assigned.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Duplicate rows are kept once."""
    key = pack_keys(DOC_KEY)
    dropped = (
        _assign_canonical_docs(docs, similarity, block)
        .filter(key != col("keeper"))
        .select(key.alias("key"))
        .distinct()
    )
    rows = docs.select(
        struct(*doc_key()).alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(dropped, "key", "left_anti").select("row.*")


def _assign_canonical_docs(
    docs: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and the key of its component's canonical document (``keeper``)."""
    texts = select_keyed_texts(docs)
    sketches = checkpoint(
        map_rows(
            texts, partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    # Collapse identical normalised texts into one node, so exact duplicates add no comparisons.
    nodes = sketches.filter("n_shingles > 0").groupBy("wording")
    nodes = nodes.agg(_min_by_doc_id("n_shingles", "halves", "parity").alias("first"))
    nodes = checkpoint(
        nodes.select(monotonically_increasing_id().alias("node"), "wording", "first.*")
    )

    clustered = checkpoint(
        _with_components(nodes, texts, similarity, block).select(
            "wording", *DOC_KEY, "component"
        )
    )
    canonical_docs = clustered.groupBy("component").agg(
        _min_by_doc_id().alias("keeper")
    )
    canonical_by_hash = lookup_join(clustered, canonical_docs, ["component"]).select(
        "wording", "keeper"
    )
    assigned = lookup_join(sketches, canonical_by_hash, ["wording"])
    return assigned.select(
        *DOC_KEY, "n_shingles", coalesce("keeper", pack_keys(DOC_KEY)).alias("keeper")
    )


def _min_by_doc_id(*columns: str) -> Column:
    """Aggregate to the key and ``columns`` of the row with the smallest id, ordering nulls last."""
    return min_by(struct(*DOC_KEY, *columns), struct(col("doc_id").isNull(), *DOC_KEY))


def _compute_sketches(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield each text's key, content hash, shingle count, half-keys and shingle bin parity bits.

    A half-key is the hash of one minhash collection. Two half-keys form an LSH bucket key.
    """
    shape = (similarity.collections, similarity.hashes_per_collection)
    seeds = np.frombuffer(
        hashlib.shake_128(b"minhash").digest(24 * shape[0] * shape[1]), "<u8"
    ).reshape(3, -1)
    multipliers = seeds[0].astype(np.uint32) | 1
    offsets = seeds[1].astype(np.uint32)
    mixers = seeds[2] | 1
    for *key, text in rows:
        shingles = similarity.shingles(text)
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
        minhashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            permuted = multipliers[:, None] * hashes[
                start : start + SHINGLES_PER_BATCH
            ].astype(np.uint32)
            permuted += offsets[:, None]
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        half_keys = (minhashes * mixers).reshape(shape).sum(axis=1)
        bins = np.bincount(
            (hashes >> 32).astype(np.int64) % (64 * PARITY_WORDS),
            minlength=64 * PARITY_WORDS,
        )
        content_hash = hashlib.sha256(b" ".join(text.lower().split())).digest()
        yield *key, content_hash, len(shingles), half_keys.view(np.int64), np.packbits(
            bins & 1
        ).view(np.int64)


def _with_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    members = _assign_lsh_buckets(nodes)
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    non_leaders = lookup_join(
        members, buckets.filter("size > 1"), ["bucket"], "inner"
    ).filter("node != leader")
    non_leaders = checkpoint(
        non_leaders.select(
            "node", "leader", "half", (col("size") > 2).alias("has_fellows")
        ).distinct()
    )
    leader_pairs = checkpoint(
        non_leaders.select(col("node").alias("a"), col("leader").alias("b")).distinct()
    )
    candidates = nodes.join(
        leader_pairs.select(explode(array("a", "b")).alias("node")).distinct(), "node"
    )
    texts = checkpoint(
        lookup_join(texts, candidates.select("node", *DOC_KEY), DOC_KEY, "inner")
        .select("node", "text")
        .distinct()
    )
    nodes = nodes.join(
        connected_components(_verify_candidate_pairs(leader_pairs, texts, similarity)),
        "node",
        "left",
    )
    nodes = checkpoint(nodes.withColumn("component", coalesce("component", "node")))

    pairs = _find_candidate_pairs(
        non_leaders.filter("has_fellows"), nodes, similarity.percent, block
    )
    edges, metrics = checkpoint_with_metrics(
        _verify_candidate_pairs(pairs, texts, similarity), links=count("*")
    )
    if not metrics["links"]:
        return nodes
    return merge_components(
        nodes,
        connected_components(edges.select("component_a", "component_b").toDF("a", "b")),
    )


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return each node's bucket keys with the smaller ``half`` of each. Half-keys unique to one node are skipped."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    by_node = lookup_join(half_keys, shared_keys, ["half"], "left_semi").groupBy("node")
    by_node = checkpoint(
        by_node.agg(sort_array(collect_list("half")).alias("halves")).filter(
            size("halves") > 1
        )
    )
    exploded = by_node.select(
        "node", "halves", posexplode("halves").alias("place", "first")
    )
    remaining_keys = F.slice("halves", col("place") + 2, size("halves"))
    pairs = exploded.select("node", "first", explode(remaining_keys).alias("second"))
    return pairs.select(
        "node", col("first").alias("half"), xxhash64("first", "second").alias("bucket")
    )


def _find_candidate_pairs(
    members: DataFrame, nodes: DataFrame, threshold_pct: int, block: int
) -> DataFrame:
    """Return pairs ``a``, ``b`` that share a bucket, belong to different components and pass the sketch prefilter.

    Similar texts collide in many tables, so buckets with the same first half-key are searched as one group. Every
    pair includes a member outside its group's largest component (``is_outsider``). A large cluster of near duplicates
    with a few outliers therefore takes linear rather than quadratic work.
    """
    members = lookup_join(
        members.select("half", "node").distinct(),
        nodes.select("node", "component"),
        ["node"],
        "inner",
    )
    component_sizes = members.groupBy("half", "component").count().groupBy("half")
    multi_component_groups = component_sizes.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / block).alias("blocks_a"),
        ceil(F.sum("count") / block).alias("blocks_b"),
    ).filter("blocks_a > 0")
    members = lookup_join(members, multi_component_groups, ["half"], "inner")
    members = checkpoint(
        lookup_join(
            members,
            nodes.select("node", "n_shingles", "parity", "halves"),
            ["node"],
            "inner",
        )
    )
    members = members.withColumn("is_outsider", col("component") != col("largest"))

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.select(
            "half",
            pmod(xxhash64("node"), col(f"blocks_{side}")).alias(f"block_{side}"),
            explode(sequence(lit(0), col(f"blocks_{other_side}") - 1)).alias(
                f"block_{other_side}"
            ),
            struct(
                "node", "component", "is_outsider", "n_shingles", "parity", "halves"
            ).alias(side),
        )

    a, b = col("a"), col("b")
    is_ordered_cross_pair = (a["component"] != b["component"]) & (
        ~b["is_outsider"] | (a["node"] > b["node"])
    )
    # Two shared half-keys imply a shared bucket. Emit the pair only from the smallest one's group to avoid duplicates.
    shared_keys = array_intersect(a["halves"], b["halves"])
    is_first_collision = (size(shared_keys) > 1) & (
        array_min(shared_keys) == col("half")
    )
    join_condition = when(
        is_ordered_cross_pair & _may_be_similar(a, b, threshold_pct), is_first_collision
    )
    left = salt_and_replicate(members.filter("is_outsider"), "a", "b")
    right = salt_and_replicate(members, "b", "a")
    pairs = lookup_join(
        left, right, ["half", "block_a", "block_b"], "inner", provided=join_condition
    )
    return pairs.select("a.node", "a.component", "b.node", "b.component").toDF(
        "a", "component_a", "b", "component_b"
    )


def _may_be_similar(a: Column, b: Column, threshold_pct: int) -> Column:
    """Check whether a pair could meet the similarity threshold, with no false negatives.

    Each bin with differing parity contains at least one shingle from the symmetric difference.
    """
    hamming = sum(
        bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    min_difference = greatest(hamming, F.abs(a["n_shingles"] - b["n_shingles"]))
    return min_difference * (100 + threshold_pct) <= (
        a["n_shingles"] + b["n_shingles"]
    ) * (100 - threshold_pct)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose exact Jaccard similarity meets the threshold."""

    def filter_by_jaccard(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for *pair, text_a, text_b in rows:
            shingles_a = get_shingles(text_a)
            shingles_b = get_shingles(text_b)
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= similarity.percent * (
                len(shingles_a) + len(shingles_b) - overlap
            ):
                yield tuple(pair)

    schema = pairs.schema.toDDL()
    for side in ("a", "b"):
        pairs = lookup_join(pairs, texts.toDF(side, f"text_{side}"), [side], "inner")
    return map_rows(pairs, filter_by_jaccard, schema)
