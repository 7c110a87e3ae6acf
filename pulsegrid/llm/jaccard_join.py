"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Identical texts are deduplicated, leaving one MinHash signature per distinct text.
2. Texts that share an LSH band with another text are partitioned into cells of bounded size, by
   their largest bucket. A tile is a single cell, or a pair of cells that share a bucket. Each pair
   of texts therefore belongs to at most one tile, and pairs are never materialized as rows.
3. Each tile compares signatures incrementally and prunes pairs that are unlikely to match.
4. Only the texts of the remaining pairs are shuffled to the tile, which verifies them exactly and
   returns one row per text: its match count and the smallest node in its connected component.

A group of near duplicates that exceeds the cell size is first compared with its own consensus.
Texts close enough to the consensus are guaranteed to match each other, so this clique needs no
internal tiles and takes linear time. Only pairs involving less similar members or texts outside
the group go through tiles, whose cost grows with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsegrid.llm.columns import (
    pack_row,
    document_key,
    argsort_document_keys,
    fingerprint,
    deduplicate_packed_rows,
    null_to_empty,
    unpack_row,
)
from pulsegrid.llm.components import connected_components, local_connected_components
from pulsegrid.llm.groups import filter_groups, join_texts
from pulsegrid.llm.minhash import (
    TRANSLATION_TABLE,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    prune_candidate_pairs,
)
from pulsegrid.llm.words import tokenize_in_chunks
from pulsegrid.operators.skew import salted_join
from pulsegrid.sources.scratch import materialize

# Each text uses one slot in its cell, plus one extra slot per this many words.
_WORDS_PER_CELL_SLOT = 1024
# Texts sampled per group to build its consensus. A poor consensus affects runtime, never recall.
_CONSENSUS_SAMPLE_SIZE = 15


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = 768,
) -> DataFrame:
    """Cluster near duplicates in ``docs`` (``doc_id``, ``text``), returning one row per input row.

    - ``doc_id``, and ``class_id``: the smallest id in the row's cluster (connected component).
    - ``n_links``: the number of other rows meeting the similarity threshold, including exact copies.
    - ``is_leader``: whether the row is first in its cluster, ordered by id with nulls last.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by 64-bit
    hashes. A text shorter than a shingle is a single shingle; a null or blank text matches nothing.
    Texts are never truncated. Rows with the same id and text match and get identical results.
    Other columns are ignored. ``cell_size`` bounds the work per tile without changing the match
    criteria.
    """
    return _assign_clusters(docs, similarity, cell_size).select(
        "document.doc_id",
        col("leader.doc_id").alias("class_id"),
        "n_links",
        (col("document") == col("leader")).alias("is_leader"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = 768,
) -> DataFrame:
    """Return one unchanged input row per cluster leader. See ``cluster_near_duplicates``."""
    leaders = _assign_clusters(docs, similarity, cell_size).filter("document = leader")
    unique_docs = deduplicate_packed_rows(
        pack_row(docs, document=document_key()), "document"
    )
    return unpack_row(
        unique_docs.join(leaders.select("document").distinct(), "document", "left_semi")
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    keyed_docs = docs.select(
        document_key().alias("document"), null_to_empty().cast("binary").alias("text")
    )
    signatures = materialize(_compute_signatures(keyed_docs, similarity))
    unique_texts = materialize(
        signatures.filter(col("signature").isNotNull())
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.min("document").alias("node"),
            *(first(name).alias(name) for name in ("n_words", "signature")),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    candidates = materialize(_find_lsh_candidates(unique_texts, keyed_docs, similarity))
    assignments = materialize(
        _assign_cells(
            candidates, _find_cliques(candidates, similarity, cell_size), cell_size
        )
    )
    verified_links = _verify_candidates(
        _screened(_build_tiles(assignments), similarity), candidates, similarity
    )
    clique_links = assignments.filter(col("clique").isNotNull()).select(
        "node", "leader", "n_links"
    )
    links = materialize(verified_links.unionByName(clique_links))

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    text_clusters = (
        unique_texts.join(link_counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "content",
            n_links.alias("n_links"),
            coalesce("leader", "node").alias("leader"),
        )
    )
    doc_fingerprints = signatures.select("document", "content")
    return salted_join(
        doc_fingerprints, text_clusters, "content", "document", "left"
    ).select(
        "document",
        coalesce("leader", "document").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("n_words long, signature binary")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        results = []
        for tokens in tokenize_in_chunks(texts, TRANSLATION_TABLE):
            results += zip(
                tokens.counts.tolist(), similarity.signatures(tokens), strict=True
            )
        return pa.array(
            results, pa.struct({"n_words": pa.int64(), "signature": pa.binary()})
        )

    content_hash = fingerprint(col("text")).alias("content")
    return docs.withColumn("signed", compute_minhash("text")).select(
        "document", content_hash, "signed.*"
    )


def _find_lsh_candidates(
    unique_texts: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return texts that share an LSH band with another, with their shared ``buckets`` and ``text``."""
    band_bytes = similarity.band_width * SIGNATURE_DTYPE.itemsize
    bands = sequence(lit(0), lit(similarity.n_hashes // similarity.band_width - 1))
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    bucketed = unique_texts.withColumn("band", explode(bands)).select(
        "number", xxhash64("band", band_values).alias("bucket")
    )
    candidates = (
        filter_groups(bucketed, "bucket", "number", "group_size > 1")
        .groupBy("number")
        .agg(collect_list(struct("group_size", "bucket")).alias("buckets"))
        .join(unique_texts, "number")
    )
    return join_texts(candidates, docs.toDF("node", "text"), "node")


def _find_cliques(
    candidates: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    """Return ``number`` and ``clique`` for texts close to the consensus of an oversized group."""

    @arrow_udf("binary")
    def compute_consensus(groups: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.consensus(texts.as_py()) for texts in groups], pa.binary()
        )

    @arrow_udf("boolean")
    def is_near_consensus(texts: pa.Array, consensus: pa.Array) -> pa.Array:
        pairs = zip(texts, consensus, strict=True)
        return pa.array(
            [similarity.hugs(a.as_py(), b.as_py()) for a, b in pairs], pa.bool_()
        )

    # A text's group id is the largest bucket of any text it shares an oversized bucket with.
    memberships = candidates.select(
        "number", array_max("buckets").alias("home"), inline("buckets")
    )
    oversized = memberships.filter(col("group_size") > cell_size).drop("group_size")
    groups = filter_groups(oversized, "bucket", "number", largest=F.max("home"))
    clique_ids = groups.groupBy("number").agg(
        F.max("largest")["bucket"].alias("clique")
    )
    members = materialize(
        clique_ids.join(candidates.select("number", "content", "text"), "number")
    )

    sample_rank = row_number().over(Window.partitionBy("clique").orderBy("content"))
    sample = members.withColumn("draw", sample_rank).filter(
        col("draw") <= _CONSENSUS_SAMPLE_SIZE
    )
    group_consensus = sample.groupBy("clique").agg(
        compute_consensus(collect_list("text")).alias("common")
    )
    joined = salted_join(members, group_consensus, "clique", "number")
    return joined.filter(is_near_consensus("text", "common")).select("number", "clique")


def _assign_cells(
    candidates: DataFrame, cliques: DataFrame, cell_size: int
) -> DataFrame:
    """Partition texts into cells by clique, or by largest bucket for texts without a clique.

    For clique members, ``leader`` and ``n_links`` describe their matches within the clique.
    """
    largest_bucket = when(col("clique").isNull(), array_max("buckets")["bucket"])
    with_cliques = candidates.drop("text").join(cliques, "number", "left")
    with_group_stats = filter_groups(
        materialize(
            with_cliques.withColumn(
                "family", struct("clique", largest_bucket.alias("home"))
            )
        ),
        "family",
        "number",
        places=F.sum(expr(f"1 + n_words div {_WORDS_PER_CELL_SLOT}")),
        leader=F.min("node"),
        n_rows=F.sum("copies"),
    )
    cell_idx = pmod(xxhash64("content"), ceil(col("places") / cell_size))
    return with_group_stats.select(
        *("number", "node", "signature", "clique", "leader"),
        col("buckets.bucket").alias("buckets"),
        (col("n_rows") - col("copies")).alias("n_links"),
        xxhash64("leader", cell_idx).alias("cell"),
    )


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Return one row per tile, with its first cell's members in ``own`` and any second's in ``other``.

    All cells of a clique form one block, and only cells from different blocks are paired.
    """
    with_blocks = assignments.withColumn("block", coalesce("clique", "cell"))
    block_buckets = with_blocks.select(
        "block", explode("buckets").alias("bucket")
    ).distinct()
    block_pairs = block_buckets.join(
        block_buckets.toDF("met", "bucket"), "bucket"
    ).filter("block < met")
    block_cells = with_blocks.select("block", "cell").distinct()
    cell_pairs = (
        block_pairs.select("block", "met")
        .distinct()
        .join(block_cells, "block")
        .join(block_cells.toDF("met", "second"), "met")
        .select("cell", "second")
    )
    members = collect_list(struct("number", "signature")).alias("own")
    cells = assignments.groupBy("cell", "clique").agg(members)
    right_cells = cells.select("cell", "own").toDF("second", "other")
    cross_cell_tiles = cell_pairs.join(cells, "cell").join(right_cells, "second")
    tiles = cross_cell_tiles.unionByName(
        cells.filter(col("clique").isNull()), allowMissingColumns=True
    )
    tile_key = struct("cell", "second").alias("tile")
    return tiles.select(tile_key, "own", "other").repartition("tile")


def _screened(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prune each tile's pairs by signature and return the texts that remain in a candidate pair.

    Each text has its index in the tile (``seat``) and a bitmap of the later texts it is paired with.
    """
    thresholds = similarity.hurdles()

    def prune_tile(
        left_cell: list[dict], right_cell: list[dict]
    ) -> Iterator[tuple[int, int, bytes]]:
        members = left_cell + right_cell
        signatures = np.frombuffer(
            b"".join(member["signature"] for member in members), SIGNATURE_DTYPE
        )
        if right_cell:
            left, right = np.mgrid[
                : len(left_cell), len(left_cell) : len(members)
            ].reshape(2, -1)
        else:
            left, right = np.triu_indices(len(left_cell), 1)
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[
            prune_candidate_pairs(
                signatures.reshape(len(members), -1), left, right, thresholds
            )
        ] = True
        paired_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        bitmaps = np.packbits(adjacency[paired_indices][:, paired_indices], axis=1)
        for position, member_idx in enumerate(paired_indices):
            yield members[member_idx]["number"], position, bitmaps[position].tobytes()

    @arrow_udf("array<struct<number: long, seat: int, partners: binary>>")
    def prune_tiles(left_cells: pa.Array, right_cells: pa.Array) -> pa.Array:
        cell_pairs = zip(left_cells, right_cells, strict=True)
        results = [
            list(prune_tile(left.as_py(), right.as_py() or []))
            for left, right in cell_pairs
        ]
        candidate_type = pa.struct(
            {"number": pa.int64(), "seat": pa.int32(), "partners": pa.binary()}
        )
        return pa.array(results, pa.list_(candidate_type))

    return tiles.select("tile", inline(prune_tiles("own", "other")))


def _verify_candidates(
    tile_members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs exactly and return one row per tile and matched text.

    Each row has the ``node``, its ``leader`` within the tile, and ``n_links`` weighted by copies.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("seat")
        bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8)
        left, right = np.nonzero(np.unpackbits(bitmaps.reshape(len(tile), -1), axis=1))
        is_similar = similarity.verify(tile["text"].to_pylist(), left, right)
        left, right = left[is_similar], right[is_similar]
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(np.r_[left, right], copies[np.r_[right, left]], len(tile))
        order = argsort_document_keys(tile["node"])
        rank = np.argsort(order)
        leaders = tile["node"].take(
            order[local_connected_components(len(tile), rank[left], rank[right])[rank]]
        )
        links = {
            "node": tile["node"],
            "leader": leaders,
            "n_links": n_links.astype(np.int64),
        }
        return pa.table(links).filter(n_links > 0)

    tile_texts = tile_members.join(
        candidates.select("number", "node", "copies", "text"), "number"
    )
    node_type = tile_texts.schema["node"].dataType
    result_schema = (
        StructType()
        .add("node", node_type)
        .add("leader", node_type)
        .add("n_links", "long")
    )
    return tile_texts.groupBy("tile").applyInArrow(verify_tile, result_schema)
