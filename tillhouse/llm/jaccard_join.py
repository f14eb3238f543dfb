"""Self-join documents on the Jaccard similarity of their word shingles.

Candidate pairs come from MinHash LSH bands. A Bayesian test prunes them using progressively more
MinHash values, and the rest are verified on their full shingle sets (Satuluri and Parthasarathy,
"Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).

Pairs are never materialized as rows. Texts are first deduplicated exactly. Each bucket is split
into blocks, and each pair of blocks is a tile that one task compares in memory. A pair is handled
only in the first band in which it collides, so it is counted once. A tile emits at most one row
per member, regardless of how many links that member has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Batches,
    mark_group_starts,
    map_batches,
    columns_to_numpy,
    get_binary_buffers,
    concat_ranges,
    rebatch_by_group,
)
from tillhouse.llm.corpus import broadcast_if_small, get_document_texts
from tillhouse.llm.minhash import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    hash_bands,
    make_permutations,
    prune_pairs,
    hash_shingles,
    compute_signature,
    tokenize,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    materialize_with_stats,
    prepare_skew_join,
    repartition_for_fanout,
)
from tillhouse.workspace import Workspace

TEXTS_PER_BLOCK = 512
_WORDS_PER_BLOCK = 1_000_000
_PAIR_BATCH_SIZE = 200_000
_TILE_KEYS = ["bucket", "low_block", "high_block"]
_ASSIGNMENT_COLUMNS = [*_TILE_KEYS, "block", "band"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. ``class_id`` is the smallest id in the document's connected component. A task
    compares two blocks of about ``block_texts`` texts at a time; this does not affect the results.

    Case and whitespace are ignored. A text shorter than a shingle links only to its exact
    duplicates, and all null or blank texts are duplicates of each other. Null and duplicate ids
    are handled by ``deduplicate_by_key``, and other columns are ignored.
    """
    texts = get_document_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        schema = "doc_id long, digest binary, n_words long, signature binary"
        signatures = workspace.store(
            map_batches(texts, _compute_signatures, schema, similarity)
        )
        unique_docs = workspace.store(
            signatures.groupBy("digest", "n_words", "signature").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        assignments = _partition_by_tile(
            _assign_tiles(unique_docs, similarity, block_texts, workspace)
        )
        schema = "doc_id long, bucket long, low_block int, high_block int, block int, band int"
        candidates = workspace.store(
            map_batches(assignments, _prune_tile_assignments, schema, similarity)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct(*_ASSIGNMENT_COLUMNS)).alias("seats"))
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
        assignments = _partition_by_tile(
            candidate_texts.join(candidates, "doc_id")
            .join(unique_docs, "doc_id")
            .select("doc_id", "copies", "signature", "text", F.inline("seats"))
        )
        schema = "doc_id long, linked_to long, n_links long"
        links = workspace.store(
            map_batches(assignments, _verify_candidates, schema, similarity)
        )
        return materialize_with_stats(
            _assign_clusters(signatures, unique_docs, links, workspace)
        )


def _assign_tiles(
    unique_docs: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per document and assigned tile, including the document's signature."""
    band_bytes = similarity.band_size * SIGNATURE_TYPE.itemsize
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(similarity.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    bucket_members = unique_docs.select(
        "doc_id", "n_words", F.posexplode(buckets).alias("band", "bucket")
    )
    required_blocks = F.greatest(
        F.count("*") / block_texts, F.sum("n_words") / _WORDS_PER_BLOCK
    )
    candidate_buckets = workspace.store(
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.ceil(required_blocks).alias("blocks"))
        .filter("texts > 1")
        .select("bucket", F.least("texts", "blocks").cast("int").alias("blocks"))
    )
    # Group before joining the signatures, so they are joined once per document, not once per band.
    buckets_by_doc = (
        bucket_members.join(broadcast_if_small(candidate_buckets), "bucket")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("bucket", "band", "blocks")).alias("buckets"))
    )
    return (
        buckets_by_doc.join(unique_docs, "doc_id")
        .select("doc_id", "signature", F.inline("buckets"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select("doc_id", "signature", *_ASSIGNMENT_COLUMNS)
    )


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return repartition_for_fanout(assignments, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )


def _assign_clusters(
    signatures: DataFrame,
    unique_docs: DataFrame,
    links: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    components = workspace.store(
        connected_components(links.select("doc_id", "linked_to"))
    )
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = components.join(prepare_skew_join(cluster_ids, "component"), "component")
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    clusters_by_digest = (
        unique_docs.join(degrees, "doc_id", "left")
        .join(clusters, F.col("doc_id") == F.col("node"), "left")
        .select(
            "digest",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signatures.join(clusters_by_digest, "digest").select(
        "doc_id", "class_id", "n_links"
    )


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    multipliers = make_permutations(similarity.hashes)
    for batch in batches:
        columns = {"digest": [], "n_words": [], "signature": []}
        for text in batch["text"]:
            words = tokenize(text.as_py())
            columns["digest"].append(
                blake2b(" ".join(words).encode(), digest_size=16).digest()
            )
            columns["n_words"].append(len(words))
            columns["signature"].append(
                compute_signature(hash_shingles(words, similarity.width), multipliers)
            )
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(
        np.flatnonzero(mark_group_starts(*columns_to_numpy(batch, *_TILE_KEYS))),
        batch.num_rows,
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs of complete tiles in bounded chunks, ordered by left index."""
    bucket, low_block, high_block, block = columns_to_numpy(batch, *_TILE_KEYS, "block")
    row_indices = np.arange(batch.num_rows)

    def find_group_ends(*keys: np.ndarray) -> np.ndarray:
        group_ids = np.cumsum(mark_group_starts(*keys))
        return np.searchsorted(group_ids, group_ids, side="right")

    # In a single-block tile, pair each row with later rows; otherwise pair the low and high blocks.
    right_starts = np.where(
        low_block == high_block,
        row_indices + 1,
        find_group_ends(bucket, low_block, high_block, block),
    )
    pair_counts = find_group_ends(bucket, low_block, high_block) - right_starts
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for chunk in np.split(row_indices, split_points):
        yield np.repeat(chunk, pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )


def _filter_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs that did not collide in an earlier band and pass the Bayesian test."""
    signature_bytes, _ = get_binary_buffers(batch["signature"])
    signatures = signature_bytes.view(SIGNATURE_TYPE).reshape(batch.num_rows, -1)
    band_hashes = hash_bands(signatures, similarity.bands)
    checkpoints = similarity.checkpoints()
    current_band = batch["band"].to_numpy()
    # Mask the current and later bands with a unique value per row, so only earlier bands collide.
    band_mask = np.arange(similarity.bands)[:, None] >= current_band
    band_hashes = np.where(
        band_mask, np.arange(batch.num_rows, dtype=np.uint64), band_hashes
    )
    for left, right in _iter_candidate_pairs(batch):
        for hashes in band_hashes:
            is_new_pair = hashes[left] != hashes[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        yield prune_pairs(signatures, left, right, checkpoints)


def _prune_tile_assignments(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        is_candidate = np.zeros(batch.num_rows, bool)
        for left, right in _filter_candidate_pairs(batch, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield batch.select(["doc_id", *_ASSIGNMENT_COLUMNS]).filter(is_candidate)


class _ShingleSets:
    """Shingle sets for one tile, encoded as dense ids so that intersections are array lookups."""

    def __init__(self, texts: pa.Array, width: int):
        shingle_sets = [
            np.unique(hash_shingles(tokenize(text.as_py()), width)) for text in texts
        ]
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(vocabulary), bool)

    def jaccard(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between the text at ``index`` and each candidate."""
        self._marks[self._sets[index]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        self._marks[self._sets[index]] = False
        sizes = self._sizes[candidates]
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int32
        )
        return intersection_sizes / (self._sizes[index] + sizes - intersection_sizes)


def _iter_verified_links(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row that has candidates after pruning, with those that meet the threshold."""
    bounds = _tile_bounds(batch)
    tile_start = 0
    tile_end = 0
    for left, right in _filter_candidate_pairs(batch, similarity):
        for group_start, group_end in pairwise(
            [*np.flatnonzero(mark_group_starts(left)), len(left)]
        ):
            row = left[group_start]
            candidates = right[group_start:group_end]
            if row >= tile_end:
                tile = np.searchsorted(bounds, row, side="right")
                tile_start, tile_end = bounds[tile - 1 : tile + 1]
                shingle_sets = _ShingleSets(
                    batch["text"][tile_start:tile_end], similarity.width
                )
            yield row, candidates[
                shingle_sets.jaccard(row - tile_start, candidates - tile_start)
                >= similarity.threshold
            ]


def _verify_candidates(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        doc_ids, copy_counts = columns_to_numpy(batch, "doc_id", "copies")
        n_links = np.zeros(len(doc_ids), np.int64)
        parent = np.arange(len(doc_ids))
        for row, neighbours in _iter_verified_links(batch, similarity):
            n_links[row] += copy_counts[neighbours].sum()
            n_links[neighbours] += copy_counts[row]
            roots = _find_roots(parent, np.append(neighbours, row))
            parent[roots] = parent[neighbours] = parent[row] = roots.min()
        linked_rows = np.flatnonzero(n_links)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[linked_rows],
                "linked_to": doc_ids[_find_roots(parent, linked_rows)],
                "n_links": n_links[linked_rows],
            }
        )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        nodes = parent[nodes]
    return nodes
