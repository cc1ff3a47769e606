"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d byte positions.
Fingerprints are indexed by their positional bytes, and matching bytes are counted for pairs that
share a posting list. Only pairs with at least 8 - d matches are verified by exact Hamming distance.

A posting list keyed on one byte would hold 1/256 of the corpus. However, a pair with 8 - d matching
bytes has at least three in the first d + 3 positions, so lists are keyed on every combination of
three of those positions. This makes them 65,536 times shorter with no loss of recall.

Many near duplicates of one text still produce oversized lists. These are first split into small
tiles and compared within each tile, which merges almost all entries. Only the few that remain
unmerged are then compared against their full posting lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.batches import find_run_starts, rebatch_by_group
from tallylake.llm.columns import unique_column_name
from tallylake.operators.components import connected_components
from tallylake.operators.joins import join_groups
from tallylake.sources.workspace import materialize

_SEED = 42
_BYTES = 8
_KEY_BYTES = 3
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms a single shingle. Text that is null or has no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value.as_py() or b"", shingle_words) for value in texts),
            pa.int64(),
        )

    return simhash(F.col(text).cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(len(batch), -1)
            .sum(0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each integer ID with its `fingerprint` and `component_id` (its group's smallest ID).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Null and empty texts have fingerprint 0 and are grouped like any other. Rows with the same ID
    are treated as one document with the minimum of their fingerprints. Rows with a null ID are
    dropped, other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = materialize(
        docs.where(F.col(id_column).isNotNull())
        .select(
            F.col(id_column).cast("long").alias("id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
        .groupBy("id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_column
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Add `component_id` to a DataFrame with one `fingerprint` per unique `id`.

    Fingerprints are deduplicated before indexing. Oversized posting lists are split into tiles of
    about `tile_size` entries, and a task compares at most two tiles at a time.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"max_distance must be from 0 to {_BYTES - 1}")

    def build_index(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("list", F.explode(_posting_list_keys(max_distance)))

    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    )
    oversized_lists = materialize(
        build_index(nodes)
        .groupBy("list")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .where(F.col("tiles") > 2)
    )
    nodes = _merge_nodes(
        nodes, _cells_within_tiles(build_index(nodes), oversized_lists), max_distance
    )
    if not oversized_lists.isEmpty():
        nodes = materialize(nodes)
        tiled_postings = build_index(nodes).join(oversized_lists, "list", "left_semi")
        nodes = _merge_nodes(
            nodes, _cells_across_tiles(tiled_postings, tile_size), max_distance
        )
    return join_groups(
        fingerprints, nodes.withColumnRenamed("node", "component_id"), ["fingerprint"]
    )


def _posting_list_keys(max_distance: int) -> Column:
    """Build a fingerprint's posting list keys, each encoding a set of byte positions and values."""
    key_width = min(_KEY_BYTES, _BYTES - max_distance)
    byte_values = [
        F.shiftright("fingerprint", 8 * i).bitwiseAND(0xFF) for i in range(_BYTES)
    ]
    keys = []
    for combination_id, key_bytes in enumerate(
        combinations(byte_values[: max_distance + key_width], key_width)
    ):
        key = F.lit(combination_id)
        for byte in key_bytes:
            key = key * 256 + byte
        keys.append(key)
    return F.array(*keys)


def _cells_within_tiles(postings: DataFrame, oversized_lists: DataFrame) -> DataFrame:
    """Assign each posting to one `cell`: its whole list, or a hashed tile of an oversized list."""
    tile = F.pmod(F.xxhash64("list", "fingerprint"), F.coalesce("tiles", F.lit(1)))
    return postings.join(oversized_lists, "list", "left").select(
        F.xxhash64("list", tile).alias("cell"),
        F.lit(False).alias("in_main"),
        "node",
        "fingerprint",
    )


def _cells_across_tiles(postings: DataFrame, tile_size: int) -> DataFrame:
    """Build cells covering all pairs in a posting list, except those within its main component.

    The main component is the `node` with the most postings in the list. Each cell pairs a tile of
    postings outside that component with another tile from the same list.
    """
    largest_component = F.max(F.struct("count", "node"))
    list_stats = materialize(
        postings.groupBy("list", "node")
        .count()
        .groupBy("list")
        .agg(
            largest_component["node"].alias("main"),
            F.ceil(largest_component["count"] / tile_size).alias("main_tiles"),
            F.ceil((F.sum("count") - largest_component["count"]) / tile_size).alias(
                "stray_tiles"
            ),
        )
        .where(F.col("stray_tiles") > 0)
    )
    in_main = F.col("node") == F.col("main")
    tile_hash = F.xxhash64("fingerprint")
    n_unmerged_tiles = F.col("stray_tiles")
    n_main_tiles = F.col("main_tiles")
    tile = F.when(
        in_main, n_unmerged_tiles + F.pmod(tile_hash, n_main_tiles)
    ).otherwise(F.pmod(tile_hash, n_unmerged_tiles))
    n_candidate_tiles = F.when(in_main, n_unmerged_tiles).otherwise(
        n_unmerged_tiles + n_main_tiles
    )
    cell = F.xxhash64("list", F.least(tile, "other"), F.greatest(tile, "other"))
    return (
        postings.join(list_stats, "list")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_candidate_tiles - 1)))
        .where(F.col("other") != tile)
        .select(cell.alias("cell"), in_main.alias("in_main"), "node", "fingerprint")
    )


def _merge_nodes(nodes: DataFrame, cells: DataFrame, max_distance: int) -> DataFrame:
    """Map each `fingerprint` to the smallest `node` reachable through edges found in `cells`."""
    edges = (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "in_main")
        .mapInArrow(partial(_link_cells, max_distance), "node long, root long")
    )
    merged = join_groups(
        nodes, connected_components(edges, "node", "root"), ["node"], "left"
    )
    return merged.select("fingerprint", F.coalesce("component", "node").alias("node"))


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches within each cell, rather than every matching pair.

    Pairs that pass the count filter are verified by Hamming distance. Each row is compared with
    the later rows in its cell unless it is `in_main`. Those rows are sorted last in the cell.
    """
    for batch, bounds in rebatch_by_group(
        batches, lambda rows: find_run_starts(rows["cell"].to_numpy())
    ):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        parents = np.arange(len(nodes))
        cell_end = np.repeat(bounds[1:], np.diff(bounds))
        rows = np.flatnonzero(~np.asarray(batch["in_main"]))
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < cell_end[rows]]
            equal_bytes = fingerprints[rows].view(np.uint8) == fingerprints[
                rows + offset
            ].view(np.uint8)
            n_equal_bytes = np.bitwise_count(equal_bytes.view(np.uint64))
            candidates = rows[n_equal_bytes >= _BYTES - max_distance]
            hamming_distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            matches = candidates[hamming_distances <= max_distance]
            _union_sets(parents, node_indices[matches], node_indices[matches + offset])
        non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[_find_roots(parents, non_roots)]}
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each group from `find_near_duplicate_groups`.

    If several rows share that ID, the one whose text sorts first is kept. Rows with a null ID
    belong to no group and are always kept. All columns are preserved.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_ids = groups.where(F.col(id_column) == F.col("component_id")).select(
        id_column
    )
    row_number_column = unique_column_name(docs, "copy")
    return (
        docs.join(canonical_ids, id_column, "left_semi")
        .withColumn(
            row_number_column,
            F.row_number().over(Window.partitionBy(id_column).orderBy(text_column)),
        )
        .where(F.col(row_number_column) == 1)
        .select(docs["*"])
        .union(docs.where(F.col(id_column).isNull()))
    )
