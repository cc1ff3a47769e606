"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors are projected and sorted along several curves in a single range partitioning. A query's
candidates are the vectors in a window around its position on each curve. They are scored on the
original vectors, and the top results of all windows are merged. Curves are searched sequentially,
so executor disks hold one shuffled copy of the vectors and a failure recomputes at most one curve.

The required window size depends on the data, so it is calibrated: a sample of queries is searched
exactly, and the windows are sized to meet the target recall on that sample. Clustered vectors need
narrow windows. Unstructured vectors need wide ones and benefit little from any index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.values import collection_literal
from tallylake.llm.batches import find_run_starts, flatten_lists
from tallylake.llm.hilbert import projected_hilbert_keys
from tallylake.llm.storage import stored
from tallylake.operators.joins import join_groups, union_by_name

_POINT_KEY = ["id", "is_query"]
_SCORE_SCHEMA = "query long, item long, score double"
_QUERIES_PER_BATCH = 128
_GROUPS_PER_NEIGHBOUR = 12

# Bound on the rounding error from reordering a sum of products, relative to its largest value.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the window radius (`reach`) and the recall on the query sample."""

    neighbours: DataFrame
    reach: int
    sample_recall: float


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    num_curves: int = 6,
    dimensions: int = 15,
    sample_queries: int = 256,
    block_size: int = 8_192,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> SearchResult:
    """Find the top `k` vectors by inner product for each query, excluding the query's own id.

    Each neighbour row has `query_id`, a one-based `rank`, the vector's id and the exact `score`.
    Ties go to the smaller id, and a query gets all vectors if there are fewer than `k`. Every
    vector is indexed on `num_curves` curves of `dimensions` dimensions. Windows are sized for
    `target_recall` on at most `sample_queries` queries. A task holds up to `block_size` vectors
    at once.

    Identical vectors are indexed once and identical queries are searched once. A row is skipped
    if its integer id is null, or its vector is null, empty, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. For duplicate ids, the lexicographically smallest
    vector is used. Other columns are ignored, and empty input produces no neighbours.
    """
    valid_queries = stored(_select_valid_vectors(queries, id_column, vector_column))
    unique_queries = stored(
        valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
    )
    # Keep k + 1 results at every stage, since self-matches are removed at the end.
    items = stored(
        _deduplicate_vectors(
            _select_valid_vectors(vectors, id_column, vector_column), k + 1
        )
    )
    points = items.select("id", "vector", F.lit(False).alias("is_query")).unionByName(
        unique_queries.withColumn("is_query", F.lit(True))
    )
    positions, items_per_curve = _compute_curve_positions(
        points, num_curves, dimensions, seed
    )

    required_radii = _sample_required_radii(
        unique_queries, items, positions, k + 1, sample_queries
    )
    radius = max(
        [k + 1, *required_radii[: math.ceil(target_recall * len(required_radii))]]
    )
    positions_by_curve = F.sort_array(F.collect_list("place")).alias("places")
    indexed_points = stored(
        positions.groupBy(*_POINT_KEY).agg(positions_by_curve).join(points, _POINT_KEY)
    )

    def search_curve(curve: int) -> DataFrame:
        scored = (
            _assign_blocks(indexed_points, curve, items_per_curve, radius, block_size)
            .repartition("block")
            .sortWithinPartitions("block", "is_query", "first")
            .mapInArrow(partial(_score_windows, k + 1), _SCORE_SCHEMA)
        )
        return stored(_merge_top_k(scored, k + 1))

    top_k = _merge_top_k(union_by_name(map(search_curve, range(num_curves))), k + 1)
    item_mapping = items.select(
        F.col("id").alias("item"), F.explode("ids").alias("neighbour")
    )
    query_mapping = join_groups(
        valid_queries, unique_queries.withColumnRenamed("id", "query"), ["vector"]
    )
    rank_window = Window.partitionBy("id").orderBy(F.desc("score"), "neighbour")
    neighbours = (
        join_groups(query_mapping, top_k.join(item_mapping, "item"), ["query"])
        .where(F.col("id") != F.col("neighbour"))
        .select(
            F.col("id").alias("query_id"),
            F.row_number().over(rank_window).alias("rank"),
            F.col("neighbour").alias(id_column),
            "score",
        )
        .where(F.col("rank") <= k)
    )
    hits = sum(distance <= radius for distance in required_radii)
    return SearchResult(
        neighbours, radius, hits / len(required_radii) if required_radii else 1.0
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    selected = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid = selected.where(F.col("id").isNotNull() & is_finite & is_nonzero)
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _deduplicate_vectors(df: DataFrame, keep: int) -> DataFrame:
    """Return each distinct `vector` with its minimum `id` and `keep` smallest `ids` for ties."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("copy", row_number)
        .where(F.col("copy") <= keep)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    )


def _compute_curve_positions(
    points: DataFrame, num_curves: int, dimensions: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the position of each item and query on each `curve`, and the item count per curve.

    A position (`place`) is the number of items preceding a point, with all curves concatenated.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    width, max_norm = points.agg(
        F.max(F.size("vector")), F.max(F.when(~F.col("is_query"), F.sqrt(squared_norm)))
    ).first()

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        unit_vectors = _project_to_sphere(
            _to_matrix(vectors, width), np.asarray(is_query), max_norm or 1.0
        )
        keys = projected_hilbert_keys(unit_vectors, num_curves, dimensions, seed)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * num_curves, keys.ravel()
        )

    keys = F.posexplode_outer(compute_keys("vector", "is_query")).alias("curve", "key")
    local_positions = stored(
        stored(points.select("id", "is_query", keys))
        .repartitionByRange("curve", "key", "id", "is_query")
        .sortWithinPartitions("curve", "key", "id", "is_query")
        .select("id", "is_query", "curve", F.spark_partition_id().alias("part"))
        .mapInArrow(
            _add_running_item_count,
            "id long, is_query boolean, curve int, part int, before long",
        )
    )
    sizes = dict(
        local_positions.where(~F.col("is_query")).groupBy("part").count().collect()
    )
    offsets = [
        0,
        *accumulate(
            sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
        ),
    ]
    offset = F.coalesce(
        F.get(collection_literal(offsets, "array<bigint>"), "part"), F.lit(offsets[-1])
    )
    positions = local_positions.select(
        "id", "is_query", "curve", (offset + F.col("before")).alias("place")
    )
    return positions, offsets[-1] // num_curves


def _project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map vectors to a unit sphere with one extra dimension, so distance ranks by inner product."""
    scaled = (
        vectors / np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.nan_to_num(np.column_stack([scaled, extra_coordinate]))


def _add_running_item_count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_count = 0
    for batch in batches:
        is_item = ~np.asarray(batch["is_query"])
        yield batch.append_column(
            "before", pa.array(item_count + np.cumsum(is_item) - is_item)
        )
        item_count += is_item.sum()


def _sample_required_radii(
    queries: DataFrame,
    items: DataFrame,
    positions: DataFrame,
    keep: int,
    sample_queries: int,
) -> list[int]:
    """Return the minimum radius that finds each true neighbour of a query sample, ascending."""
    sample = stored(queries.orderBy(F.xxhash64("id")).limit(sample_queries)).toArrow()
    if not sample.num_rows:
        return []
    ids = sample["id"].to_numpy()
    vectors = _to_matrix(sample["vector"].combine_chunks())
    exact_scores = items.select("id", "vector").mapInArrow(
        partial(_score_brute_force, ids, vectors, keep), _SCORE_SCHEMA
    )
    ground_truth = _merge_top_k(exact_scores, keep).where(
        F.col("query") != F.col("item")
    )
    query_positions = positions.where(
        F.col("is_query") & F.col("id").isin(ids.tolist())
    ).select(F.col("id").alias("query"), "curve", F.col("place").alias("origin"))
    offset = F.col("place") - F.col("origin")
    radii = (
        positions.where(~F.col("is_query"))
        .join(F.broadcast(ground_truth), F.col("id") == F.col("item"))
        .join(F.broadcast(query_positions), ["query", "curve"])
        .groupBy("query", "item")
        .agg(F.min(F.greatest(offset + 1, -offset)).alias("reach"))
    )
    return sorted(row.reach for row in radii.collect())


def _assign_blocks(
    points: DataFrame, curve: int, items_per_curve: int, radius: int, block_size: int
) -> DataFrame:
    """Assign each item to one `block` of a curve, and each query to all that its window spans."""
    # Use smaller blocks for a short curve so that every core has work.
    num_tasks = 2 * points.sparkSession.sparkContext.defaultParallelism
    items_per_block = min(block_size, items_per_curve // num_tasks + 1)

    def to_block_id(position_col: str) -> Column:
        return F.call_function("div", F.col(position_col), F.lit(items_per_block))

    position = F.col("places")[curve] - curve * items_per_curve
    first = F.when(F.col("is_query"), F.greatest(position - radius, F.lit(0)))
    last = F.when(
        F.col("is_query"), F.least(position + radius, F.lit(items_per_curve)) - 1
    )
    return (
        points.withColumns(
            {"first": first.otherwise(position), "last": last.otherwise(position)}
        )
        .where(F.col("first") <= F.col("last"))
        .withColumn(
            "block", F.explode(F.sequence(to_block_id("first"), to_block_id("last")))
        )
        .select("block", "is_query", "first", "last", "id", "vector")
    )


def _score_windows(
    keep: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one block's items at a time and score the queries that follow them in batches."""
    current_block = None
    item_batches = []
    items = None
    for batch in batches:
        run_keys = 2 * batch["block"].to_numpy() + np.asarray(batch["is_query"])
        for start, end in pairwise([*find_run_starts(run_keys), batch.num_rows]):
            if run_keys[start] // 2 != current_block:
                current_block = run_keys[start] // 2
                item_batches = []
                items = None
            if run_keys[start] % 2 == 0:
                item_batches.append(batch[start:end])
                continue
            if items is None:
                combined = pa.concat_batches(item_batches)
                items = (
                    combined["first"].to_numpy(),
                    combined["id"].to_numpy(),
                    _to_matrix(combined["vector"]),
                )
            for i in range(start, end, _QUERIES_PER_BATCH):
                yield _top_k_in_windows(
                    batch[i : min(i + _QUERIES_PER_BATCH, end)], *items, keep
                )


def _top_k_in_windows(
    queries: pa.RecordBatch,
    positions: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    keep: int,
) -> pa.RecordBatch:
    starts = np.searchsorted(positions, queries["first"].to_numpy())
    ends = np.searchsorted(positions, queries["last"].to_numpy(), "right")
    item_slice = slice(starts.min(), ends.max())
    query_arrays = queries["id"].to_numpy(), _to_matrix(queries["vector"])
    window_bounds = starts - item_slice.start, ends - item_slice.start
    return _compute_top_k(
        *query_arrays, ids[item_slice], vectors[item_slice], keep, *window_bounds
    )


def _score_brute_force(
    ids: np.ndarray, vectors: np.ndarray, keep: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch["id"].to_numpy(), _to_matrix(batch["vector"])
        window_bounds = np.zeros(len(ids), int), np.full(len(ids), batch.num_rows)
        yield _compute_top_k(ids, vectors, *items, keep, *window_bounds)


def _compute_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    item_ids: np.ndarray,
    items: np.ndarray,
    keep: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Return the top `keep` items for each query within its [start, end) window.

    Matrix multiplication rounds differently from block to block, so it only selects candidates.
    Final scores are summed in a fixed order so that a pair gets the same score in every block.
    """
    width = min(queries.shape[1], items.shape[1])
    approx_scores = queries[:, :width] @ items[:, :width].T
    for row, start, end in zip(approx_scores, starts, ends):
        row[:start] = row[end:] = -np.inf
    margin = (
        _ROUNDING_TOLERANCE
        * np.abs(queries).sum(axis=1)
        * max(items.max(), -items.min())
    )
    thresholds = _top_k_lower_bound(approx_scores, keep) - margin
    rows, columns = np.divmod(
        np.flatnonzero(approx_scores >= thresholds[:, None]), len(items)
    )
    in_window = (starts[rows] <= columns) & (columns < ends[rows])
    rows = rows[in_window]
    columns = columns[in_window]
    scores = np.zeros(len(rows))
    for axis in range(width):
        scores += queries[:, axis][rows] * items[:, axis][columns]
    order = np.lexsort((item_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < keep]
    return pa.record_batch(
        {
            "query": query_ids[rows[top_k]],
            "item": item_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _top_k_lower_bound(scores: np.ndarray, keep: int) -> np.ndarray:
    """Return a lower bound on each row's top `keep` scores that excludes most other scores.

    Ranking only the maximum of each column group is far cheaper than ranking every column.
    """
    num_groups = min(_GROUPS_PER_NEIGHBOUR * keep, scores.shape[1])
    grouped = scores[:, : scores.shape[1] // num_groups * num_groups].reshape(
        len(scores), -1, num_groups
    )
    kth = max(num_groups - keep, 0)
    return np.partition(grouped.max(axis=1), kth, axis=1)[:, kth]


def _merge_top_k(scored: DataFrame, keep: int) -> DataFrame:
    """Return the top `keep` items for each query, deduplicated across curves."""
    rank = F.dense_rank().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "item")
    )
    top_k = scored.withColumn("place", rank).where(F.col("place") <= keep)
    return top_k.groupBy("query", "item").agg(F.max("score").alias("score"))


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Stack vectors as rows of doubles, zero-padded to the longest vector or to `min_width`."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix
