"""Tests for nearest neighbour search against a brute-force reference."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallylake.llm import queries
from tallylake.llm.hilbert import hilbert_keys
from tallylake.llm.neighbours import find_nearest_neighbours
from tests.llm import brute_force
from tests.samples import create_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def ranked_neighbours(rows) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in sorted(rows):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(rows, vectors: dict) -> float:
    expected = brute_force.neighbours(
        vectors, [qid for qid in vectors if qid % 20 == 0], 20
    )
    actual = ranked_neighbours(rows)
    assert {qid: len(set(ids)) for qid, ids in actual.items()} == dict.fromkeys(
        expected, 20
    )
    for row in rows:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), abs=1e-12
        )
    return np.mean(
        [len(set(actual[qid]) & set(expected[qid])) / 20 for qid in expected]
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_is_at_least_90_percent(spark, large_dir):
    columns = pq.read_table(f"{large_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    assert (
        recall(queries.embedding_neighbours(spark, large_dir).collect(), vectors) >= 0.9
    )


def test_narrow_windows_suffice_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((200, 32))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    points = np.repeat(centroids, 30, axis=0) + 0.02 * rng.standard_normal((6_000, 32))
    vectors = dict(enumerate((points * rng.uniform(2.9, 3, (6_000, 1))).tolist()))
    df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    result = find_nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, sample_queries=100, block_size=500
    )
    assert recall(result.neighbours.collect(), vectors) >= 0.9
    assert result.reach < len(vectors) / 20 and result.sample_recall >= 0.96


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = {i: [1.0, 0.0] if i % 3 else [1.0, i % 2] for i in range(300)}
    df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    rows = find_nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, k=5
    ).neighbours.collect()
    assert ranked_neighbours(rows) == brute_force.neighbours(
        vectors, range(0, 300, 20), 5
    )
