import hashlib
import random

import numpy as np
import pytest

from textfold.llm.clusters import cluster

NAN = float("nan")


def plain_clusters(rows, k, rounds):
    """Lloyd's algorithm on one array: each row's cluster and distance, and the centroids."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    vectors = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    centroids = vectors[order[:k]]
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = distances.argmin(1)
        for c in range(k if left else 0):
            if (own == c).any():
                centroids[c] = vectors[own == c].sum(0) // (own == c).sum()
    return own.tolist(), distances.min(1).tolist(), centroids


@pytest.mark.parametrize("k, block_columns", [(5, 4), (3, 7), (4, 100)])
def test_same_clusters_as_on_one_machine(spark, k, block_columns):
    rng = random.Random(k)
    rows = [(i, [rng.gauss(i % 4, 1) for _ in range(10)]) for i in range(3000)]
    rows += [rows[5], rows[5], (None, rows[7][1]), (3000, [0.0] * 10), (3001, [-100_000.5] * 10)]
    odd = [(4000, None), (4001, [1.0] * 9), (4002, [NAN] + [1.0] * 9), (4003, [float("-inf")] + [1.0] * 9), (4004, [None] + [1.0] * 9),
           (4005, []), (4006, [1e300] * 10)]
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int, part string").repartition(5)
    found, centroids = cluster(table, k, 4, dimensions=10, block_columns=block_columns)
    own, distances, want = plain_clusters(rows, k, 4)
    assert (centroids == want).all()
    assert sorted(map(repr, found.toLocalIterator())) == sorted(
        f"Row(vec_id={i}, cluster={c}, distance={d})" for (i, _), c, d in zip(rows, own, distances))


def test_few_equal_and_no_vectors(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    found, centroids = cluster(rows, 8, 2, dimensions=2)
    assert len(centroids) == 3 and sorted(map(tuple, found.collect())) == [(i, 0, 0) for i in range(3)]
    found, centroids = cluster(rows.limit(0), dimensions=2)
    assert found.count() == len(centroids) == 0
