"""Clustering against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from nestkey.llm.clustering import cluster_vectors

VECTORS = "vec_id long, embedding array<float>, cluster int, distance string"


def made_up_vectors(dims: int) -> list[tuple]:
    made = random.Random(3)
    centres = [[made.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = [(i, [x + made.gauss(0, 0.3) for x in made.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)] + [rows[7], rows[7]]
    rows += [(2000, [0.0] * dims), (2001, None), (2002, []), (2003, [1.0] * (dims + 1)),
             (2004, [None] + [1.0] * (dims - 1)), (2005, [math.nan] * dims),
             (2006, [-math.inf] + [0.0] * (dims - 1)), (2007, [3e38] * dims)]
    return [(*row, 1, "clash") for row in rows]


def plainly(rows: list[tuple], dims: int, clusters: int, rounds: int) -> Counter:
    import numpy as np
    points = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
              if v and len(v) == dims and all(x is not None and abs(x) < 1e6 for x in v)]
    ranked = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in ranked[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
                for _, p in points]

    for _ in range(rounds):
        groups = {}
        for (_, p), (_, k) in zip(points, assigned()):
            groups.setdefault(k, []).append(p)
        for k, group in groups.items():
            centroids[k] = [sum(x) // len(group) for x in zip(*group)]
    last = assigned()
    inertia = Counter()
    for d, k in last:
        inertia[k] += d
    return Counter((i, k, d, inertia[k], sum(inertia.values()),
                    hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (i, _), (d, k) in zip(points, last))


def test_clusters_equal_a_plain_version(spark):
    rows = made_up_vectors(8)
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), dims=8, clusters=7,
                            leading=3)
    assert Counter(map(tuple, found.collect())) == plainly(rows, 8, 7, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    few = spark.createDataFrame(made_up_vectors(8)[:2], VECTORS)
    assert [r["distance"] for r in cluster_vectors(few, dims=8).collect()] == [0, 0]
    assert cluster_vectors(few.limit(0), dims=8).count() == 0
