"""Whitening, hard negatives and sharding against plain restatements.  All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import hard_negatives as mining, sharding
from contrail.llm.vectors import complete
from contrail.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<long>, label int, number string, vector int"


def vectors(spark, found, labels=None):
    labels = labels or [0] * len(found)
    return spark.createDataFrame([(i, v, label, "x", 1) for i, (v, label) in enumerate(zip(found, labels))], VECTORS)


def test_complete_vectors(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<double>").select(complete(F.col("v"))).collect()
    assert [row[0] for row in got] == [True, False, False, False, False, True]


def test_whitened_vectors_match_a_local_decomposition(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 50).astype(int) + 1_000_000
    found = [*made.tolist(), *[made[0].tolist()] * 200, [1, 2], None]
    result, fit = whiten(vectors(spark, found), components=3)
    rows = {row["vec_id"]: row["whitened"] for row in result.collect()}
    distinct = np.unique(made, axis=0)
    assert fit.count == len(distinct) and fit.sums == distinct.sum(axis=0).tolist()
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (made - distinct.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    got = np.array([rows[i] for i in range(len(made))])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(fit.explained, variances[::-1][:3] / variances.sum()) and fit.identity_error < 1e-9
    assert rows[400] == rows[0] and rows[500] is None and rows[501] is None and len(rows) == 502


def test_whitening_without_variance(spark):
    result, fit = whiten(vectors(spark, [[3, 3], [3, 3]]))
    assert [row["whitened"] for row in result.collect()] == [[], []] and fit.count == 1
    line = whiten(vectors(spark, [[1, 2], [2, 4], [3, 6]]))[0].collect()
    assert {len(row["whitened"]) for row in line} == {1}
    assert whiten(vectors(spark, []))[0].count() == 0


def mined(found, labels, anchors):
    """The same rule, comparing all rows."""
    rows = [(i, label, np.array(v)) for i, (v, label) in enumerate(zip(found, labels))
            if v is not None and label is not None and len(v) == 4]
    for a, label, anchor in rows:
        if a in anchors:
            scores = sorted((-int(v @ anchor), i, other) for i, other, v in rows if i != a)
            for score, p, _ in [s for s in scores if s[2] == label][:5]:
                fit = [(i, -s) for s, i, other in scores if other != label and 80 * -score <= -100 * s <= 100 * -score]
                yield from ((a, p, rank, i, -score, s) for rank, (i, s) in enumerate(fit[:5], 1))


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "LEAF", 30)
    monkeypatch.setattr(mining, "FAN_OUT", 4)
    monkeypatch.setattr(mining, "PART", 25)
    monkeypatch.setattr(mining, "SEEDS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 4)) * 100
    found = [(centres[i % 6] + rng.normal(size=4) * 6).astype(int).tolist() for i in range(400)]
    found += [found[7]] * 60 + [[0, 0, 0, 0], None, [1, 2], found[8]]
    labels = [*rng.integers(0, 5, len(found) - 2).tolist(), 1, None]
    rows = vectors(spark, found, labels)
    got = mining.hard_negatives(rows.unionByName(rows.limit(3)), rows.filter("vec_id % 20 = 0")).collect()
    want = list(mined(found, labels, set(range(0, len(found), 20))))
    assert len(want) > 200 and sorted(tuple(row) for row in got) == sorted(want)


def test_siblings_out_of_reach_are_left_out():
    rng = np.random.default_rng(5)
    near = rng.normal(size=(500, 3)) + np.repeat(np.eye(3), [200, 200, 100], axis=0) * 1000
    tree = mining.grow(near, float(np.sqrt((near ** 2).sum(axis=1).max())), 10 ** 6)
    leaf, ranges = mining.descend(tree, near)
    tree.ranges = {}
    for node, place, least, most in ranges:
        tree.ranges[node, place] = np.array(least), np.array(most)
    scores = near @ near[0]
    visited = {n for n, members in mining.reachable(tree, near[:1], np.array([9e5]), np.array([2e6])) if len(members)}
    assert set(leaf[scores >= 9e5]) <= visited and len(visited) < len(set(leaf))


def test_hard_negatives_of_odd_tables(spark):
    alone = vectors(spark, [[1, 2], [2, 1]], [1, 2])
    assert mining.hard_negatives(alone, alone).count() == 0
    empty = alone.limit(0)
    assert mining.hard_negatives(empty, empty).count() == 0


def test_shards_are_even_and_keep_their_rows(spark):
    ids = [*range(900), *[5] * 500, *[None] * 3]
    rows = spark.createDataFrame([(i, "t" if i == 5 else f"t{n}", 1) for n, i in enumerate(ids)],
                                 "doc_id long, text string, shard int")
    got = sharding.assign_shards(rows, 8).collect()
    assert Counter((row["doc_id"], row["text"]) for row in got) == Counter((r[0], r[1]) for r in rows.collect())
    counts = Counter(row["shard"] for row in got)
    assert max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(8))
    for shard, count in counts.items():
        assert sorted(row["slot"] for row in got if row["shard"] == shard) == list(range(count))

    def homes(shards, slack):
        return {row["doc_id"]: row["shard"] for row in
                sharding.assign_shards(rows.filter("doc_id <> 5"), shards, slack=slack).collect()}

    before, after = homes(8, 0.25), homes(9, 0.25)
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)
    assert sharding.assign_shards(rows.limit(0), 8).count() == 0


def test_full_shards_pass_rows_on_clockwise():
    assert sharding.fill([5, 1, 0], np.array([0, 1, 2]), [2, 2, 2]) == [[(0, 2), (1, 1), (2, 2)], [(1, 1)], []]
