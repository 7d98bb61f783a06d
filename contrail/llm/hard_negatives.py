"""Hard negatives: the items most like an anchor, though no more than a positive, that have another label.

The search uses a geometric access tree.  A node splits its rows among their nearest
split points.  It knows, for every split point, how near and how far the rows of each
sibling are.  Rows whose score lies in a window are at a limited distance from the
anchor, so a sibling whose range the window cannot meet is left out with
everything below it.  What is left is compared exactly.

Inner products are no distances.  One more component gives all rows the same length,
after which a larger product means a smaller distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from contrail.llm.text import saved
from contrail.llm.vectors import usual_length

SAMPLE = 20_000     # rows that split points are drawn from, at most
SEEDS = 2_000       # of these rows, which every anchor is compared with first
FAN_OUT = 16        # split points of a node
LEAF = 5_000        # rows that a leaf should hold; larger ones come in parts of at most about PART rows
PART = 20_000
ANCHORS = 20_000    # anchors that meet a part of a leaf at once
MARGIN = 1e-6       # of the common length, for rounding errors in distances
NO_LIMIT = 2 ** 62

FOUND = "anchor_id long, window long, id long, score long"


@dataclass
class Tree:
    """Nodes by number: split points, and the number of each child.  Leaves are numbered -1, -2 and so on."""

    length: float                                  # that all rows have once a component is added
    nodes: list[tuple[np.ndarray, list[int]]]
    leaves: int
    ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]  # of (node, place of a child)

    def root(self) -> int:
        return 0 if self.nodes else -1


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    rest = np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def grow(sample: np.ndarray, length: float, rows: int) -> Tree:
    """Choose split points from a sample of a table with ``rows`` rows."""
    rng = np.random.default_rng(11)
    tree = Tree(length, [], 0, {})

    def build(members: np.ndarray) -> int:
        points = np.unique(rng.permutation(members)[:4 * FAN_OUT], axis=0)
        if len(members) * rows / len(sample) <= LEAF or len(points) < FAN_OUT:
            tree.leaves += 1
            return -tree.leaves
        points = rng.permutation(points)[:FAN_OUT]
        number, children = len(tree.nodes), []
        tree.nodes.append((points, children))
        nearest = distances(members, points).argmin(axis=1)
        children += [build(members[nearest == i]) for i in range(FAN_OUT)]
        return number

    if len(sample):
        build(lifted(sample, length))
    tree.leaves = max(tree.leaves, 1)
    return tree


def descend(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The leaf of each vector, and how near and far each node's children are from its split points."""
    rows, leaf, ranges = lifted(vectors, tree.length), np.full(len(vectors), -1), []
    waiting = [(tree.root(), np.arange(len(rows)))]
    while waiting:
        node, members = waiting.pop()
        if node < 0:
            leaf[members] = node
            continue
        points, children = tree.nodes[node]
        away = distances(rows[members], points)
        nearest = away.argmin(axis=1)
        for place, child in enumerate(children):
            mine = nearest == place
            if mine.any():
                ranges.append((node, place, away[mine].min(axis=0).tolist(), away[mine].max(axis=0).tolist()))
                waiting.append((child, members[mine]))
    return leaf, ranges


def reachable(tree: Tree, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that may hold rows with scores from ``low`` to ``high``, each with the anchors that need it."""
    squares = (anchors ** 2).sum(axis=1) + tree.length ** 2
    margin = MARGIN * tree.length
    outer = np.sqrt(np.maximum(squares - 2 * low, 0)) + margin
    inner = np.sqrt(np.maximum(squares - 2 * high, 0)) - margin
    rows = np.column_stack([anchors, np.zeros(len(anchors))])
    waiting = [(tree.root(), np.flatnonzero(low <= high))]
    while waiting:
        node, members = waiting.pop()
        if not len(members):
            continue
        if node < 0:
            yield node, members
            continue
        points, children = tree.nodes[node]
        away, far, near = distances(rows[members], points), outer[members, None], inner[members, None]
        for place, child in enumerate(children):
            if (node, place) in tree.ranges:
                least, most = tree.ranges[node, place]
                meets = (least <= away + far) & (most >= np.maximum(away - far, near - away))
                waiting.append((child, members[meets.all(axis=1)]))


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors).astype(np.float64) if len(vectors) else np.zeros((0, width))


def best_in_windows(rows: pd.DataFrame, anchors: pd.DataFrame, width: int, same: bool, k: int) -> pd.DataFrame:
    """For each window of each anchor, the ``k`` rows with the highest scores in it."""
    found = []
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    index = stacked(rows["vector"], width)
    for at in range(0, len(anchors), 128):  # bounds the scores in memory
        some = anchors.iloc[at:at + 128]
        # Whole numbers below 2 ** 53 are exact as doubles.
        scores = stacked(some["vector"], width) @ index.T
        for anchor, label, windows, score in zip(some["anchor_id"], some["label"], some["windows"], scores):
            partner = ((labels == label) == same) & (ids != anchor)
            for window in windows:
                inside = np.flatnonzero(partner & (score >= window["low"]) & (score <= window["high"]))
                best = inside[np.lexsort((ids[inside], -score[inside]))[:k]]
                found.append(pd.DataFrame({"anchor_id": anchor, "window": window["window"], "id": ids[best],
                                           "score": score[best].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "window": [], "id": [], "score": []})


class Search:
    """The tree over a table ``id, label, vector``, ready for anchors."""

    def __init__(self, rows: DataFrame, width: int):
        self.width = width
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
        size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(squares).alias("square")).first()
        if (size["square"] or 0) >= 2 ** 53:
            raise ValueError("vectors are too long for exact scores; use smaller whole numbers")
        sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
        self.seeds = sample[:SEEDS]
        tree = grow(stacked(sample["vector"], width), float(np.sqrt(size["square"] or 0)), size["rows"])

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=descend(tree, stacked(batch["vector"], width))[0])

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(descend(tree, stacked(batch["vector"], width))[1],
                                   columns=["node", "place", "least", "most"])

        ranges = (rows.select("vector").mapInPandas(measure, "node int, place int, least array<double>, most array<double>")
                  .select("node", "place", F.posexplode(F.arrays_zip("least", "most")).alias("i", "range"))
                  .groupBy("node", "place", "i").agg(F.min("range.least").alias("least"), F.max("range.most").alias("most"))
                  .toPandas().sort_values("i"))
        tree.ranges = {key: (found["least"].to_numpy(), found["most"].to_numpy())
                       for key, found in ranges.groupby(["node", "place"])}
        self.tree = tree
        self.rows = saved(rows.mapInPandas(place, rows.schema.simpleString()[7:-1].replace(":", " ") + ", leaf int"))
        self.parts = self.rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))

    def best(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """``anchor_id, window, id, score, rank``: the first ``k`` rows of each window, ties to smaller ids.

        ``anchors`` holds ``anchor_id, label, vector`` and ``windows``, each with the scores that it takes.
        """
        tree, seeds, width = self.tree, self.seeds, self.width
        blocks = anchors.count() // ANCHORS + 1

        def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                # Rows below the k-th best of some rows cannot be among the best of all.
                known = best_in_windows(seeds, batch, width, same, k).groupby(["anchor_id", "window"])["score"]
                least = known.min()[known.size() == k].to_dict()
                batch["windows"] = [[{**w, "low": max(w["low"], least.get((anchor, w["window"]), w["low"]))}
                                     for w in windows] for anchor, windows in zip(batch["anchor_id"], batch["windows"])]
                low = np.array([min(w["low"] for w in windows) for windows in batch["windows"]], float)
                high = np.array([max(w["high"] for w in windows) for windows in batch["windows"]], float)
                for leaf, members in reachable(tree, stacked(batch["vector"], width), low, high):
                    yield batch.iloc[members].assign(leaf=leaf)

        schema = ("anchor_id long, label long, vector array<int>, "
                  "windows array<struct<window: long, low: long, high: long>>, leaf int")
        visited = saved(anchors.select("anchor_id", "label", "vector", "windows").mapInPandas(visits, schema)
                        .withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks))))
        meetings = visited.select("leaf", "block").distinct()
        keys = ["leaf", "part", "block"]
        left = (self.rows.join(F.broadcast(self.parts), "leaf").join(meetings, "leaf")
                .select("id", "label", "vector", "leaf", F.pmod(F.xxhash64("id"), "parts").alias("part"),
                        F.col("block").alias("block")))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        right = (visited.join(F.broadcast(self.parts), "leaf")
                 .select("anchor_id", "label", "vector", "windows", "leaf", every.alias("part"), "block"))
        found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
            lambda rows, some: best_in_windows(rows, some, width, same, k), FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels.

    A score is the inner product with the anchor; higher scores come first, then
    smaller ids.  An anchor's positives are the first ``positives`` other rows of its
    label.  Negatives score from ``least_percent`` percent of the positive's score up to that score.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` holds a whole number as label and vectors of whole numbers (quantised embeddings), so that scores are exact.
    ``anchors`` is a part of its rows.  Rows with a null in the id, label or vector take
    no part, nor do vectors of another length than most.  Of rows with the same id, the one with the
    smallest label, then vector, counts.  An anchor without positives has no negatives,
    and an empty table gives an empty result.
    """
    width = usual_length(rows, vector_col)

    def clean(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<int>")
        return (table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                             vector.alias("vector"))
                .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == width)
                        & F.forall("vector", lambda x: x.isNotNull()))
                .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))

    search = Search(saved(clean(rows)), width)
    asked = saved(clean(anchors).withColumnRenamed("id", "anchor_id"))
    window = F.struct(F.lit(0).cast("long").alias("window"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high"))
    near = saved(search.best(asked.withColumn("windows", F.array(window)), True, positives))

    # 'low' is the score share rounded up; integral division truncates, so that negative scores round up by themselves.
    share = F.col("score") * least_percent
    low = F.expr(f"(score * {least_percent}) div 100") + F.when(
        (F.col("score") > 0) & (share % 100 != 0), F.lit(1)).otherwise(F.lit(0))
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("id").alias("window"), low.alias("low"), F.col("score").alias("high"))).alias("windows"))
    found = search.best(asked.join(windows, "anchor_id"), False, negatives)
    positive = near.select("anchor_id", F.col("id").alias("window"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
