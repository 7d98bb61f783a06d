"""Join documents whose sets of word n-grams are similar, by rare-first prefixes.

Two sets with a Jaccard similarity of at least t share an n-gram among the first
``n - ceil(t * n) + 1`` of each, in any order common to all sets.  Ordered
from rare to frequent, those few prefix n-grams hardly ever meet by chance.

1. Every text becomes a set of hashes.  Texts with equal sets form one class.
2. N-grams are dealt out by hash and counted.  Each class gets back those that
   other texts hold too; the rest, unique to it, come first in its order.
3. Classes that share a prefix n-gram are candidates, unless their sizes, the
   n-gram's positions or the sizes of parts of their sets rule the pair out.
4. Each remaining pair is verified once, on all n-grams that both might share.

Near copies of one text all share prefixes, so they would meet in every pair.
They are first compared with one central text among them, and afterwards only
with classes that this has not connected with them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from contrail.llm.components import connected_components
from contrail.llm.text import saved

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
GRAM_BITS = 48           # of the hash by which n-grams are compared
RANGE_GRAMS = 2_000_000  # n-grams that one task counts at once, about
PARTS = 32               # parts of a set whose sizes are compared


def gram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram itself."""
    words = text.translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = grams * FACTOR + hashes[i:len(hashes) - width + 1 + i]
    grams = (grams ^ (grams >> np.uint64(32))) * FACTOR
    return np.unique(grams >> np.uint64(64 - GRAM_BITS))


def set_id(grams: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxh3_64_intdigest(grams.tobytes()))))


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers with many leading zeros, packed: equal places stand together."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unsqueeze(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def text_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, set_id, n_grams, parts`` for each row; ``parts`` counts n-grams by their lowest bits."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, parts = [], [], []
            for text in batch.column(1):
                grams = gram_set(text.as_buffer().to_pybytes() if text.is_valid else b"", n)
                ids.append(set_id(grams))
                sizes.append(len(grams))
                parts.append(np.bincount((grams % np.uint64(PARTS)).astype(np.int64), minlength=PARTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(parts, pa.list_(pa.int32()))], ["doc_id", "set_id", "n_grams", "parts"])

    return docs.mapInArrow(measure, "doc_id long, set_id long, n_grams long, parts array<int>")


def repeated_grams(docs: DataFrame, n: int, n_ranges: int) -> DataFrame:
    """``set_id, frequency, gram`` for all n-grams that more than one text holds.

    Each task packs its sorted hashes by range, a few bytes for each.  A range is
    counted from the packed pieces and then read a second time, so memory holds
    its distinct n-grams but never all occurrences of a frequent one.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for text in batch.column(1):
                grams = gram_set(text.as_buffer().to_pybytes() if text.is_valid else b"", n)
                if len(grams):
                    sets[set_id(grams)] = grams
            if not sets:
                continue
            ids = np.fromiter(sets, np.int64, len(sets)).view(np.uint64)
            grams = np.concatenate(list(sets.values()))
            owners = np.repeat(np.arange(len(ids)), [len(x) for x in sets.values()])
            order = np.argsort(grams, kind="stable")
            grams, owners = grams[order], owners[order]
            width = np.uint64(-(-2 ** GRAM_BITS // n_ranges))
            edges = np.flatnonzero(np.diff(grams // width)) + 1
            pieces = []
            for low, high in itertools.pairwise([0, *edges.tolist(), len(grams)]):
                own, local = np.unique(owners[low:high], return_inverse=True)
                pieces.append((int(grams[low] // width), squeeze(np.diff(grams[low:high], prepend=np.uint64(0))),
                               squeeze(local), ids[own].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*pieces)], ["range", "grams", "owners", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, pieces in itertools.groupby(rows, key=lambda row: row[0]):
            kept, known, frequency = [], np.empty(0, np.uint64), np.empty(0, np.int64)
            for group in iter(lambda: list(itertools.islice(pieces, 32)), []):
                kept += group
                grams = np.concatenate([known, *(np.cumsum(unsqueeze(p[1]), dtype=np.uint64) for p in group)])
                amounts = np.ones(len(grams), np.int64)
                amounts[:len(known)] = frequency
                known, where = np.unique(grams, return_inverse=True)
                frequency = np.bincount(where, amounts).astype(np.int64)
            for _, packed, owners, ids in kept:
                grams = np.cumsum(unsqueeze(packed), dtype=np.uint64)
                found = frequency[np.searchsorted(known, grams)]
                shared = found > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, np.int64)[unsqueeze(owners)[shared].astype(np.int64)]),
                     pa.array(found[shared]), pa.array(grams[shared].astype(np.int64))],
                    ["set_id", "frequency", "gram"])

    dealt = docs.mapInArrow(deal, "range long, grams binary, owners binary, ids binary")
    return (dealt.repartition("range").sortWithinPartitions("range")
            .mapInArrow(count, "set_id long, frequency long, gram long"))


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """The fewest common n-grams of sets of sizes ``a`` and ``b`` that are similar enough."""
    return F.ceil((a + b) * F.lit(percent) / F.lit(100 + percent) - F.lit(1e-9))


def may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, given a common prefix n-gram.

    Nothing before their first common n-gram is shared, which limits the overlap
    by the positions.  Neither is what one set has more of in any part, which
    limits it by the sizes of parts.
    """
    least = least_overlap(F.col("a.n_grams"), F.col("b.n_grams"), percent)
    size = ((F.col("a.n_grams") * 100 >= F.col("b.n_grams") * percent)
            & (F.col("b.n_grams") * 100 >= F.col("a.n_grams") * percent))
    position = F.least(F.col("a.n_grams") - F.col("a.position"), F.col("b.n_grams") - F.col("b.position")) >= least
    common = F.aggregate(F.zip_with("a.parts", "b.parts", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return size & position & (common >= least)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids that really are similar."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n_grams").alias(f"{name}_size"),
                           F.col("grams").alias(f"{name}_grams"))

    common = F.size(F.array_intersect("a_grams", "b_grams"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(common * 100 >= (F.col("a_size") + F.col("b_size") - common) * percent).select("a", "b"))


def similar_sets(docs: DataFrame, facts: DataFrame, n: int, percent: int) -> DataFrame:
    """``set_id, component`` for all sets that are linked with another one."""
    n_ranges = (facts.agg(F.coalesce(F.sum("n_grams"), F.lit(0))).first()[0] // RANGE_GRAMS) + 1
    by_set = (repeated_grams(docs, n, n_ranges).groupBy("set_id")
              .agg(F.sort_array(F.collect_set(F.struct("frequency", "gram"))).alias("shared")))
    sizes = facts.filter("n_grams > 0").select("set_id", "n_grams", "parts").dropDuplicates(["set_id"])
    first = F.col("n_grams") - F.size("shared")
    prefix = F.col("n_grams") - F.ceil(F.col("n_grams") * percent / 100 - F.lit(1e-9)) + 1
    sets = saved(by_set.join(sizes, "set_id").withColumn("first", first)
                 .withColumn("n_prefix", (prefix - F.col("first")).cast("int")).filter("n_prefix > 0")
                 .select("set_id", "n_grams", "parts", "first", "n_prefix",
                         F.col("shared.gram").alias("grams")))
    light = saved(sets.select("set_id", "n_grams", "parts", "first",
                              F.posexplode(F.slice("grams", F.lit(1), F.col("n_prefix"))).alias("i", "gram"))
                  .withColumn("position", F.col("first") + F.col("i")).drop("first", "i"))

    # Compare every set with the most central of those it shares a prefix n-gram with.
    centres = light.groupBy("gram").agg(F.min(F.struct("position", "set_id")).alias("centre"))
    stars = (light.join(centres, "gram").groupBy("set_id").agg(F.min("centre").alias("centre"))
             .select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).filter("a <> b"))
    links = saved(verified(stars, sets, percent))
    groups = connected_components(links).withColumnsRenamed({"node": "set_id"})

    # Then all pairs that this has not connected.
    placed = light.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    open_grams = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .filter("low < high").select("gram"))
    placed = saved(placed.join(open_grams, "gram"))
    pairs = (placed.alias("a").join(placed.alias("b"), (F.col("a.gram") == F.col("b.gram"))
                                    & (F.col("a.set_id") < F.col("b.set_id"))
                                    & (F.col("a.component") != F.col("b.component")) & may_link(percent))
             .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())
    return connected_components(links.unionByName(verified(pairs, sets, percent))).withColumnsRenamed(
        {"node": "set_id"})


def near_copy_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``n``-word
    shingles is at least ``percent`` / 100; only the letters A-Z ignore case.
    ``component_id`` is the smallest id reachable by links.  Null and blank texts
    have no shingles and link with nothing.  Repeated rows link with each other.
    Shingles are compared by 48-bit hashes: two of a pair of texts agree by
    chance about once in a billion pairs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    facts = saved(text_sets(docs, n))
    groups = similar_sets(docs, facts, n, percent)
    grouped = (facts.filter("n_grams > 0").join(groups, "set_id", "left")
               .select("doc_id", F.col("n_grams").alias("n_shingles"),
                       F.coalesce("component", "set_id").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    empty = facts.filter("n_grams = 0").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.join(lowest, "component").select("doc_id", "n_shingles", "component_id").unionByName(empty)
