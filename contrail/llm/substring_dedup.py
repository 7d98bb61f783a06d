"""Remove long byte strings that occur more than once anywhere in a corpus.

Every string of ``width`` bytes is filed under its anchor, the smallest hash of
the short strings inside it.  Equal strings have equal anchors, wherever they
stand, while neighbouring strings mostly share one.  So a text splits into runs
of strings with one anchor, and only runs that meet another run under the same
anchor can repeat anything.  Runs of equal bytes repeat as a whole.  What other runs
share, as at the edges of a copied passage, shows in their sorted suffixes: all
runs under some anchors form a shard, and a string stands more than once in it
when neighbouring suffixes share that many bytes.

A passage in very many texts has other words beside it in each, so the anchors near its
ends get a run from every text.  Those runs are not sorted in one shard: they are cut into
pieces that Spark counts like any other key, see ``crowded_repeats``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from contrail.llm.suffix_sort import sort_suffixes
from contrail.llm.text import saved

SHORT = 32         # bytes of the strings that anchors are chosen from
SHARD = 3_000_000  # bytes of runs that are sorted at once, unless one anchor has more
CROWDED = 4_000    # different runs under one anchor from which on they are counted in pieces, not sorted
PIECES = (16, 1)   # strings in each piece, first and second time
PARTITION = 128_000_000  # bytes of runs for each task, about
MIX = np.uint64(0x9E3779B97F4A7C15)


class Hasher:
    """Hashes parts of texts; a task keeps one, for its tables of powers."""

    def __init__(self):
        self.values = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray) -> Hashes:
        if len(self.up) <= len(data):
            self.up, self.down = (
                np.cumprod(np.full(2 * len(data), x, np.uint64), dtype=np.uint64)
                for x in (0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)))
        sums = np.cumsum(self.values[data] * self.up[:len(data)], dtype=np.uint64)
        return Hashes(np.concatenate([[np.uint64(0)], sums]), self.down)


@dataclass
class Hashes:
    """Hashes of any part of some bytes, in constant time each.

    ``sums`` adds up all bytes so far, each times a power of an odd number;
    ``down`` undoes that power, modulo 2**64.
    """

    sums: np.ndarray
    down: np.ndarray

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return (raw ^ (raw >> np.uint64(32))) * MIX

    def windows(self, width: int) -> np.ndarray:
        raw = (self.sums[width:] - self.sums[:-width]) * self.down[:len(self.sums) - width]
        return (raw ^ (raw >> np.uint64(32))) * MIX


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima up to and from fixed block edges."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(onward[:n], upto[width - 1:width - 1 + n])


def as_bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.empty(0, np.uint8)


def anchor_runs(docs: DataFrame, width: int) -> DataFrame:
    """``anchor, content, key, start, n, inner, sides`` for every run of strings with one anchor.

    ``n`` strings start from byte ``start`` on; ``content`` is the hash of all
    their bytes.  ``inner`` marks runs that hold their anchor twice, which may
    repeat a string by themselves.  A string reaches at least ``beside`` bytes
    past one end of its anchor; ``sides`` holds hashes of the run's bytes there.
    """
    inside = width - SHORT + 1
    beside = (width - SHORT) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(8)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = as_bytes(text)
                if len(data) < width:
                    continue
                hashes = hasher(data)
                short = hashes.windows(SHORT)
                anchors = lowest(short, inside)
                starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
                ends = np.append(starts[1:], len(anchors))
                found = [a + np.flatnonzero(short[a:b + inside - 1] == anchors[a]) for a, b in zip(starts, ends)]
                amounts = np.array([len(places) for places in found])
                places = np.concatenate(found)
                before = places - beside >= np.repeat(starts, amounts)
                after = places + SHORT + beside <= np.repeat(ends + width - 1, amounts)
                sides = np.stack([hashes.parts(np.where(before, places - beside, places), places),
                                  hashes.parts(places + SHORT, np.where(after, places + beside, places) + SHORT)], 1)
                n_sides = np.add.reduceat(before.astype(np.int32) + after, np.cumsum(amounts) - amounts)
                for column, values in zip(columns, (
                        anchors[starts].view(np.int64), hashes.parts(starts, ends + width - 1).view(np.int64),
                        np.full(len(starts), key), starts, ends - starts, amounts > 1,
                        sides[np.stack([before, after], 1)].view(np.int64), n_sides)):
                    column.append(values)
            *plain, sides, n_sides = (np.concatenate(c) if c else np.empty(0, np.int64) for c in columns)
            kinds = [pa.int64()] * 5 + [pa.bool_()]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_sides)), pa.int32()), pa.array(sides))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.astype(bool) if kind == pa.bool_() else c, kind) for c, kind in zip(plain, kinds)), lists],
                ["anchor", "content", "key", "start", "n", "inner", "sides"])

    return docs.select("key", "text").mapInArrow(
        find, "anchor long, content long, key long, start long, n long, inner boolean, sides array<long>")


def meeting(runs: DataFrame) -> DataFrame:
    """The runs that equal another one beside their common anchor, or may repeat a string by themselves."""
    sides = runs.select("anchor", "content", F.explode(F.array_distinct("sides")).alias("side"))
    shared = (sides.groupBy("anchor", "side").agg(F.min("content").alias("low"), F.max("content").alias("high"))
              .filter("low < high").select("anchor", "side"))
    met = sides.join(shared, ["anchor", "side"]).select("anchor", "content").distinct().withColumn("met", F.lit(True))
    return (runs.join(met, ["anchor", "content"], "left").filter("inner or met")
            .select("anchor", "key", "start", "n"))


def compressed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as a zstandard frame, to halve what the joins move."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [packer.compress(as_bytes(text)) for text in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    return docs.mapInArrow(compress, docs.schema)


def run_bytes(docs: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Add to ``key, anchor, start, n`` the run's bytes, taken from its compressed text."""
    wanted = runs.groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    texts = docs.select("key", "text").dropDuplicates(["key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = zstandard.decompress(text.as_buffer())
                rows += [(run["anchor"], key, run["start"], data[run["start"]:run["start"] + run["n"] + width - 1])
                         for run in found]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                ["anchor", "key", "start", "bytes"])

    return texts.join(wanted, "key").select("key", "text", "runs").mapInArrow(
        cut, "anchor long, key long, start long, bytes binary")


def aligned_pieces(runs: DataFrame, size: int, width: int) -> DataFrame:
    """Cut runs into pieces of up to ``size`` strings: ``anchor, core, content, key, start, n``.

    Strings are aligned by how far into them their first anchor stands, so equal strings
    always fall into pieces of the same alignment.  ``core`` is the hash of the bytes
    that all strings of such a piece have in common, ``content`` that of all its bytes.
    """
    names = ["anchor", "core", "content", "key", "start", "n"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            rows: list[np.ndarray] = [np.empty((len(names), 0), np.int64)]
            anchors, keys, starts = (batch.column(i).to_pylist() for i in range(3))
            for anchor, key, start, content in zip(anchors, keys, starts, batch.column(3)):
                data = as_bytes(content)
                hashes, n = hasher(data), len(data) - width + 1
                places = np.flatnonzero(hashes.windows(SHORT).view(np.int64) == anchor)
                at = places[np.searchsorted(places, np.arange(n))]
                block = (at - np.arange(n)) // size
                begins = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(block) != 0)))
                ends = np.append(begins[1:], n)
                last = at[begins] - block[begins] * size  # where the last string of a whole piece starts
                rows.append(np.stack([
                    np.full(len(begins), anchor), hashes.parts(last, last - size + 1 + width).view(np.int64),
                    hashes.parts(begins, ends + width - 1).view(np.int64),
                    np.full(len(begins), key), start + begins, ends - begins]))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(rows, axis=1)], names)

    return runs.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


def crowded_repeats(docs: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """``key, start, n``: the strings that stand more than once in ``runs``, however many share an anchor.

    Pieces with equal bytes repeat as a whole.  Only pieces that agree in their core but not in
    all bytes are cut again, into single strings.
    """
    found = []
    for size in PIECES:
        pieces = saved(aligned_pieces(run_bytes(docs, runs, width), size, width))
        contents = saved(pieces.groupBy("anchor", "core", "content").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "n")).alias("first")))
        equal = contents.filter("copies > 1").select("anchor", "content")
        found.append(pieces.join(equal, ["anchor", "content"]).select("key", "start", "n"))
        unlike = contents.groupBy("anchor", "core").agg(F.count(F.lit(1)).alias("contents")).filter("contents > 1")
        runs = contents.join(unlike, ["anchor", "core"]).select("anchor", "first.*")
    return found[0].unionByName(found[1])


def shared_parts(runs: DataFrame, n_bytes: int, width: int) -> DataFrame:
    """``key, start, n``: the strings in ``runs``, of ``n_bytes`` in all, that stand more than once in them."""
    # Sorting is slow for the size of its input, so every core gets a part of even a small one.
    n_parts = max(runs.sparkSession.sparkContext.defaultParallelism, n_bytes // PARTITION)

    def compare(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(row[3]) for row in rows])
        first = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(b"\0".join(row[3] for row in rows) + b"\0\0", np.uint8).astype(np.uint16) + 2
        text[first + sizes], text[-1] = 1, 0  # the ends of runs, and of all, differ from any byte
        suffixes, common = sort_suffixes(text, 258, width)
        repeated = np.zeros(len(text), bool)
        same = np.flatnonzero(common >= width)
        repeated[suffixes[same]] = repeated[suffixes[same - 1]] = True
        counts = sizes - width + 1
        owners = np.repeat(np.arange(len(rows)), counts)
        offsets = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
        twice = np.flatnonzero(repeated[first[owners] + offsets])
        new = np.ones(len(twice), bool)  # where a stretch of neighbouring strings begins
        new[1:] = (np.diff(twice) > 1) | (np.diff(owners[twice]) > 0)
        begins = np.flatnonzero(new)
        keys, starts = (np.array([row[i] for row in rows], np.int64) for i in (1, 2))
        at = twice[begins]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[owners[at]]), pa.array(starts[owners[at]] + offsets[at]),
             pa.array(np.diff(np.append(begins, len(twice))))], ["key", "start", "n"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SHARD and row[0] != held[-1][0]:
                    yield compare(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield compare(held)

    return (runs.repartition(n_parts, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(stream, "key long, start long, n long"))


def remove_repeats(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes, and strings never reach into the next text.  Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for each row;
    ``kept`` is binary, since a cut may split a character.  Null texts count as
    empty, and repeated rows repeat each other.  Runs are equal when their
    64-bit hashes are.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"))
    runs = saved(anchor_runs(docs, width))
    contents = runs.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("key", "start", "n", "sides")).alias("first"))
    anchors = (contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.max("copies").alias("most"),
                                              F.max("inner").alias("any_inner"))
               .filter("contents > 1 or most > 1 or any_inner").select("anchor", "contents"))
    contents = saved(contents.join(anchors, "anchor"))
    whole = (runs.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("key", "start", "n"))
    open_runs = saved(meeting(contents.filter("contents > 1 or inner")
                              .select("anchor", "content", "inner", "first.*")))
    packed = compressed(docs)
    crowded = saved(open_runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"))
                    .filter(F.col("runs") > CROWDED).select("anchor"))
    if not crowded.isEmpty():
        whole = whole.unionByName(crowded_repeats(packed, open_runs.join(crowded, "anchor"), width))
        open_runs = open_runs.join(crowded, "anchor", "left_anti")
    n_bytes = open_runs.agg(F.coalesce(F.sum(F.col("n") + width - 1), F.lit(0))).first()[0]
    partly = shared_parts(run_bytes(packed, open_runs, width), n_bytes, width)
    spans = whole.unionByName(partly).groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(zstandard.decompress(text.as_buffer()), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for span in found or []:
                    edges[span["start"]] += 1
                    edges[span["start"] + span["n"] + width - 1] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                n_spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
                rows.append((len(data), len(data) - len(kept), int(n_spans), kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(
                    columns, [pa.int64()] * 3 + [pa.binary(), pa.string()]))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return packed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
