"""Sharding on a consistent-hash ring with bounded loads.

Every shard has many places on a ring, and a row belongs to the next place clockwise
of its key's hash.  A shard takes no more rows than its bound; what is left
continues clockwise to the next shard with room.  So shards stay balanced, and most rows
keep their shard when one is added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from contrail.llm.running import numbered

PLACES = 128  # of each shard on the ring


def ring(shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all shards in ring order, as signed 64-bit numbers, and the shard of each."""
    places = [(int.from_bytes(hashlib.blake2b(f"{shard}/{i}".encode(), digest_size=8).digest(), "big", signed=True),
               shard) for shard in range(shards) for i in range(PLACES)]
    points, owners = zip(*sorted(places))
    return np.array(points), np.array(owners)


def arc_of(point: Column, points: np.ndarray) -> Column:
    """The number of the next place clockwise."""
    @F.pandas_udf("int")
    def find(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, values.to_numpy()) % len(points))

    return find(point)


def fill(loads: list[int], owners: np.ndarray, room: list[int]) -> list[list[tuple[int, int]]]:
    """For each arc of the ring, how many of its rows go to which shard, in order.

    First every arc fills its own shard, then what is left of each moves on by one place at a time.
    """
    left, room, parts = list(loads), list(room), [[] for _ in loads]
    for step in range(len(loads)):
        if not any(left):
            break
        for arc, rest in enumerate(left):
            shard = int(owners[(arc + step) % len(owners)])
            taken = min(rest, room[shard])
            if taken:
                parts[arc].append((shard, taken))
                left[arc] -= taken
                room[shard] -= taken
    return parts


def assign_shards(rows: DataFrame, shards: int, key_col: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's number from 0 in its shard.

    No shard takes more than ``1 + slack`` times its even share.  Without slack the numbers of rows
    differ by at most one; with more slack, fewer rows move when the number of shards changes.
    Rows with the same key, null included, lie side by side on the ring, and a
    shard's bound can part them, so one key may hold any share of the rows.  Columns named ``shard``
    or ``slot`` are replaced.  An empty table gives an empty one.
    """
    points, owners = ring(shards)
    # The last column parts rows that are equal throughout, so a range of the sort never has to hold them all.
    placed = rows.select(F.struct("*").alias("row"), F.xxhash64(key_col).alias("point"),
                         F.xxhash64("*").alias("tie"), F.monotonically_increasing_id().alias("copy"))
    arc = arc_of(F.col("point"), points)
    # Hashes above the last place belong to the first one, so their rows come first.
    ordered = numbered(placed.withColumn("arc", arc).orderBy("arc", "point", "tie", "copy"), "place")
    found = {row["arc"]: row["count"] for row in ordered.groupBy("arc").count().collect()}
    loads = [found.get(i, 0) for i in range(len(points))]
    even, extra = divmod(sum(loads), shards)
    room = [max(even + (shard < extra), int((1 + slack) * sum(loads) / shards)) for shard in range(shards)]

    starts, part_shards, slots, at, used = [0], [0], [0], 0, [0] * shards
    for parts in fill(loads, owners, room):
        for shard, taken in parts:
            starts.append(at)
            part_shards.append(shard)
            slots.append(used[shard])
            at, used[shard] = at + taken, used[shard] + taken
    starts, part_shards, slots = np.array(starts), np.array(part_shards), np.array(slots)

    @F.pandas_udf("shard int, slot long")
    def locate(places: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for place in places:
            part = np.searchsorted(starts, place.to_numpy(), "right") - 1
            yield pd.DataFrame({"shard": part_shards[part], "slot": slots[part] + place.to_numpy() - starts[part]})

    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    return (ordered.withColumn("found", locate("place"))
            .select(*[F.col("row").getField(c).alias(c) for c in kept], "found.shard", "found.slot"))
