"""External suffix sorting by induction, with common prefixes.

A suffix is of type L when it is larger than the next one, else of type S.  If
the S suffixes that follow an L suffix (the leftmost ones) are in order, all others
follow: scanning suffixes in rising order meets each L suffix's successor before
the suffix itself, and a falling scan does the same for type S.  Leftmost S
suffixes are sorted by naming the pieces of text between them and, where names
repeat, by sorting the suffixes of the string of names in the same way.

The scans take suffixes from a priority queue and put their predecessors back.
Both go by blocks: a block ends before the first entry that a predecessor from
the same block precedes.  Entries carry the bytes that a suffix shares with the one
before it.  A predecessor shares its own symbol more, and what all suffixes
between the two that led there share.

Long runs of entries and long columns lie in unnamed files, so a text may exceed
memory.  They belong to one task and vanish with it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np

IN_MEMORY = 4_000_000  # entries of a run or column that stay in memory
BLOCK = 1 << 16        # entries that a run gives to a block at most
ENTRY = np.dtype([("key", np.int64), ("at", np.int64), ("common", np.int64)])
UNKNOWN = -1
ENDLESS = np.iinfo(np.int64).max

Compare = Callable[[np.ndarray, np.ndarray], np.ndarray]


def column(size: int, kind: type | np.dtype = np.int64) -> np.ndarray:
    if size <= IN_MEMORY:
        return np.zeros(size, kind)
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, kind, "w+", shape=(size,))


class BlockQueue:
    """Entries by key, in sorted runs."""

    def __init__(self):
        self.runs: list[np.ndarray] = []
        self.amount = 1024

    def push(self, run: np.ndarray) -> None:
        """Add a sorted run.  Runs of like size are merged while they fit in memory."""
        while self.runs and len(self.runs[-1]) < 2 * len(run) and len(self.runs[-1]) + len(run) <= IN_MEMORY:
            run = np.concatenate([self.runs.pop(), run])
            run = run[np.argsort(run["key"], kind="stable")]
        if 2 * len(run) > IN_MEMORY:
            stored = column(max(len(run), IN_MEMORY + 1), ENTRY)[:len(run)]
            stored[:] = run
            run = stored
        self.runs.append(run)

    def peek(self) -> np.ndarray:
        """The first entries in order: all up to the last one that some run was asked for."""
        self.runs = [run for run in self.runs if len(run)]
        heads = [run[:self.amount] for run in self.runs]
        last = min((head["key"][-1] for run, head in zip(self.runs, heads) if len(run) > len(head)), default=ENDLESS)
        block = np.concatenate([np.empty(0, ENTRY), *(
            head[:np.searchsorted(head["key"], last, "right")] for head in heads)])
        return block[np.argsort(block["key"], kind="stable")]

    def drop(self, last: int) -> None:
        """Remove what ``peek`` gave up to the key ``last``."""
        self.runs = [run[np.searchsorted(run["key"][:self.amount], last, "right"):] for run in self.runs]


class SharedPrefixes:
    """What the suffixes of a scan share, from any earlier one up to now.

    Of all values so far only those count that no later one undercuts.  They
    rise, so there are never more than the longest prefix that is measured.
    """

    def __init__(self, n_symbols: int):
        self.places, self.values = np.empty(0, np.int64), np.empty(0, np.int64)
        self.last = column(n_symbols)  # 1 + place in the scan of the latest suffix that led to a symbol
        self.done = 0

    def between(self, common: np.ndarray, sources: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """For entries ``sources`` of a block, by symbol: what they share with the last that led to it."""
        levels = [common]
        while 2 ** len(levels) <= len(common):
            half = 2 ** (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        first = np.ones(len(sources), bool)
        first[1:] = symbols[1:] != symbols[:-1]
        begins = np.where(first, 0, np.roll(sources, 1) + 1)
        shared = np.empty(len(sources), np.int64)
        depth = np.frexp(sources - begins + 1)[1] - 1
        for level in np.unique(depth):
            here = depth == level
            shared[here] = np.minimum(levels[level][begins[here]], levels[level][sources[here] + 1 - 2 ** level])
        before = self.last[symbols[first]]
        older = np.append(self.values, ENDLESS)[np.searchsorted(self.places, before, "left")]
        shared[first] = np.where(before > 0, np.minimum(shared[first], older), UNKNOWN)
        latest = np.append(first[1:], True)[:len(first)]
        self.last[symbols[latest]] = self.done + sources[latest] + 1
        return shared

    def extend(self, common: np.ndarray) -> None:
        values = np.concatenate([self.values, common])
        places = np.concatenate([self.places, self.done + np.arange(len(common))])
        later = np.append(np.minimum.accumulate(values[::-1])[::-1][1:], ENDLESS)
        self.places, self.values = places[values < later], values[values < later]
        self.done += len(common)


def scan(symbols: np.ndarray, starts: np.ndarray | None, seeds: np.ndarray, common: np.ndarray, n_symbols: int,
         compare: Compare, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of ``position, common, is_seed`` in order, from sorted ``seeds`` and all that they lead to."""
    queue, shared, n_pushed, previous = BlockQueue(), SharedPrefixes(n_symbols), 0, None
    for low in range(0, len(seeds), IN_MEMORY // 2):
        run = np.empty(len(seeds[low:low + IN_MEMORY // 2]), ENTRY)
        run["at"] = seeds[low:low + len(run)]
        own = symbols[run["at"]].astype(np.int64)
        run["key"] = own << 33 | 1 << 32 | np.arange(low, low + len(run))
        run["common"] = common[low:low + len(run)]
        run["common"][np.append(True, own[1:] != own[:-1])] = UNKNOWN
        queue.push(run)
    while len(block := queue.peek()):
        is_seed = (block["key"] >> 32 & 1).astype(bool)
        own = block["key"] >> 33
        before = symbols[np.maximum(block["at"] - 1, 0)].astype(np.int64)
        leads = (block["at"] > 0) & ((before > own) | ((before == own) & ~is_seed))
        keys = before << 33 | n_pushed + np.arange(len(block))
        barrier = np.minimum.accumulate(np.where(leads, keys, ENDLESS))
        early = np.flatnonzero(barrier[:-1] < block["key"][1:])
        size = int(early[0]) + 1 if len(early) else len(block)
        block, is_seed, leads, keys = block[:size], is_seed[:size], leads[:size], keys[:size]
        queue.drop(block["key"][-1])
        queue.amount = min(BLOCK, max(64, 2 * size))

        neighbours = np.append(block["at"][0] if previous is None else previous, block["at"][:-1])
        open_ones = np.flatnonzero(block["common"] == UNKNOWN)
        block["common"][open_ones] = compare(block["at"][open_ones], neighbours[open_ones])
        previous = block["at"][-1]
        sources = np.flatnonzero(leads)
        if len(sources):
            sources = sources[np.argsort(keys[sources], kind="stable")]
            new = np.empty(len(sources), ENTRY)
            new["key"], new["at"] = keys[sources], block["at"][sources] - 1
            found = shared.between(block["common"], sources, keys[sources] >> 33)
            length = 1 if starts is None else starts[new["at"] + 1] - starts[new["at"]]
            new["common"] = np.where(found == UNKNOWN, UNKNOWN, np.minimum(found + length, width))
            queue.push(new)
            n_pushed += size
        shared.extend(block["common"])
        yield block["at"], block["common"], is_seed


def refine(ranks: np.ndarray, left: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order ``left``, all members of some groups of equal rank, by ``key`` as well; return those still tied.

    A rank is the number of members of all lower groups.
    """
    order = np.lexsort((key, ranks[left]))
    left, key, old = left[order], key[order], ranks[left[order]]
    place = np.arange(len(left))
    new_group = np.append(True, old[1:] != old[:-1])
    new_rank = new_group | np.append(True, key[1:] != key[:-1])
    begins = np.maximum.accumulate(np.where(new_rank, place, 0))
    ranks[left] = old + begins - np.maximum.accumulate(np.where(new_group, place, 0))
    return left[~(new_rank & np.append(new_rank[1:], True))]


def sort_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string that fits in memory, by prefixes of doubling length."""
    ranks = np.zeros(len(names), np.int64)
    left, length = refine(ranks, np.arange(len(names)), names), 1
    while len(left):
        left, length = refine(ranks, left, ranks[left + length]), 2 * length
    return np.argsort(ranks)


def name_pieces(symbols: np.ndarray, first: np.ndarray, n_symbols: int) -> tuple[np.ndarray, int]:
    """Names of the pieces from each of ``first`` to the next, in their order, and how many there are.

    A piece that ends where another goes on is the larger one.
    """
    bits = int(n_symbols).bit_length()
    at_once = 62 // bits
    ends = np.append(first[1:], first[-1])
    names, left, offset = np.zeros(len(first), np.int64), np.arange(len(first)), 0
    while len(left):
        key = np.zeros(len(left), np.int64)
        for at in (first[left] + offset + i for i in range(at_once)):
            key = key << bits | np.where(at <= ends[left], symbols[np.minimum(at, len(symbols) - 1)], n_symbols)
        offset += at_once
        left = refine(names, left, key)
        left = left[first[left] + offset <= ends[left]]
    used = np.zeros(len(first), bool)
    used[names] = True
    return (np.cumsum(used) - 1)[names], int(used.sum())


def falling(common: np.ndarray) -> np.ndarray:
    """Shared prefixes of the same suffixes in reverse order."""
    return np.append(UNKNOWN, common[:0:-1])


def leftmost_small(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Where a suffix of type S follows one of type L, and how many are of type L."""
    found, n_large, rises_next = [], 0, True
    for low in reversed(range(0, len(symbols) - 1, IN_MEMORY)):
        part = symbols[low:low + IN_MEMORY + 1]
        turns = np.flatnonzero(part[1:] != part[:-1])
        rises = np.full(len(part), rises_next)
        if len(turns):
            rises[:turns[-1] + 1] = np.repeat(part[turns] < part[turns + 1], np.diff(turns, prepend=-1))
        found.append(low + 1 + np.flatnonzero(rises[1:] & ~rises[:-1]))
        n_large += np.count_nonzero(~rises[:-1])
        rises_next = rises[0]
    return np.concatenate(found[::-1]) if found else np.zeros(1, np.int64), n_large


def text_comparer(text: np.ndarray, width: int, step: int = 16) -> Compare:
    """Counts the symbols, ``width`` at most, that suffixes of ``text`` share."""
    ahead = np.arange(step)

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared, left = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(left):
            same = np.equal(*(text[np.minimum((side[left] + shared[left])[:, None] + ahead, len(text) - 1)]
                              for side in (a, b)))
            more = np.where(same.all(axis=1), step, same.argmin(axis=1))
            shared[left] += more
            left = left[(more == step) & (shared[left] < width)]
        return np.minimum(shared, width)

    return compare


def sort_suffixes(symbols: np.ndarray, n_symbols: int, width: int, starts: np.ndarray | None = None,
                  compare: Compare | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how much each shares with the one before, up to ``width``.

    The last symbol must be 0 and stand nowhere else.  A string of names gives
    the first byte of each in ``starts`` and, in ``compare``, how to measure what its
    suffixes share where induction has no earlier value to build on.
    """
    compare = compare or text_comparer(symbols, width)
    first, n_large = leftmost_small(symbols)
    names, n_names = name_pieces(symbols, first, n_symbols)
    if len(first) <= IN_MEMORY:
        order, common = sort_names(names), np.full(len(first), UNKNOWN)
    else:
        order, common = sort_suffixes(names, n_names, width, first if starts is None else starts[first],
                                      lambda a, b: compare(first[a], first[b]))

    large, large_common, done = column(n_large), column(n_large, np.int32), 0
    for at, shared, is_seed in scan(symbols, starts, first[order], common, n_symbols, compare, width):
        size = len(at) - np.count_nonzero(is_seed)
        large[done:done + size], large_common[done:done + size] = at[~is_seed], shared[~is_seed]
        done += size
    suffixes, common, end = column(len(symbols)), column(len(symbols) + 1, np.int32), len(symbols)
    suffixes[0] = len(symbols) - 1
    mirrored = column(len(symbols), np.int32)
    np.subtract(n_symbols - 1, symbols, out=mirrored, casting="unsafe")
    for at, shared, _ in scan(mirrored, starts, large[::-1], falling(large_common), n_symbols, compare, width):
        suffixes[end - len(at):end] = at[::-1]
        common[end - len(at) + 1:end + 1] = shared[::-1]
        end -= len(at)
    return suffixes, common[:-1]
