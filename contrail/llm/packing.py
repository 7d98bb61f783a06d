"""Pack tokenized documents into sequences of fixed capacity.

Harmonic packing sorts pieces into classes by the reciprocal of how many fit a
sequence, and fills each class's sequences with that fixed number of pieces.
Documents may be cut, so the classes hold pieces of exactly equal length: the
capacity, its halves down to ``MIN_CUT``, and each shorter length.  A piece's
rank in its class then gives its sequence and its offset without any search,
and every worker ranks its own slice of pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from tokenizers import Tokenizer

from contrail.llm.running import running_total
from contrail.llm.text import saved

MIN_CUT = 64
SLICE_ROWS = 20_000
BYTES_AT_ONCE = 8_000_000  # of texts that a worker encodes together, or one longer text
ENCODED_AT_ONCE = 20_000    # words that go to the tokenizer in one string
SEPARATOR = "\x01"  # a control character that is one token by itself

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds:
    """Token ids of many texts at once.

    The tokenizer drops white space and never joins what stands on either side
    of it, so a text's ids are those of its words in order, and each different word of
    the texts needs encoding once.  It also ignores the case of ASCII letters and keeps letters and marks
    apart, so words that differ only by case or by marks at the end share their encoding.
    """

    def __init__(self, tokenizer: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        self.separator_id, = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each followed by the end id, and where each text starts."""
        # Letters or digits before marks that end a word: the marks become a word of their own.
        texts = pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-z0-9])([.,!?;:]+[ \n])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids, starts, sizes = self.learn(coded.dictionary)
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        order = np.insert(np.asarray(coded.indices), ends, len(sizes) - 1)
        found, places = gather(ids, starts[order], sizes[order])
        return found, places[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]

    def learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``words`` and then of the end, one after another, and where each starts and its size."""
        special = pc.or_(pc.match_substring(words, "<"), pc.invert(pc.string_is_ascii(words)))
        plain = pc.if_else(special, words, pc.ascii_lower(words)).dictionary_encode()
        spelled = plain.dictionary.to_pylist()
        parts, sizes = [], []
        for at in range(0, len(spelled), ENCODED_AT_ONCE):
            some = spelled[at:at + ENCODED_AT_ONCE]
            # One string, cut at a character that other words never hold.
            joined = f" {SEPARATOR} ".join("" if SEPARATOR in word else word for word in some)
            numbers = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            cut = numbers == self.separator_id
            parts.append(numbers[~cut])
            sizes.append(np.diff(np.concatenate([[-1], np.flatnonzero(cut), [len(numbers)]])) - 1)
        alone = {i: self.tokenizer.encode(word, add_special_tokens=False).ids
                 for i, word in enumerate(spelled) if SEPARATOR in word}
        sizes = np.concatenate([*sizes, [1]]).astype(np.int64)
        parts.append(np.array([self.end_id], "<u4"))
        starts = np.cumsum(sizes) - sizes
        for i, found in alone.items():
            starts[i], sizes[i] = sum(map(len, parts)), len(found)
            parts.append(np.array(found, "<u4"))
        of_word = np.append(np.asarray(plain.indices), len(sizes) - 1)
        return np.concatenate(parts), starts[of_word], sizes[of_word]


def gather(values: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` one after another, and where each starts, the end included."""
    places = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(at - places[:-1], size) + np.arange(places[-1])], places


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, halves of the capacity, then the rest."""
    lengths = [capacity] * (n_tokens // capacity)
    rest, size = n_tokens % capacity, capacity // 2
    while size >= MIN_CUT:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row for each piece: ``doc_id, start, length, ids_crc32, doc_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(tokenizer, end_id)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < batch.num_rows:
                done = ends[at - 1] if at else 0
                some = max(int(np.searchsorted(ends, done + BYTES_AT_ONCE, "right")) - at, 1)
                part = batch.slice(at, some)
                at += some
                tokens, starts = ids.encode(part.column(1))
                view, rows = memoryview(tokens.tobytes()), []
                for doc_id, first, last in zip(part.column(0).to_pylist(), starts.tolist(), starts[1:].tolist()):
                    start = first
                    for length in cut_lengths(last - first, capacity):
                        rows.append((doc_id, start - first, length, zlib.crc32(view[4 * start:4 * (start + length)]),
                                     last - first))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(cut, PIECE)


def per_sequence(capacity: int) -> Column:
    return F.floor(F.lit(capacity) / F.col("length"))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of ``docs`` in exactly one sequence.

    Returns a row for each piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.  ``capacity`` is a power of two.  A text
    is followed by ``end_id``; null and empty texts consist of it alone.
    Repeated rows are packed each for itself, an empty table gives no rows.

    Classes rarely end on a full sequence.  The pieces left over, fewer than
    fill one sequence per class, share sequences of their own.
    """
    pieces = saved(cut_documents(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                             F.col(text_col).cast("string").alias("text")),
                                 tokenizer, end_id, capacity))
    slices = pieces.count() // SLICE_ROWS + 1
    ranked = running_total(
        pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slices))),
        ["length"], "slice", ["doc_id", "start", "ids_crc32"], F.lit(1), "rank").drop("slice")

    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    classes = (pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n_pieces"))
               .withColumn("n_full", F.floor(F.col("n_pieces") / per_sequence(capacity)))
               .withColumn("first_sequence", F.coalesce(F.sum("n_full").over(longer), F.lit(0))))
    n_full = saved(classes.groupBy().agg(F.coalesce(F.sum("n_full"), F.lit(0)).alias("n_full")))
    placed = ranked.join(classes.drop("n_pieces"), "length")
    is_full = F.col("rank") < F.col("n_full") * per_sequence(capacity)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = placed.filter(is_full).select(
        *columns, (F.col("first_sequence") + F.floor(F.col("rank") / per_sequence(capacity))).alias("sequence_id"),
        ((F.col("rank") % per_sequence(capacity)) * F.col("length")).alias("offset"))
    left_over = pack_rest(placed.filter(~is_full).select(*columns), capacity, n_full.first()[0])
    return full.unionByName(left_over)


def pack_rest(pieces: DataFrame, capacity: int, first_sequence: int) -> DataFrame:
    """Lay the few left-over pieces end to end, longest first.

    Halves of the capacity laid in falling order never cross a sequence's end.
    Shorter pieces start a new sequence as soon as the next one might not fit.
    The windows run over fewer pieces than ``capacity`` for each class.
    """
    order = [F.desc("length"), "doc_id", "start", "ids_crc32"]
    is_short = F.col("length") < MIN_CUT
    before = Window.partitionBy(is_short).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    room = F.when(is_short, F.lit(capacity - MIN_CUT + 2)).otherwise(F.lit(capacity))
    in_order = Window.orderBy(is_short, "own_sequence")
    return (pieces.withColumn("laid", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .withColumn("is_short", is_short)
            .withColumn("own_sequence", F.floor(F.col("laid") / room))
            .withColumn("sequence_id", (F.dense_rank().over(in_order) - 1 + first_sequence).cast("long"))
            .withColumn("offset", F.col("laid") - F.min("laid").over(Window.partitionBy("is_short", "own_sequence")))
            .drop("laid", "is_short", "own_sequence"))
