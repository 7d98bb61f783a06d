"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot k holds the k-th van der Corput point, a
number in [0, 1) whose first n values are spread evenly for every n.  Mapped
through the sources' cumulative shares it names the slot's source, so every
stretch of the schedule already has close to the wanted proportions.  Slots are
ranked within their source and joined to that source's blocks of equally many
words.  A source is its documents in hashed order, laid end to end, and is read
again from the start when its target exceeds its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from contrail.llm.running import running_total
from contrail.llm.text import saved, words

# Rows that one window task sorts at most, on average.
SLICE_ROWS = 20_000
# Cells of [0, 1) in which slots meet the sources' shares.
CELLS = 1024
# Up to this number of sources, what is known of each is sent to every task.
FEW_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, target``.

    Sources in code point order, null last, take the weights in turn.  A target
    is the source's share of all words, but at most ``max_epochs`` times its own
    size; what that cuts off is shared out again by weight.  So the target is
    ``min(max_epochs * size, level * weight)`` with one common level, found by
    filling the sources in the order in which they reach their limit.  The
    windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (totals
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(max_epochs))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                                   F.col("level"))).over(everything))
            .select("source", "source_no", "source_size",
                    F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), "limit"))
                    .alias("target")))


def van_der_corput(k: Column) -> Column:
    """The bits of ``k`` mirrored at the binary point."""
    bits = F.bin(k)
    return F.conv(F.reverse(bits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(bits))


def slot_sources(targets: DataFrame, n_slots: int) -> DataFrame:
    """``slot, source_no``: every slot's source, and one closing slot for each source.

    The closing slots give a source too small for the schedule its only slot.
    """
    spark = targets.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("target").over(Window.partitionBy())
    shares = (targets.filter("target >= 1")
              .withColumn("high", F.sum("target").over(upto) / total)
              .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no"))))
    last = F.row_number().over(Window.orderBy(F.col("source_no").desc())) == 1
    shares = shares.withColumn("high", F.when(last, F.lit(1.0)).otherwise(F.col("high")))
    cells = shares.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    points = (spark.range(n_slots).withColumnRenamed("id", "slot")
              .withColumn("point", van_der_corput(F.col("slot")))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(cells, "cell")
             .filter("point >= low and point < high").select("slot", "source_no"))
    closing = shares.select((F.col("source_no") + n_slots).cast("long").alias("slot"), "source_no")
    return drawn.unionByName(closing)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (1, 2, 3),
                max_epochs: int = 3, block_words: int = 512) -> tuple[DataFrame, DataFrame]:
    """Schedule the words of all documents; returns ``(schedule, documents)``.

    ``schedule`` has a row for each stretch of a document in a slot: ``slot,
    doc_id, text_hash, position, epoch, first_word, n_words``.  ``documents``
    has a row for each input row: ``doc_id, text_hash, size, source_no,
    source_size, target, position``.  ``position`` is the row's first word in
    its source, which tells rows with the same id apart.

    Null and blank texts have size 0 and are never scheduled; a null source is
    a source; repeated rows are scheduled each for itself; an empty table gives
    empty results.  The order comes from hashes, so reruns agree.
    """
    sized = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("text_hash"),
        F.size(words(F.col(text_col))).cast("long").alias("size")))
    n_docs, n_words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    slices = n_docs // SLICE_ROWS + 1
    targets = saved(source_targets(sized, weights, max_epochs))
    few = targets.count() <= FEW_SOURCES
    placed = (sized.join(F.broadcast(targets) if few else targets, sized["source"].eqNullSafe(targets["source"]))
              .drop("source")
              .withColumn("slice", F.floor((F.col("text_hash") / 2.0**64 + 0.5) * slices)))
    placed = saved(running_total(placed, ["source_no"], "slice", ["text_hash", "doc_id"],
                                 F.col("size"), "position").drop("slice"))

    slots = slot_sources(targets, -(-n_words // block_words))
    slots = saved(running_total(slots.withColumn("slice", F.floor(F.col("slot") / SLICE_ROWS)),
                                ["source_no"], "slice", ["slot"], F.lit(1), "block"))
    lengths = (slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("n_slots"))
               .join(targets, "source_no")
               .select("source_no", F.floor("target").alias("quota"),
                       F.greatest(F.ceil(F.col("target") / F.col("n_slots")), F.lit(1)).alias("block_length")))

    start = F.col("position") + F.col("epoch") * F.col("source_size")
    stretches = (placed.filter("size > 0").join(F.broadcast(lengths) if few else lengths, "source_no")
                 .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
                 .withColumn("start", start)
                 .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("quota")))
                 .filter("start < end")
                 .withColumn("block", F.explode(F.sequence(
                     F.floor(F.col("start") / F.col("block_length")),
                     F.floor((F.col("end") - 1) / F.col("block_length")))))
                 .withColumn("from", F.greatest("start", F.col("block") * F.col("block_length")))
                 .withColumn("to", F.least("end", (F.col("block") + 1) * F.col("block_length"))))
    schedule = (stretches.join(slots, ["source_no", "block"])
                .select("slot", "doc_id", "text_hash", "source_no", "position", "epoch",
                        (F.col("from") - F.col("start")).alias("first_word"),
                        (F.col("to") - F.col("from")).alias("n_words")))
    return schedule, placed


def words_taken(schedule: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, first_slot`` for each document, taken or not.

    ``first_slot`` is where the document comes in the mix, null if it is left out.
    """
    taken = (schedule.groupBy("source_no", "position")
             .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
             .withColumn("has_words", F.lit(True)))
    return (documents.withColumn("has_words", F.col("size") > 0)
            .join(taken, ["source_no", "position", "has_words"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def mixed_documents(docs: DataFrame, schedule: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The mix as rows of ``docs``: one for each time that a document is read, in the order of the slots.

    So the sources alternate evenly from the first row to the last.  A document that ends its
    source's quota keeps only its first words, joined by blanks; every other text is unchanged.
    """
    reads = (schedule.groupBy("doc_id", "text_hash", "source_no", "position", "epoch")
             .agg(F.sum("n_words").alias("_read"), F.min("slot").alias("_slot"))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_read", "_slot"))
    keyed = docs.withColumn("_key", F.xxhash64(F.col(id_col), F.col(text_col)))
    one_each = keyed.dropDuplicates(["_key", id_col])
    found = words(F.col(text_col))
    joined = one_each.join(reads, (F.col("_key") == F.col("_hash"))
                           & F.col(id_col).eqNullSafe(F.col("_id")))
    text = F.when(F.col("_read") < F.size(found),
                  F.array_join(F.slice(found, 1, F.col("_read").cast("int")), " ")).otherwise(F.col(text_col))
    return joined.orderBy("_slot", "_hash").withColumn(text_col, text).select(*docs.columns)
