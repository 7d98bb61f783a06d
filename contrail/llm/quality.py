"""Quality rules: fixed limits, then robust multivariate outliers within like documents.

Documents of one language and source resemble each other in word length,
capitals, punctuation and repetition.  The minimum covariance determinant (MCD)
fits a centre and covariance to the most central share of each group, so junk
does not distort what counts as normal.  A document is rejected when its
Mahalanobis distance from that centre is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from contrail.llm.text import WORD, let, saved, words

# What each statistic varies by at least, after the transformations in `vector`.
# A group without any spread in a statistic would else reject the first exception.
FLOORS = {"word_length": 0.08, "capitals": 0.05, "marks": 0.05, "repeats": 0.30, "copied_lines": 0.30}
STATS = list(FLOORS)
CHI2_MEDIAN = 4.3515  # of a chi-squared variable with five degrees of freedom


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    Windows are compared by 64-bit hash.  Most texts have no repeated window,
    which a hash set shows; only the others get their windows sorted.
    """
    windows = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)))

    def covered(hashes: Column) -> Column:
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(in_order, lambda s: F.filter(s, lambda x, j: F.coalesce(
            (F.get(s, j + 1)["h"] == x["h"]) | F.lit(False), F.lit(False))
            | F.coalesce(F.when(j > 0, F.get(s, F.greatest(j - 1, F.lit(0)))["h"] == x["h"]), F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts, all bigint; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")),
        "n_lines": F.regexp_count(text, F.lit(r"\n")) + 1,
    }
    return (docs.withColumn("_words", words(F.col(text_col)))
            .withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_words"))


def vector() -> dict[str, Column]:
    """The statistics that are compared.  Square roots and logarithms even out their spread."""
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    number = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log(chars / number),
            "capitals": F.sqrt(F.col("n_capitals") / chars),
            "marks": F.sqrt(F.col("n_marks") / chars),
            "repeats": F.sqrt(F.col("n_repeat_words") / number),
            "copied_lines": F.sqrt(F.col("n_dup_lines") / F.col("n_lines"))}


EVERYTHING = "{}"    # the group of all documents
FEW_GROUPS = 10_000  # up to this number, what is known of each group is sent to every task


def join_groups(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """Join on ``group``.  With ``few`` groups the rows stay where they are, so a large group needs no task of its own."""
    return rows.join(F.broadcast(groups) if few else groups, "group")


def like_groups(rows: DataFrame, least: int) -> DataFrame:
    """Add ``group``: language and source, or for sources with few rows, all such of the language.

    Where those are too few as well, the group is ``EVERYTHING``.
    """
    fine = F.to_json(F.struct("lang", "source"))
    coarse = F.to_json(F.struct("lang"))
    rows = rows.withColumn("_fine", fine).withColumn("_coarse", coarse)
    by_source = (rows.groupBy("_fine", "_coarse").count()
                 .withColumn("_group", F.when(F.col("count") >= least, F.col("_fine"))))
    by_lang = by_source.filter("_group is null").groupBy("_coarse").agg(F.sum("count").alias("_n_rest"))
    groups = (by_source.join(by_lang, "_coarse", "left")
              .select("_fine", F.coalesce("_group", F.when(F.col("_n_rest") >= least, F.col("_coarse")),
                                          F.lit(EVERYTHING)).alias("group")))
    groups = saved(groups)
    return (rows.join(F.broadcast(groups) if groups.count() <= FEW_GROUPS else groups, "_fine")
            .drop("_fine", "_coarse"))


def cholesky(fits: DataFrame) -> DataFrame:
    """Replace covariances ``c_i_j`` by their Cholesky factor ``l_i_j``, one column after another."""
    size = len(STATS)
    for j in range(size):
        past = sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        floor = F.lit(FLOORS[STATS[j]] ** 2)
        fits = fits.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"c_{j}_{j}") - past, floor)))
        fits = fits.withColumns({
            f"l_{i}_{j}": (F.col(f"c_{i}_{j}")
                           - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0)))
            / F.col(f"l_{j}_{j}") for i in range(j + 1, size)})
    return fits.select("group", *[f"m_{i}" for i in range(size)],
                       *[f"l_{i}_{j}" for i in range(size) for j in range(i + 1)])


def with_distance(rows: DataFrame, fits: DataFrame, few: bool) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the fit of the row's group."""
    joined = join_groups(rows, fits, few)
    for i, name in enumerate(STATS):
        inner = sum((F.col(f"l_{i}_{j}") * F.col(f"_z{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"_z{i}", (F.col(name) - F.col(f"m_{i}") - inner) / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"_z{i}") ** 2 for i in range(len(STATS))), F.lit(0.0))
    return joined.select(*rows.columns, total.alias("distance"))


def fit_mcd(rows: DataFrame, central_share: float, steps: int, few: bool) -> DataFrame:
    """A centre and Cholesky factor for each ``group`` of ``rows``.

    Starts from medians and median deviations.  Each concentration step fits
    the ``central_share`` of rows that are nearest under the fit before it, which
    never enlarges the determinant.
    """
    size = len(STATS)
    centres = rows.groupBy("group").agg(*[F.percentile_approx(name, 0.5).alias(f"m_{i}")
                                          for i, name in enumerate(STATS)])
    spread = [F.percentile_approx(F.abs(F.col(name) - F.col(f"m_{i}")), 0.5).alias(f"s_{i}")
              for i, name in enumerate(STATS)]
    start = (join_groups(rows, centres, few).groupBy("group", *[f"m_{i}" for i in range(size)]).agg(*spread)
             .withColumns({f"c_{i}_{j}": (1.4826 * F.col(f"s_{i}")) ** 2 if i == j else F.lit(0.0)
                           for i in range(size) for j in range(i + 1)}))
    fits = saved(cholesky(start))
    for _ in range(steps):
        near = with_distance(rows, fits, few)
        limits = near.groupBy("group").agg(F.percentile_approx("distance", central_share).alias("limit"))
        moments = (join_groups(near, limits, few).filter("distance <= limit").groupBy("group")
                   .agg(*[F.avg(name).alias(f"m_{i}") for i, name in enumerate(STATS)],
                        *[F.covar_pop(STATS[i], STATS[j]).alias(f"c_{i}_{j}")
                          for i in range(size) for j in range(i + 1)]))
        fits = saved(cholesky(moments))
    return fits


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", least_words: int = 50, most_repeated: float = 0.5,
                  cutoff: float = 13.0, central_share: float = 0.75, steps: int = 3,
                  least_group: int = 100) -> DataFrame:
    """Judge every row of ``docs``: ``doc_id``, counts, ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` marks texts under ``least_words`` words, or with more than
    ``most_repeated`` of their words in repeated windows.  The others are kept
    unless their squared distance exceeds ``cutoff``, where the median of a group
    is scaled to that of normally distributed statistics.  Where fewer than
    ``least_group`` documents are alike, they are compared with all documents.

    Null texts count as empty and fail.  A null language or source is a value of
    its own.  Repeated rows are judged alike, and an empty table gives no rows.
    """
    stats = text_statistics(docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang"), F.col(source_col).alias("source")))
    failed = ((F.col("n_words") < least_words)
              | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    stats = saved(stats.drop("text").withColumns(vector()).withColumn("base_failed", failed))
    rows = saved(like_groups(stats.filter(~F.col("base_failed")), least_group))
    few = rows.select("group").distinct().count() < FEW_GROUPS
    # All documents are a group too, for those that have too few like them.
    fitted = rows.unionByName(rows.filter(F.col("group") != EVERYTHING).withColumn("group", F.lit(EVERYTHING)))
    fits = fit_mcd(fitted, central_share, steps, few)
    scales = (with_distance(fitted, fits, few).groupBy("group")
              .agg(F.percentile_approx("distance", 0.5).alias("median")))
    scaled = F.least("distance", F.col("distance") * CHI2_MEDIAN / F.greatest(F.col("median"), F.lit(1e-9)))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = (join_groups(with_distance(rows, fits, few), scales, few).withColumn("scaled", scaled)
              .select(*counts, F.col("scaled").alias("distance"),
                      (F.col("scaled") <= cutoff).alias("kept")))
    return judged.unionByName(stats.filter("base_failed").select(
        *counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
