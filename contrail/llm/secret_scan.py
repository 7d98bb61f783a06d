"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Keys and passwords are drawn at random, while identifiers and words follow the
habits of a language.  Two Markov models hold how often one character follows
another, in random strings and in ordinary ones.  A string is a secret when the
first model explains it far better than the second.  The first learns from keys
drawn in every alphabet that keys are written with, the second from the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# Kind, pattern, group whose length counts, least length; the order breaks ties.
BASE = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))
# What the models judge: unbroken strings of the characters that keys are written with.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
# The encodings of keys; base36 stands for lower-case letters with digits.
KEY_ALPHABETS = {"hex": DIGITS + "abcdef", "upper hex": DIGITS + "ABCDEF", "base32": UPPER + "234567",
                 "base36": LOWER + DIGITS, "base62": UPPER + LOWER + DIGITS,
                 "base64": UPPER + LOWER + DIGITS + "+/", "base64url": UPPER + LOWER + DIGITS + "-_"}
ALPHABET = 128
PRIOR = 5  # observations that the frequency of a character alone counts for

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
KINDS = [kind for kind, *_ in BASE] + ["random"]


def found_spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the matches whose ``group`` has at least ``least`` characters, in order.

    Spark tells what matched but not where.  Splitting at the same pattern gives
    the text between the matches, and both lengths together the positions.
    """
    hits = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                      lambda whole, value: F.struct(whole.alias("whole"), value.alias("value")))
    steps = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit["whole"]).alias("length"), hit["value"].alias("value")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        step["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(step["value"]) >= least, F.concat(state["spans"], F.array(span).cast(SPANS)))
            .otherwise(state["spans"]).alias("spans"))

    nothing = F.array().cast(SPANS)
    return F.when(text.rlike(pattern), F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda state: state["spans"])
    ).otherwise(nothing)


def characters(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c))


def train_randomness(samples: DataFrame, value_col: str = "value", random_col: str = "is_random") -> list[float]:
    """Fit both Markov models to labelled strings of ASCII characters.

    Returns, for each pair of characters at ``128 * first + second``, the
    logarithm of how much likelier the second follows the first in a random
    string.  Pairs that were rarely seen lean on how frequent the second character
    is by itself.  Only the counts reach the driver, at most two for each pair.
    """
    codes = characters(F.col(value_col))
    pairs = (samples.filter(F.length(value_col) > 1)
             .select(random_col, codes.alias("codes"))
             .select(random_col, F.explode(F.zip_with(
                 F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes") - 1),
                 lambda a, b: a * ALPHABET + b)).alias("pair"))
             .groupBy(random_col, "pair").count().collect())
    used = sorted({ord(c) for c in "+/_-"} | {*range(48, 58), *range(65, 91), *range(97, 123)})
    counts = {(bool(row[0]), row.pair): row["count"] for row in pairs}

    def logarithms(label: bool) -> dict[int, float]:
        seen = {(a, b): counts.get((label, a * ALPHABET + b), 0) for a in used for b in used}
        total = sum(seen.values())
        share = {b: (sum(seen[a, b] for a in used) + 0.5) / (total + 0.5 * len(used)) for b in used}
        firsts = {a: sum(seen[a, b] for b in used) for a in used}
        return {a * ALPHABET + b: math.log((n + PRIOR * share[b]) / (firsts[a] + PRIOR))
                for (a, b), n in seen.items()}

    random, ordinary = logarithms(True), logarithms(False)
    return [random[pair] - ordinary[pair] if pair in random else 0.0 for pair in range(ALPHABET ** 2)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string: above 0, it is likelier random than ordinary."""
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(characters(value), start, lambda state, code: F.struct(
        code.alias("last"), (state["sum"] + F.coalesce(
            F.get(table, state["last"] * ALPHABET + code), F.lit(0.0))).alias("sum")), lambda state: state["sum"])


def base_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``assign_spans``, ``access_spans`` and ``hex_spans``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({f"{kind}_spans": found_spans(text, i, pattern, group, least)
                             for i, (kind, pattern, group, least) in enumerate(BASE)})


def random_keys(spark: SparkSession, n_keys: int = 2000, length: int = 40) -> DataFrame:
    """``value``: ``n_keys`` keys in each of ``KEY_ALPHABETS``, drawn by hash, so reruns agree."""
    alphabets = F.array(*[F.lit(letters) for letters in KEY_ALPHABETS.values()])

    def draw(letters: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.substr(
            letters, (F.pmod(F.xxhash64("id", letters, i), F.length(letters)) + 1).cast("int"), F.lit(1))), "")

    return spark.range(n_keys).select(F.explode(F.transform(alphabets, draw)).alias("value"))


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value, is_random``: drawn keys, against the long strings of texts without a fixed pattern.

    What the fixed patterns catch is no sample of keys: nearly all of it may be
    written in one alphabet, and keys in the others would look ordinary.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordinary = (base_spans(docs.select(text_col), text_col)
                .filter(F.size(F.concat(*[f"{kind}_spans" for kind, *_ in BASE])) == 0)
                .select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("value")))
    return (ordinary.withColumn("is_random", F.lit(False))
            .unionByName(random_keys(docs.sparkSession).withColumn("is_random", F.lit(True))))


def scan_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text",
                 least_evidence: float = 12.0) -> DataFrame:
    """Add ``spans`` to every row of ``docs``: all secrets by start, then kind.

    A span is ``(start, kind, end, value)`` in characters, end exclusive; ``kind``
    counts through ``KINDS``.  Spans of the fixed patterns always stay.  A
    string that touches none of them is added as ``random`` when its
    log-likelihood ratio reaches ``least_evidence``.  Null and empty texts have
    no spans; repeated rows are scanned alike.
    """
    kinds = [f"{kind}_spans" for kind, *_ in BASE]
    text = F.coalesce(F.col(text_col), F.lit(""))
    strings = found_spans(text, len(BASE), CANDIDATE, 0, 1)

    def is_new(span: Column) -> Column:
        touches = F.exists("_known", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))
        return (randomness(span["value"], ratios) >= least_evidence) & ~touches

    return (base_spans(docs, text_col).withColumn("_known", F.concat(*kinds))
            .withColumn("_added", F.filter(strings, is_new))
            .withColumn("spans", F.array_sort(F.concat("_known", "_added")))
            .drop(*kinds, "_known", "_added"))


def write_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with the value of every span replaced; overlapping values share one mask."""
    spans = F.array_sort(F.transform(spans, lambda span: F.struct(
        (span["end"] - F.length(span["value"])).alias("start"), span["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            (span["start"] < state["at"]) & (state["at"] > 0), state["done"])
            .otherwise(F.concat(state["done"], gap, F.lit(mask))).alias("done"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))))
