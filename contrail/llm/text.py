"""Words, hashes and table access shared by the corpus operators.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  ``bytes.split()`` cuts UTF-8 text at the same
characters, so both forms find the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.session import enable_checkpoints

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write a reused intermediate result to the shared checkpoint folder and read it from there.

    Executors that are lost later take nothing with them, and later steps do
    not repeat the work behind ``df``.
    """
    enable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)
