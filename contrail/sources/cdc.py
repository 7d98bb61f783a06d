"""Change feeds with schema envelopes (Debezium-style JSON).

Each record value is ``{"schema": ..., "payload": {before, after, source,
op, ts_ms}}``; ``op`` is c (create), r (snapshot read), u (update) or d
(delete), and a null value is a tombstone that changes nothing.  Per key,
records apply in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from contrail.operators.latest import first_per_key
from contrail.sources.topics import json_key_field

PRODUCT = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("weight", T.DecimalType(10, 2)),
])

SOURCE = T.StructType([
    T.StructField("connector", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
])


def envelope_schema(row: T.StructType) -> T.StructType:
    """Schema of the part of the envelope the jobs read (the declared schema block is skipped)."""
    payload = T.StructType([
        T.StructField("before", row), T.StructField("after", row),
        T.StructField("source", SOURCE), T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])
    return T.StructType([T.StructField("payload", payload)])


def parse_changes(records: DataFrame, row: T.StructType = PRODUCT, key_field: str = "id") -> DataFrame:
    """Parse non-tombstone change records: key, op, images, source time and table."""
    env = F.from_json("record_value", envelope_schema(row))
    return (records.where(F.col("record_value").isNotNull())
            .select(json_key_field(key_field).alias("_key"), env["payload"].alias("p"),
                    "partition_id", "record_offset")
            .select("_key", F.col("p.op").alias("op"), F.col("p.before").alias("before"),
                    F.col("p.after").alias("after"),
                    F.timestamp_millis(F.col("p.source.ts_ms")).alias("event_time"),
                    F.col("p.source.table").alias("origin_table"),
                    "partition_id", "record_offset"))


def changelog_rows(records: DataFrame, row: T.StructType = PRODUCT, key_field: str = "id") -> DataFrame:
    """One changelog row per image: +I for c/r, -U and +U for u, -D for d."""
    changes = parse_changes(records, row, key_field)
    kinds = (F.when(F.col("op").isin("c", "r"), F.array(F.struct(F.lit("+I").alias("kind"),
                                                                 F.col("after").alias("img"))))
             .when(F.col("op") == "u", F.array(F.struct(F.lit("-U").alias("kind"), F.col("before").alias("img")),
                                               F.struct(F.lit("+U").alias("kind"), F.col("after").alias("img"))))
             .when(F.col("op") == "d", F.array(F.struct(F.lit("-D").alias("kind"),
                                                        F.col("before").alias("img"))))
             .otherwise(F.array().cast(T.ArrayType(T.StructType([
                 T.StructField("kind", T.StringType()), T.StructField("img", row)])))))
    exploded = changes.select(F.explode(kinds).alias("c"), "event_time", "origin_table",
                              "partition_id", "record_offset")
    return exploded.select(F.col("c.kind").alias("kind"),
                           *[F.col(f"c.img.{f.name}").alias(f.name) for f in row.fields],
                           "event_time", "origin_table", "partition_id", "record_offset")


def current_rows(records: DataFrame, row: T.StructType = PRODUCT, key_field: str = "id") -> DataFrame:
    """Apply the feed: per key the last change in offset order decides; a delete removes the key.
    """
    changes = parse_changes(records, row, key_field)
    last = first_per_key(changes, ["_key"], [F.desc("record_offset"), F.desc("partition_id")])
    return (last.where(F.col("op").isin("c", "r", "u"))
            .select(*[F.col(f"after.{f.name}").alias(f.name) for f in row.fields],
                    "event_time", "origin_table", F.col("partition_id").cast("long").alias("partition_id")))


def product_changelog(product_cdc: DataFrame) -> DataFrame:
    return changelog_rows(product_cdc, PRODUCT, "id")


def product_current(product_cdc: DataFrame) -> DataFrame:
    return current_rows(product_cdc, PRODUCT, "id")


# The same results stated as DuckDB SQL over a view named product_cdc;
# the tests compare the jobs with it.
_PARSED = """
p AS (
  SELECT CAST(json_extract_string(record_key, '$.id') AS INT) AS key,
    json_extract_string(record_value, '$.payload.op') AS op,
    json_extract(record_value, '$.payload.before') AS b,
    json_extract(record_value, '$.payload.after') AS a,
    make_timestamptz(CAST(json_extract(record_value, '$.payload.source.ts_ms') AS BIGINT) * 1000)
      AS event_time,
    json_extract_string(record_value, '$.payload.source.table') AS origin_table,
    partition_id, record_offset
  FROM product_cdc WHERE record_value IS NOT NULL)
"""


def _image(col: str) -> str:
    return (f"CAST(json_extract_string({col}, '$.id') AS INT) AS id, "
            f"json_extract_string({col}, '$.name') AS name, "
            f"json_extract_string({col}, '$.description') AS description, "
            f"CAST(json_extract_string({col}, '$.weight') AS DECIMAL(10,2)) AS weight")


PRODUCT_CHANGELOG_SQL = "WITH " + _PARSED + f"""
SELECT '+I' AS kind, {_image('a')}, event_time, origin_table, partition_id, record_offset
FROM p WHERE op IN ('c', 'r')
UNION ALL SELECT '-U', {_image('b')}, event_time, origin_table, partition_id, record_offset
FROM p WHERE op = 'u'
UNION ALL SELECT '+U', {_image('a')}, event_time, origin_table, partition_id, record_offset
FROM p WHERE op = 'u'
UNION ALL SELECT '-D', {_image('b')}, event_time, origin_table, partition_id, record_offset
FROM p WHERE op = 'd'
"""

PRODUCT_CURRENT_SQL = "WITH " + _PARSED + f""",
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_offset DESC, partition_id DESC) AS rn
      FROM p)
SELECT {_image('a')}, event_time, origin_table, partition_id::BIGINT AS partition_id
FROM l WHERE rn = 1 AND op IN ('c', 'r', 'u')
"""
