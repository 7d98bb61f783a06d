"""Flight operations analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
DataFrame and SQL API, so the same code runs over a batch table or a
Structured Streaming source.  Packages:

* ``contrail.sources``   - table schemas, keyed-log readers, Avro framing, change feeds
* ``contrail.functions`` - reusable column expressions (delay rules) and SQL functions
* ``contrail.operators`` - the analytics: status, delays, routes, dashboard, wire topic
* ``contrail.plans``     - named jobs that bind operators to a folder of tables
* ``contrail.streaming`` - streaming runners, keyed upsert sinks and stateful operators
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
