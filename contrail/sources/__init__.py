"""Inputs: declared schemas, table and stream readers, keyed logs, Avro framing, change feeds."""
