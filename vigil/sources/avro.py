"""Avro payloads of the record logs, through Spark's own Avro functions.

A value is the same frame as for JSON payloads: a zero byte, a big-endian schema id, then
the Avro body. These functions only call ``from_avro`` and ``to_avro``; they need the
``spark-avro`` package on the session's classpath, which this repository's tests do not
have, so they are not exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro


def _frame_header(schema_id: int) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big")


def read_payloads(records: DataFrame, schema_id: int, writer_schema: str) -> DataFrame:
    """The records of one schema id, with the payload's fields as the struct ``payload``.

    ``payload`` is null where the body can't be read by ``writer_schema``."""
    body = F.substring("value", 6, 2_147_483_647)
    return records.where(F.substring("value", 1, 5) == F.lit(_frame_header(schema_id))).withColumn(
        "payload", from_avro(body, writer_schema, {"mode": "PERMISSIVE"}))


def framed_value(fields: Column, schema_id: int, schema: str) -> Column:
    """A struct such as an alert's fields as a framed Avro record."""
    return F.concat(F.lit(_frame_header(schema_id)), to_avro(fields, schema))
