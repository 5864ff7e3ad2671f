"""Kafka topics as the raw record logs, through Spark's own Kafka connector.

Spark's Kafka source yields exactly the envelope layout the decoders read
(key, value, topic, partition, offset, timestamp), and its sink takes ``key`` and
``value`` columns as written by :func:`vigil.sources.sinks.alert_records`. These
functions only set the connector's options; they need the ``spark-sql-kafka``
package on the session's classpath, which this repository's tests do not have,
so they are not exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import schemas as S


def _reader(reader, servers: str, topic: str, options: dict[str, str] | None):
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.ENVELOPE.fields])


def read_topic(spark: SparkSession, servers: str, topic: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """A whole topic from the earliest offset, as a batch of envelope rows."""
    return _envelope(_reader(spark.read, servers, topic, options).load())


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream of envelope rows from the earliest offset; cap each
    micro-batch with ``max_offsets_per_trigger``."""
    opts = dict(options or {})
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return _envelope(_reader(spark.readStream, servers, topic, opts).load())


def write_records(records: DataFrame, servers: str, topic: str) -> None:
    """Write (key, value) records, such as keyed alerts, to a topic."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
