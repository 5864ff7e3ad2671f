"""Table layouts and enum symbols of the alerting data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Rule enum symbols, in schema order (metric, comparator, severity).
METRIC_NAMES = ["UNKNOWN", "VOLTAGE", "CURRENT", "POWER", "TEMPERATURE", "ENERGY_CONSUMED",
                "BATTERY_LEVEL", "TAMPER", "TIME_OUT", "PERCENTAGE", "HUMIDITY", "PRESSURE"]
THRESHOLD_TYPES = ["UNKNOWN", "GREATER_THAN", "LESS_THAN", "EQUAL_TO", "NOT_EQUAL_TO"]
SEVERITIES = ["UNKNOWN", "INFO", "WARNING", "CRITICAL"]

# Measure columns of the flat readings layout; a type's unused measures are null.
FLOAT_MEASURES = ["voltage", "current", "power", "energy_consumed", "power_consumption",
                  "power_usage", "moisture_percentage", "soil_temperature", "temperature",
                  "humidity", "pressure", "current_temperature"]

READINGS = T.StructType([
    T.StructField("device_key", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("battery_level", T.IntegerType()),
    T.StructField("last_opened", T.TimestampType()),
    *[T.StructField(name, T.FloatType()) for name in FLOAT_MEASURES],
    T.StructField("status", T.StringType()),
    T.StructField("firmware_version", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
])

RULE_CHANGES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("is_tombstone", T.BooleanType()),
    T.StructField("device_ids", T.ArrayType(T.StringType())),
    T.StructField("metric_name", T.StringType()),
    T.StructField("threshold_type", T.StringType()),
    T.StructField("threshold_value", T.FloatType()),
    T.StructField("severity", T.StringType()),
    T.StructField("is_enabled", T.BooleanType()),
])

# Raw keyed log records, named as Spark's Kafka source names them.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Columns of an alert row, after the reading's identifying columns.
ALERT_COLUMNS = ["device_key", "alert_id", "device_id", "rule_id", "severity", "timestamp",
                 "message", "actual_value"]

# Outcomes of checking one reading against one rule version.
ALERT = "alert"
QUIET = "quiet"
UNKNOWN_DEVICE_TYPE = "unknown_device_type"
UNSUPPORTED_METRIC = "unsupported_metric"
NON_FINITE = "non_finite"
NULL_THRESHOLD = "null_threshold"
UNSUPPORTED_COMPARATOR = "unsupported_comparator"
OUTCOMES = [ALERT, QUIET, UNKNOWN_DEVICE_TYPE, UNSUPPORTED_METRIC, NON_FINITE, NULL_THRESHOLD,
            UNSUPPORTED_COMPARATOR]
ERROR_OUTCOMES = [UNKNOWN_DEVICE_TYPE, UNSUPPORTED_METRIC, NON_FINITE, NULL_THRESHOLD,
                  UNSUPPORTED_COMPARATOR]
