"""Decoding raw keyed log records into typed readings and rule changes.

A record value is a frame: byte 0 is 0, bytes 1-4 a big-endian schema id, then
a UTF-8 JSON object. Decoding is a projection with built-in functions: the
frame is checked with ``substring``/``conv``, the body parsed with
``from_json`` (one schema per payload type, evaluated only for its own rows),
and every record gets a ``reason`` that is null when it decodes. Good rows and
rejects are two filters of the same projection, so a bad record never stops
the job and never deletes a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schemas as S

TELEMETRY_TOPIC = "device-telemetry"
RULES_TOPIC = "alert-rule-changes"

# Telemetry payload schema ids and the device type each one carries.
TELEMETRY_SCHEMA_IDS = {
    1101: "DoorSensor", 1102: "EnergyMeter", 1103: "SmartLight", 1104: "SmartPlug",
    1105: "SoilMoistureSensor", 1106: "TemperatureSensor", 1107: "Thermostat",
    1108: "AirQualitySensor", 1109: "Camera",
}
RULE_SCHEMA_ID = 1201

# Payload fields per device type: JSON name -> (readings column, JSON type).
_F, _I, _L, _S = T.FloatType(), T.IntegerType(), T.LongType(), T.StringType()
TELEMETRY_FIELDS = {
    "DoorSensor": {"batteryLevel": ("battery_level", _I), "lastOpened": ("last_opened", _L)},
    "EnergyMeter": {"voltage": ("voltage", _F), "current": ("current", _F),
                    "power": ("power", _F), "energyConsumed": ("energy_consumed", _F),
                    "status": ("status", _S), "firmwareVersion": ("firmware_version", _S),
                    "lastUpdated": ("last_updated", _L)},
    "SmartLight": {"powerConsumption": ("power_consumption", _F)},
    "SmartPlug": {"voltage": ("voltage", _F), "current": ("current", _F),
                  "powerUsage": ("power_usage", _F)},
    "SoilMoistureSensor": {"moisturePercentage": ("moisture_percentage", _F),
                           "batteryLevel": ("battery_level", _I),
                           "soilTemperature": ("soil_temperature", _F)},
    "TemperatureSensor": {"temperature": ("temperature", _F), "humidity": ("humidity", _F),
                          "pressure": ("pressure", _F)},
    "Thermostat": {"currentTemperature": ("current_temperature", _F),
                   "humidity": ("humidity", _F)},
    "AirQualitySensor": {"temperature": ("temperature", _F), "humidity": ("humidity", _F),
                         "pressure": ("pressure", _F)},
    "Camera": {},
}


@dataclass(frozen=True)
class PayloadTypes:
    """The payloads that can be decoded: schema ids of each log, and fields per device type."""
    telemetry_ids: dict[int, str]
    fields: dict[str, dict[str, tuple[str, T.DataType]]]
    rule_ids: frozenset[int]

    def register(self, schema_id: int, device_type: str,
                 fields: dict[str, tuple[str, T.DataType]] | None = None) -> PayloadTypes:
        """These types and one more telemetry schema, for a new device type or a newer
        version of a known one. ``fields`` maps JSON names to (column, type) and adds to
        those the device type has; a column that the readings lack is appended to them."""
        known = self.fields.get(device_type, {})
        return PayloadTypes({**self.telemetry_ids, schema_id: device_type},
                            {**self.fields, device_type: {**known, **(fields or {})}}, self.rule_ids)

    def register_rules(self, schema_id: int) -> PayloadTypes:
        """These types and one more schema id of rule records."""
        return PayloadTypes(self.telemetry_ids, self.fields, self.rule_ids | {schema_id})


BUILTIN = PayloadTypes(TELEMETRY_SCHEMA_IDS, TELEMETRY_FIELDS, frozenset({RULE_SCHEMA_ID}))

_EPOCH_MS_COLUMNS = {"last_opened", "last_updated"}

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                 "allowNonNumericNumbers": "true"}

RULE_PAYLOAD = T.StructType([
    T.StructField("ruleId", T.StringType()),
    T.StructField("deviceIds", T.ArrayType(T.StringType())),
    T.StructField("metricName", T.StringType()),
    T.StructField("thresholdType", T.StringType()),
    T.StructField("thresholdValue", T.FloatType()),
    T.StructField("severity", T.StringType()),
    T.StructField("isEnabled", T.BooleanType()),
    T.StructField("_corrupt", T.StringType()),
])

TELEMETRY_COLUMNS = ["partition", "offset", "device_key", "device_id", "record_ts", "device_type",
                     "battery_level", "last_opened", *S.FLOAT_MEASURES, "status",
                     "firmware_version", "last_updated"]
RULE_COLUMNS = ["partition", "offset", "rule_id", "record_ts", "is_tombstone", "device_ids",
                "metric_name", "threshold_type", "threshold_value", "severity", "is_enabled"]
REJECT_COLUMNS = ["topic", "partition", "offset", "reason", "key", "value"]


def _payload_schema(fields: dict[str, tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField("deviceId", T.StringType())]
                        + [T.StructField(name, dtype) for name, (_, dtype) in fields.items()]
                        + [T.StructField("_corrupt", T.StringType())])


def _frame() -> tuple[Column, Column, Column]:
    """(frame reason or null, schema id, JSON body bytes) of the raw ``value``."""
    value = F.col("value")
    size = F.octet_length(value)
    reason = (F.when(size == 0, "empty")
              .when((size < 5) | (F.hex(F.substring(value, 1, 1)) != "00"), "no_frame"))
    schema_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    body = F.substring(value, 6, 2_147_483_647)
    return reason, schema_id, body


def _object_text(body: Column) -> tuple[Column, Column]:
    """(text, parsed): valid UTF-8 text, and the same as a variant in a one-element array.

    In the array, anything after the object is an error or a second element. NaN and
    Infinity, which strict JSON lacks, stand as numbers there."""
    text = F.when(F.is_valid_utf8(body), body.cast("string"))
    strict = F.regexp_replace(text, r"(:\s*)[-+]?(?:NaN|INF|Infinity)(?=\s*[,}])", "$10.5")
    return text, F.try_parse_json(F.concat(F.lit("["), strict, F.lit("]")))


def _kind(parsed: Column, path: str) -> Column:
    """The JSON type at ``path``: STRING, BIGINT, DOUBLE, ..., VOID for null; null if absent."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


# What a value of each Spark type looks like in JSON; null is always allowed.
_JSON_KINDS = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT", "float": r"BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\)",
               "boolean": "BOOLEAN", "array<string>": "ARRAY<(STRING|VOID)>"}


def _well_typed(parsed: Column, fields: dict[str, T.DataType]) -> Column:
    """Whether the text is exactly one object whose ``fields`` are absent or of their type."""
    ok = F.coalesce(_kind(parsed, "$[0]").startswith("OBJECT"), F.lit(False)) & _kind(parsed, "$[1]").isNull()
    for name, dtype in fields.items():
        kind = _kind(parsed, f"$[0].{name}")
        ok = ok & F.coalesce(kind.rlike(f"^(VOID|{_JSON_KINDS[dtype.simpleString()]})$"), F.lit(True))
    return ok


def _key_text() -> Column:
    return F.col("key").cast("string")


def decode_telemetry_frame(records: DataFrame, payloads: PayloadTypes = BUILTIN) -> DataFrame:
    """Every telemetry record with ``reason`` (null when it decodes) and typed columns."""
    fields_of = {t: payloads.fields[t] for t in dict.fromkeys(payloads.telemetry_ids.values())}
    carried_by = {t: F.col("_schema_id").isin([i for i, of in payloads.telemetry_ids.items() if of == t])
                  for t in fields_of}
    frame_reason, schema_id, body = _frame()
    text, json = _object_text(body)
    staged = records.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        frame_reason.alias("_frame_reason"), schema_id.alias("_schema_id"),
        text.alias("_text"), json.alias("_json"))
    parsed = {t: F.when(carried_by[t], F.from_json("_text", _payload_schema(fields), _JSON_OPTIONS))
              for t, fields in fields_of.items()}
    staged = staged.select("*", *[p.alias(f"_p_{t}") for t, p in parsed.items()])

    def field(column: str) -> Column:
        sources = [F.col(f"_p_{t}.{name}") for t, fields in fields_of.items()
                   for name, (col, _) in fields.items() if col == column]
        value = F.coalesce(*sources) if len(sources) > 1 else sources[0]
        return F.timestamp_millis(value) if column in _EPOCH_MS_COLUMNS else value

    structs = [F.col(f"_p_{t}") for t in fields_of]
    parsed_any = structs[0].isNotNull()
    for struct in structs[1:]:
        parsed_any = parsed_any | struct.isNotNull()
    corrupt = F.coalesce(*[struct["_corrupt"] for struct in structs])
    device_id = F.coalesce(*[struct["deviceId"] for struct in structs])
    device_type = F.coalesce(*[F.when(carried_by[t], F.lit(t)) for t in fields_of])
    well_typed = F.coalesce(*[
        F.when(carried_by[t], _well_typed(F.col("_json"), {
            "deviceId": _S, **{name: dtype for name, (_, dtype) in fields.items()}}))
        for t, fields in fields_of.items()])
    added = dict.fromkeys(column for fields in fields_of.values() for column, _ in fields.values()
                          if column not in TELEMETRY_COLUMNS)
    reason = (F.when(F.col("value").isNull(), F.lit(None))
              .when(F.col("_frame_reason").isNotNull(), F.col("_frame_reason"))
              .when(device_type.isNull(), "unknown_schema")
              .when(~well_typed | ~parsed_any | corrupt.isNotNull(),
                    "bad_payload"))
    return staged.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        reason.alias("reason"),
        _key_text().alias("device_key"),
        device_id.alias("device_id"),
        F.col("timestamp").alias("record_ts"),
        device_type.alias("device_type"),
        field("battery_level").alias("battery_level"),
        field("last_opened").alias("last_opened"),
        *[field(c).alias(c) for c in S.FLOAT_MEASURES],
        field("status").alias("status"),
        field("firmware_version").alias("firmware_version"),
        field("last_updated").alias("last_updated"),
        *[field(c).alias(c) for c in added])


def _enum_ok(c: Column, symbols: list[str]) -> Column:
    return c.isNull() | c.isin(symbols)


def decode_rule_frame(records: DataFrame, payloads: PayloadTypes = BUILTIN) -> DataFrame:
    """Every rule record with ``reason`` (null when it decodes or is a delete) and the
    typed change: defaults for missing fields, deletes from null values."""
    frame_reason, schema_id, body = _frame()
    text, json = _object_text(body)
    p = F.from_json(F.when(schema_id.isin(*payloads.rule_ids), text), RULE_PAYLOAD, _JSON_OPTIONS)
    staged = records.select("key", "value", "topic", "partition", "offset", "timestamp",
                            frame_reason.alias("_frame_reason"), schema_id.alias("_schema_id"),
                            json.alias("_json"), p.alias("p"))
    fields = {f.name: f.dataType for f in RULE_PAYLOAD.fields if f.name != "_corrupt"}
    valid = (_well_typed(F.col("_json"), fields) & F.col("p").isNotNull() & F.col("p._corrupt").isNull()
             & F.col("p.ruleId").isNotNull()
             & _enum_ok(F.col("p.metricName"), S.METRIC_NAMES)
             & _enum_ok(F.col("p.thresholdType"), S.THRESHOLD_TYPES)
             & _enum_ok(F.col("p.severity"), S.SEVERITIES))
    tomb = F.col("value").isNull()
    reason = (F.when(tomb, F.lit(None))
              .when(F.col("_frame_reason").isNotNull(), F.col("_frame_reason"))
              .when(~F.col("_schema_id").isin(*payloads.rule_ids), "unknown_schema")
              .when(~F.coalesce(valid, F.lit(False)), "bad_payload"))

    def rule_field(value: Column, default) -> Column:
        return F.when(tomb, F.lit(None)).otherwise(F.coalesce(value, default))

    return staged.select(
        "key", "value", "topic", "partition", "offset", "timestamp", reason.alias("reason"),
        F.when(tomb, _key_text()).otherwise(F.col("p.ruleId")).alias("rule_id"),
        F.col("timestamp").alias("record_ts"),
        tomb.alias("is_tombstone"),
        rule_field(F.col("p.deviceIds"), F.array().cast("array<string>")).alias("device_ids"),
        rule_field(F.col("p.metricName"), F.lit("UNKNOWN")).alias("metric_name"),
        rule_field(F.col("p.thresholdType"), F.lit("UNKNOWN")).alias("threshold_type"),
        F.when(tomb, F.lit(None)).otherwise(F.col("p.thresholdValue")).cast("float")
        .alias("threshold_value"),
        rule_field(F.col("p.severity"), F.lit("UNKNOWN")).alias("severity"),
        rule_field(F.col("p.isEnabled"), F.lit(True)).alias("is_enabled"))


def decoded_telemetry(frame: DataFrame) -> DataFrame:
    """Records that decode, in the readings layout keyed by (partition, offset), with the
    columns that registered payloads add."""
    added = [c for c in frame.columns if c not in {*TELEMETRY_COLUMNS, *REJECT_COLUMNS, "timestamp"}]
    return frame.where(F.col("device_type").isNotNull() & F.col("reason").isNull()).select(
        *TELEMETRY_COLUMNS, *added)


def without_payloads(frame: DataFrame) -> DataFrame:
    """A decoded frame that keeps the raw key and value of rejects only."""
    rejected = F.col("reason").isNotNull()
    return frame.withColumns({c: F.when(rejected, F.col(c)) for c in ("key", "value")})


def decoded_rules(frame: DataFrame) -> DataFrame:
    """Deletes and records that decode, in the changelog layout keyed by (partition, offset)."""
    return frame.where(F.col("reason").isNull()).select(*RULE_COLUMNS)


def rejects(frame: DataFrame) -> DataFrame:
    """Records with a payload that does not decode, with position and reason."""
    return frame.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def as_rule_changes(decoded: DataFrame) -> DataFrame:
    """The decoded rule log with ``seq`` = offset; a rule's records share a partition,
    so (record_ts, offset) orders them."""
    return decoded.withColumn("seq", F.col("offset"))
