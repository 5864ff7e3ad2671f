"""Payload schemas that a caller registers, from raw records to alerts."""

from __future__ import annotations

import json

from pyspark.sql import types as T
from rows import T0

from vigil import schemas as S
from vigil.functions.catalogue import BUILTIN
from vigil.functions.checks import CheckOptions
from vigil.plans import records_job as RJ
from vigil.plans import replay as R
from vigil.sources import records as D

PAYLOADS = (D.BUILTIN.register(3001, "GasSensor", {"methane": ("methane", T.FloatType())})
            .register(3002, "EnergyMeter").register_rules(3003))


def records(spark, topic, *payloads):
    """Made-up records of (schema id, fields)."""
    return spark.createDataFrame([
        (bytearray(b"d1"), bytearray(b"\0" + schema_id.to_bytes(4, "big") + json.dumps(fields).encode()), topic, 0, i, T0)
        for i, (schema_id, fields) in enumerate(payloads)], S.ENVELOPE)


def telemetry(spark):
    return records(spark, D.TELEMETRY_TOPIC, (3001, {"deviceId": "d1", "methane": 7.5}),
                   (3001, {"deviceId": "d1", "methane": "much"}), (3002, {"deviceId": "d1", "voltage": 240}),
                   (1102, {"deviceId": "d1", "voltage": 230}), (3009, {"deviceId": "d1"}))


def test_registered_payloads_decode_and_others_are_rejected(spark):
    frame = D.decode_telemetry_frame(telemetry(spark), PAYLOADS)
    assert {r.offset: r.reason for r in D.rejects(frame).collect()} == {1: "bad_payload", 4: "unknown_schema"}
    assert {(r.offset, r.device_type, r.methane, r.voltage) for r in D.decoded_telemetry(frame).collect()} == {
        (0, "GasSensor", 7.5, None), (2, "EnergyMeter", None, 240.0), (3, "EnergyMeter", None, 230.0)}
    builtin = D.decode_telemetry_frame(telemetry(spark))
    assert "methane" not in builtin.columns
    assert {r.offset for r in D.decoded_telemetry(builtin).collect()} == {3}


def test_registered_payloads_alert(spark):
    rules = records(spark, D.RULES_TOPIC, *[
        (schema_id, {"ruleId": name, "deviceIds": ["d1"], "metricName": metric, "thresholdType": "GREATER_THAN",
                     "thresholdValue": 5, "severity": "CRITICAL"})
        for schema_id, name, metric in ((3003, "gas", "PERCENTAGE"), (1201, "volts", "VOLTAGE"))])
    checks = CheckOptions(catalogue=BUILTIN.extend({"GasSensor": {"PERCENTAGE": "methane"}}))
    evaluated = RJ.evaluate_records(telemetry(spark), rules, R.ReplayOptions(checks=checks), PAYLOADS)
    alerts = R.alert_rows(evaluated, checks, RJ.READING_KEY).collect()
    assert {(a.offset, a.rule_id, a.actual_value) for a in alerts} == {
        (0, "gas", 7.5), (2, "volts", 240.0), (3, "volts", 230.0)}
