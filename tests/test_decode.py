"""Raw record decoding against a plain-Python decoder of the same frame format."""

from __future__ import annotations

import json
import math
import struct

import pyarrow.parquet as pq
import pytest

from vigil.sources import records as D

METRICS = {"UNKNOWN", "VOLTAGE", "CURRENT", "POWER", "TEMPERATURE", "ENERGY_CONSUMED",
           "BATTERY_LEVEL", "TAMPER", "TIME_OUT", "PERCENTAGE", "HUMIDITY", "PRESSURE"}
COMPARATORS = {"UNKNOWN", "GREATER_THAN", "LESS_THAN", "EQUAL_TO", "NOT_EQUAL_TO"}
SEVERITIES = {"UNKNOWN", "INFO", "WARNING", "CRITICAL"}


def _json(body: bytes):
    try:
        text = body.decode("utf-8")
        value = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def frame_reason(value: bytes, registered: set[int]):
    if value is None:
        return None, None
    if len(value) == 0:
        return "empty", None
    if len(value) < 5 or value[0] != 0:
        return "no_frame", None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in registered:
        return "unknown_schema", None
    return None, (sid, _json(value[5:]))


def f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", float(x)))[0]


def expected_rule(rec):
    reason, parsed = frame_reason(rec["value"], {1201})
    if rec["value"] is None:
        return None, ("delete", rec["key"].decode() if rec["key"] is not None else None)
    if reason:
        return reason, None
    _, body = parsed
    ok = (body is not None and isinstance(body.get("ruleId"), str)
          and body.get("metricName", "UNKNOWN") in METRICS | {None}
          and body.get("thresholdType", "UNKNOWN") in COMPARATORS | {None}
          and body.get("severity", "UNKNOWN") in SEVERITIES | {None})
    if not ok:
        return "bad_payload", None
    return None, (body["ruleId"], body.get("deviceIds") or [], body.get("metricName") or "UNKNOWN",
                  f32(body.get("thresholdValue")), body.get("isEnabled", True)
                  if body.get("isEnabled") is not None else True)


def expected_reading(rec):
    reason, parsed = frame_reason(rec["value"], set(D.TELEMETRY_SCHEMA_IDS))
    if rec["value"] is None or reason:
        return reason, None
    sid, body = parsed
    if body is None:
        return "bad_payload", None
    device_type = D.TELEMETRY_SCHEMA_IDS[sid]
    values = {col: body.get(name) for name, (col, _) in D.TELEMETRY_FIELDS[device_type].items()}
    return None, (device_type, body.get("deviceId"), values)


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_rule_records_decode_like_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = pq.read_table(f"{folder}/rule_records.parquet").to_pylist()
    frame = D.decode_rule_frame(spark.read.parquet(f"{folder}/rule_records.parquet"))
    got = {(r.partition, r.offset): r for r in frame.collect()}
    for rec in raw:
        row = got[(rec["partition"], rec["offset"])]
        reason, want = expected_rule(rec)
        assert row.reason == reason, rec
        if want and want[0] == "delete":
            assert row.is_tombstone and row.rule_id == want[1] and row.device_ids is None
        elif want:
            assert (row.rule_id, row.device_ids, row.metric_name, _norm(row.threshold_value),
                    row.is_enabled) == (want[0], want[1], want[2], _norm(want[3]), want[4])


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_telemetry_records_decode_like_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = pq.read_table(f"{folder}/telemetry_records.parquet").to_pylist()
    frame = D.decode_telemetry_frame(spark.read.parquet(f"{folder}/telemetry_records.parquet"))
    got = {(r.partition, r.offset): r.asDict() for r in frame.collect()}
    for rec in raw:
        row = got[(rec["partition"], rec["offset"])]
        reason, want = expected_reading(rec)
        assert row["reason"] == reason, rec
        if want:
            device_type, device_id, values = want
            assert (row["device_type"], row["device_id"]) == (device_type, device_id)
            assert row["device_key"] == (rec["key"].decode() if rec["key"] is not None else None)
            for col, v in values.items():
                if col in ("last_opened", "last_updated"):
                    ms = None if row[col] is None else round(row[col].timestamp() * 1000)
                    assert ms == v, (rec, col)
                elif col in ("status", "firmware_version", "battery_level"):
                    assert row[col] == v, (rec, col)
                else:
                    assert _norm(row[col]) == _norm(f32(v)), (rec, col)


def _record(value, key=b"k", offset=0, topic=D.RULES_TOPIC):
    import datetime as dt
    return (key, value, topic, 0, offset, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))


def test_frame_reasons_and_defaults(spark):
    from vigil import schemas as S
    # made-up records for the test, including deliberately corrupted payloads
    head = b"\x00" + (1201).to_bytes(4, "big")
    rows = [
        _record(None, b"rule-9", 0),
        _record(b"", offset=1),
        _record(b"\x00\x00", offset=2),
        _record(b"\x01" + head[1:] + b"{}", offset=3),
        _record(b"\x00" + (9001).to_bytes(4, "big") + b"{}", offset=4),
        _record(head + b'{"ruleId":"r1","deviceIds":["d1"]', offset=5),
        _record(head + b'{"ruleId":"r1","metricName":"voltage"}', offset=6),
        _record(head + b'{"ruleId":"r1","severity":"INFO "}', offset=7),
        _record(head + b'{"deviceIds":["d1"]}', offset=8),
        _record(head + b'{"ruleId":7}', offset=9),
        _record(head + b'{"ruleId":"r1","thresholdValue":NaN}', offset=10),
        _record(head + b'[{"ruleId":"r1"}]', offset=11),
        _record(head + b'{"ruleId":"r1","isEnabled":"yes"}', offset=12),
    ]
    frame = D.decode_rule_frame(spark.createDataFrame(rows, S.ENVELOPE))
    got = {r.offset: r for r in frame.collect()}
    assert [got[i].reason for i in range(13)] == [
        None, "empty", "no_frame", "no_frame", "unknown_schema", "bad_payload", "bad_payload",
        "bad_payload", "bad_payload", "bad_payload", None, "bad_payload", "bad_payload"]
    assert got[0].is_tombstone and got[0].rule_id == "rule-9"
    nan = got[10]
    assert (nan.device_ids, nan.metric_name, nan.threshold_type, nan.severity, nan.is_enabled) == \
        ([], "UNKNOWN", "UNKNOWN", "UNKNOWN", True)
    assert math.isnan(nan.threshold_value)
    rejects = D.rejects(frame).collect()
    assert sorted(r.offset for r in rejects) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12]
    assert all(not r.is_tombstone for r in D.decoded_rules(frame).collect() if r.offset != 0)
