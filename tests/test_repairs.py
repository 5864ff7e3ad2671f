"""Typed decoding, sink reruns, tied rule changes and sessions made elsewhere."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import  rule

from vigil import schemas as S
from vigil.plans import queries as Q
from vigil.plans import records_job as RJ
from vigil.session import run_dir
from vigil.sources import records as D
from vigil.sources import tables as T

# Made-up payloads; some are deliberately malformed.
TELEMETRY = [
    ('{"deviceId": "d1", "voltage": 230.5}', None),
    ('\n {"deviceId": "d1", "voltage": NaN}\t\n', None),
    ('{"deviceId": "d1", "voltage": null, "extra": {"a": [1]}}', None),
    ('{"deviceId": 7, "voltage": 230.5}', "bad_payload"),
    ('{"deviceId": {"id": "d1"}}', "bad_payload"),
    ('{"deviceId": "d1", "status": 3}', "bad_payload"),
    ('{"deviceId": "d1", "voltage": "NaN"}', "bad_payload"),
    ('{"deviceId": "d1"} {"deviceId": "d2"}', "bad_payload"),
    ('{"deviceId": "d1"}, {"deviceId": "d2"}', "bad_payload"),
    ('["d1"]', "bad_payload"),
]
RULES = [
    ('{"ruleId": "r1", "deviceIds": ["d1"], "thresholdValue": 5}', None),
    ('{"ruleId": "r1", "deviceIds": []}', None),
    ('{"ruleId": "r1", "deviceIds": [1, 2]}', "bad_payload"),
    ('{"ruleId": 5, "nested": {"ruleId": "r1"}}', "bad_payload"),
    ('{"ruleId": "r1", "isEnabled": "true"}', "bad_payload"),
]


def records(spark, schema_id: int, payloads: list[str], topic: str):
    frame = b"\0" + schema_id.to_bytes(4, "big")
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(bytearray(b"k"), bytearray(frame + p.encode()), topic, 0, i, now)
                                  for i, p in enumerate(payloads)], S.ENVELOPE)


@pytest.mark.parametrize("cases,schema_id,topic,decode", [
    (TELEMETRY, 1102, D.TELEMETRY_TOPIC, D.decode_telemetry_frame),
    (RULES, 1201, D.RULES_TOPIC, D.decode_rule_frame)])
def test_fields_of_the_wrong_type_are_rejected(spark, cases, schema_id, topic, decode):
    frame = decode(records(spark, schema_id, [p for p, _ in cases], topic))
    assert {r.offset: r.reason for r in frame.collect()} == {i: reason for i, (_, reason) in enumerate(cases)}


def test_sink_holds_alerts_of_rows_added_since(spark, sf0001):
    folder = run_dir(spark, "growing-input")
    readings = T.readings(spark, sf0001)
    T.rule_changes(spark, sf0001).write.parquet(f"{folder}/rule_changes.parquet")
    readings.where(F.col("seq") % 2 == 0).write.parquet(f"{folder}/readings.parquet")
    some = RJ.alert_sink(spark, folder).count()
    readings.where(F.col("seq") % 2 == 1).write.mode("append").parquet(f"{folder}/readings.parquet")
    written = RJ.alert_sink(spark, folder)
    assert some < written.count() == written.select("alert_id").distinct().count() == Q.alerts_as_of(spark, folder).count()


def test_points_in_time_are_utc_in_any_session(spark, sf0001):
    expected = {tuple(r) for r in Q.rules_in_force_at(spark, sf0001).select("device_key", "rule_id", "change_seq").collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = Q.rules_in_force_at(spark, sf0001).select("device_key", "rule_id", "change_seq").collect()
        days = {r.day for r in Q.alerts_daily_summary(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {tuple(r) for r in found} == expected
    summary = Q.alerts_daily_summary(spark, sf0001).collect()
    assert days == {r.day for r in summary}
    assert sum(r.alerts for r in summary) == Q.alerts_as_of(spark, sf0001).count()


def test_hot_device_can_be_split_before_alerts_are_folded(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Q.alerts_current_rules(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.index("HashAggregate") < plan.index("REPARTITION_BY_COL") < plan.index("SortMergeJoin")


def test_coverage_counts_every_device_once(spark, sf0001):
    rows = Q.monitoring_coverage(spark, sf0001).collect()
    assert len({r.device_key for r in rows}) == len(rows)
    assert sum(r.active_rules for r in rows) == Q.active_rule_bindings(spark, sf0001).count()
    assert all(0 <= r.checkable_rules <= r.active_rules for r in rows)
    readings = T.readings(spark, sf0001).where("device_key IS NOT NULL").select("seq").distinct().count()
    assert sum(r.readings for r in rows) == readings
