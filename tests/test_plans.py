"""Plan checks: the batch alert path stays JVM-side, joins on keys, and prunes scans."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rows import reading, readings_df, rule, rules_df
from vigil.operators.bindings import binding_versions
from vigil.plans import queries as Q
from vigil.plans import replay as R
from vigil.sources import tables as T


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_path_has_no_python_and_no_nested_loops(spark, sf001):
    df = Q.replay_alerts(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                "CartesianProduct"):
        assert bad not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    ts = F.col("record_ts")
    week = T.readings(spark, sf001).where((ts >= F.lit(Q.RANGE_START).cast("timestamp"))
                                          & (ts < F.lit(Q.RANGE_END).cast("timestamp")))
    df = R.alert_rows(R.evaluate(week, T.rule_changes(spark, sf001)))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(record_ts), GreaterThanOrEqual(record_ts" in formatted
    readings_schema = [line for line in formatted.splitlines()
                       if "ReadSchema" in line and "device_type" in line]
    assert readings_schema and all("firmware_version" not in s and "status" not in s
                                   for s in readings_schema)


def test_type_filter_reaches_the_scan(spark, sf001):
    formatted = Q.energy_meter_alerts(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(device_type,EnergyMeter)" in formatted


def test_pairs_are_folded_where_the_join_left_them(spark):
    readings, changes = readings_df(spark, [reading(1)]), rules_df(spark, [rule()])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (R.pair_rows, R.outcome_rows, R.error_rows):
            text = plan_text(rows(R.evaluate(readings, changes)))
            assert "SortMergeJoin [device_key" in text
            assert not re.search(r"hashpartitioning\(seq#\d+L?, device_key", text)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rule_versions_are_worked_out_once(spark):
    readings, changes = readings_df(spark, [reading(1)]), rules_df(spark, [rule()])
    windows = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    assert windows(R.evaluate(readings, changes)) == windows(binding_versions(changes)) > 0


def test_redelivered_rule_changes_are_dropped_once(spark):
    """Repeats make no difference to what comes later, so only the versions themselves need them gone."""
    plan = binding_versions(rules_df(spark, [rule()]))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[seq#\d+L?\]", plan)) == 1
