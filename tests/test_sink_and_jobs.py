"""Keyed alert records, idempotent batch writes, the records job and its counts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from vigil.plans import records_job as RJ
from vigil.session import run_dir
from vigil.sources import records as D
from vigil.sources import tables as T


def test_alert_sink_job_is_idempotent(spark, sf0001):
    once = RJ.alert_sink(spark, sf0001).count()
    again = RJ.alert_sink(spark, sf0001)
    assert again.count() == once == again.select("alert_id").distinct().count()


def test_records_job_counts_add_up(spark, sf001):
    run = RJ.run_records_job(spark, T.telemetry_records(spark, sf001),
                             T.rule_records(spark, sf001), run_dir(spark, "records-test"))
    c = run.counts
    outcomes = sum(v for k, v in c.items() if k.startswith("outcome_"))
    assert c["pairs"] == outcomes
    assert c["outcome_alert"] == spark.read.parquet(run.alerts).count()
    assert sum(c[f"outcome_{o}"] for o in ("unknown_device_type", "unsupported_metric",
                                            "non_finite", "null_threshold",
                                            "unsupported_comparator")) == \
        spark.read.parquet(run.errors).count()
    rejects = spark.read.parquet(run.rejects)
    assert c["telemetry_rejects"] == rejects.where(F.col("topic") == D.TELEMETRY_TOPIC).count()
    assert c["rule_rejects"] == rejects.where(F.col("topic") == D.RULES_TOPIC).count()
    tel = T.telemetry_records(spark, sf001)
    decoded = D.decoded_telemetry(D.decode_telemetry_frame(tel))
    assert c["telemetry_records"] == tel.count()
    assert c["telemetry_dropped"] == (tel.where("value is null").count()
                                      + decoded.where("device_key is null").count())
    assert c["rule_deletes"] == T.rule_records(spark, sf001).where("value is null").count()
    assert 0 < c["readings_matched"] <= decoded.count()
    alerts = spark.read.parquet(run.alerts)
    assert alerts.count() == alerts.select("partition", "offset", "rule_id").distinct().count()
    assert spark.read.parquet(f"{run.sink}/records").count() == alerts.count()
