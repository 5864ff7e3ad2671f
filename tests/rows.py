"""Builders of made-up readings and rule changes for the tests."""

from __future__ import annotations

import datetime as dt

from vigil import schemas as S

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after the fixed test origin (UTC)."""
    return T0 + dt.timedelta(seconds=seconds)


def naive(value: dt.datetime) -> dt.datetime:
    """The form Spark returns a timestamp in: naive, in the (UTC) local zone."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def rule(rule_id="r1", ts=0.0, seq=0, devices=("d1", "d2", "d3"), metric="VOLTAGE",
         comparator="GREATER_THAN", threshold=225.0, severity="CRITICAL", enabled=True,
         tombstone=False) -> dict:
    """One row of the rule changelog; a tombstone carries only id, time and seq."""
    if tombstone:
        return dict(rule_id=rule_id, record_ts=at(ts), seq=seq, is_tombstone=True,
                    device_ids=None, metric_name=None, threshold_type=None,
                    threshold_value=None, severity=None, is_enabled=None)
    return dict(rule_id=rule_id, record_ts=at(ts), seq=seq, is_tombstone=False,
                device_ids=list(devices) if devices is not None else None, metric_name=metric,
                threshold_type=comparator, threshold_value=threshold, severity=severity,
                is_enabled=enabled)


def reading(seq, ts=1.0, device="d1", device_type="EnergyMeter", device_id=None, **measures):
    row = {f.name: None for f in S.READINGS.fields}
    row.update(device_key=device, device_id=device if device_id is None else device_id,
               record_ts=at(ts), seq=seq, device_type=device_type, **measures)
    return row


def rules_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in S.RULE_CHANGES.fields) for r in rows],
                                 S.RULE_CHANGES)


def readings_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in S.READINGS.fields) for r in rows],
                                 S.READINGS)
