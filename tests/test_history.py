"""Episodes, effects of rule updates and late-data findings against plain loops."""

from __future__ import annotations

import random
from itertools import groupby

from rows import at, reading, readings_df, rule, rules_df
from vigil.operators.bindings import binding_versions
from vigil.plans import history as H
from vigil.plans import replay as R

HOURS = 3600.0


def made_up_logs(spark, seed=5):
    """Readings and changes over four days, partly late, some of them delivered twice."""
    rng = random.Random(seed)
    late = lambda: -rng.choice([0, 0, 0, 5, 30]) * HOURS
    readings = [reading(i, ts=i * 0.5 * HOURS + late(), device=f"d{i % 2 + 1}",
                        voltage=rng.choice([None, 210.0, 220.0, 230.0, 240.0, float("nan")])) for i in range(200)]
    changes = [rule(f"r{i % 3}", ts=i * 5 * HOURS + late(), seq=i, devices=rng.choice([("d1",), ("d1", "d2")]),
                    threshold=rng.choice([205.0, 215.0, 225.0, 235.0, None]), tombstone=rng.random() < 0.15)
               for i in range(18)]
    return readings_df(spark, readings + readings[50:60]), rules_df(spark, changes + changes[4:6])


def evaluated_rows(frame):
    rows = {(r.seq, r.rule_id): r for r in frame.collect()}
    return sorted(rows.values(), key=lambda r: (r.device_key, r.rule_id, r.change_seq, r.record_ts, r.seq))


def test_episodes_end_at_the_reading_that_clears_them(spark):
    readings, changes = made_up_logs(spark)
    rows, expected = evaluated_rows(R.evaluate(readings, changes)), set()
    for key, group in groupby(rows, key=lambda r: (r.device_key, r.rule_id, r.change_seq)):
        alerts = []
        for r in [*group, None]:
            clears = r is not None and r.outcome == "quiet" and r.voltage is not None
            if alerts and (r is None or clears):
                expected.add((*key, alerts[0].seq, alerts[0].severity, alerts[0].record_ts, alerts[-1].record_ts,
                              r and r.record_ts, len(alerts)))
                alerts = []
            if r is not None and r.outcome == "alert":
                alerts.append(r)
    found = [tuple(r) for r in H.episodes(R.evaluate(readings, changes)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 10
    assert any(e[5].date() != e[6].date() for e in expected)  # some last over midnight


def test_change_impact_judges_readings_under_both_versions(spark):
    readings = readings_df(spark, [reading(i, ts=10 + i, voltage=v) for i, v in enumerate([210.0, 220.0, 230.0, None])])
    changes = rules_df(spark, [rule(ts=0, seq=0, threshold=225.0), rule(ts=5, seq=1, threshold=215.0),
                               rule(ts=100, seq=2, threshold=1.0), rule("r2", ts=0, seq=3)])
    found = {tuple(r) for r in H.change_impact(readings, binding_versions(changes)).collect()}
    assert found == {(1, "r1", 4, 2, 1, 1, 0), (2, "r1", 0, 0, 0, 0, 0)}


def test_reconciliation_finds_what_late_rows_changed(spark):
    readings, changes = made_up_logs(spark, seed=9)
    fired = lambda frame: {(r.seq, r.rule_id): r.change_seq for r in frame.collect() if r.outcome == "alert"}
    due, live = fired(R.evaluate(readings, changes)), {}
    latest, log = {}, {r.seq: r for r in changes.collect()}
    for name, frame in (("readings", readings), ("changes", changes)):
        top = None
        for r in sorted({r.seq: r for r in frame.collect()}.values(), key=lambda r: r.seq):
            top = r.record_ts if top is None else max(top, r.record_ts)
            latest[name, r.seq] = top
    for r in {r.seq: r for r in readings.collect()}.values():
        bound = {}
        for seq in sorted(s for s in log if latest["changes", s] <= latest["readings", r.seq]):
            if log[seq].is_tombstone:
                bound.pop(log[seq].rule_id, None)
            elif r.device_key in log[seq].device_ids:
                bound[log[seq].rule_id] = log[seq]
        for rule_id, change in bound.items():
            if r.voltage is not None and change.threshold_value is not None and r.voltage > change.threshold_value:
                live[r.seq, rule_id] = change.seq
    expected = {(*k, due.get(k), live.get(k)) for k in due.keys() | live.keys() if due.get(k) != live.get(k)}
    found = H.reconciliation(readings, changes).collect()
    assert {(r.seq, r.rule_id, r.due_change_seq, r.live_change_seq) for r in found} == expected
    assert {r.finding for r in found} == {"missed", "false_alarm", "other_version"}
