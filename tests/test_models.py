"""Spark results against small record-by-record models written here in Python."""

from __future__ import annotations

import numpy as np
from rows import at, reading, readings_df, rule, rules_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil import schemas as S
from vigil.functions.catalogue import BUILTIN, Measure, Tamper, TimeOut
from vigil.plans import replay as R

TYPES = list(BUILTIN.checks)


def test_all_84_type_metric_pairs(spark):
    """Every built-in type against every metric, compared with the catalogue as data."""
    devices = [f"dev-{t}" for t in TYPES]
    measures = {c: 50.0 for c in S.FLOAT_MEASURES}
    readings = [reading(i, 10, device=d, device_type=t, battery_level=50,
                        last_opened=at(100), **measures) for i, (d, t) in enumerate(zip(devices, TYPES))]
    rules = [rule(f"rule-{m}", seq=j, devices=devices, metric=m, threshold=10.0)
             for j, m in enumerate(S.METRIC_NAMES)]
    got = {(r.seq, r.rule_id): (r.outcome, r.checked_value) for r in R.outcome_rows(
        R.evaluate(readings_df(spark, readings), rules_df(spark, rules))).collect()}
    assert len(got) == 84
    for i, t in enumerate(TYPES):
        for m in S.METRIC_NAMES:
            check = BUILTIN.checks[t].get(m)
            if check is None:
                want = ("quiet" if t in BUILTIN.silent_types else "unsupported_metric", None)
            elif isinstance(check, Tamper):
                want = ("alert", None)
            elif isinstance(check, TimeOut):
                want = ("alert", float(np.float32(int(at(100).timestamp() * 1000))))
            else:
                assert isinstance(check, Measure)
                want = ("alert", 50.0)
            assert got[(i, f"rule-{m}")] == want, (t, m)


# --- rule history models ---------------------------------------------------------------

DEVICES = ["a", "b", "c"]


@st.composite
def histories(draw):
    n = draw(st.integers(1, 9))
    changes = []
    for seq in range(n):
        rule_id = draw(st.sampled_from(["r1", "r2"]))
        ts = draw(st.integers(0, 6))
        if draw(st.integers(0, 5)) == 0:
            changes.append(rule(rule_id, ts=ts, seq=seq, tombstone=True))
        else:
            devices = draw(st.lists(st.sampled_from(DEVICES), max_size=3))
            changes.append(rule(rule_id, ts=ts, seq=seq, devices=devices,
                                threshold=float(draw(st.integers(0, 3))),
                                enabled=draw(st.sampled_from([True, True, False, None]))))
    if changes and draw(st.booleans()):
        changes.append(dict(changes[draw(st.integers(0, len(changes) - 1))]))  # redelivery
    readings = [reading(100 + k, ts=draw(st.integers(0, 7)), device=draw(st.sampled_from(DEVICES)),
                        voltage=2.5) for k in range(draw(st.integers(1, 6)))]
    return changes, readings


def _apply(state, change, scope):
    """One change on a {(device, rule): seq} state, in place."""
    r = change["rule_id"]
    if change["is_tombstone"]:
        for key in [k for k in state if k[1] == r]:
            del state[key]
        return
    listed = set(d for d in (change["device_ids"] or []) if d is not None)
    if scope == "replace":
        for key in [k for k in state if k[1] == r and k[0] not in listed]:
            del state[key]
    for d in listed:
        if change["is_enabled"] is False:
            state.pop((d, r), None)
        else:
            state[(d, r)] = change["seq"]


def model_pairs(changes, readings, order="event", scope="listed"):
    unique = {c["seq"]: c for c in changes}.values()
    pairs = set()
    for rd in {r["seq"]: r for r in readings}.values():
        t = rd["record_ts"]
        visible = [c for c in unique if c["record_ts"] <= t]
        key = (lambda c: (c["record_ts"], c["seq"])) if order == "event" else (lambda c: c["seq"])
        state = {}
        for c in sorted(visible, key=key):
            _apply(state, c, scope)
        pairs |= {(rd["seq"], r, s) for (d, r), s in state.items() if d == rd["device_key"]}
    return pairs


def spark_pairs(spark, changes, readings, **options):
    evaluated = R.evaluate(readings_df(spark, readings), rules_df(spark, changes),
                           R.ReplayOptions(**options))
    return {(r.seq, r.rule_id, r.change_seq) for r in R.pair_rows(evaluated).collect()}


SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(histories())
def test_as_of_pairs_match_state_machine(spark, history):
    changes, readings = history
    assert spark_pairs(spark, changes, readings) == model_pairs(changes, readings)


@SETTINGS
@given(histories())
def test_log_order_pairs_match_state_machine(spark, history):
    changes, readings = history
    assert spark_pairs(spark, changes, readings, order="log") == \
        model_pairs(changes, readings, order="log")


@SETTINGS
@given(histories())
def test_replace_scope_pairs_match_state_machine(spark, history):
    changes, readings = history
    assert spark_pairs(spark, changes, readings, scope="replace") == \
        model_pairs(changes, readings, scope="replace")


# --- changelog operators against the same state machine -----------------------------

def model_audit(changes):
    """(seq, device, action) effects of applying the changes in (record_ts, seq) order."""
    unique = sorted({c["seq"]: c for c in changes}.values(), key=lambda c: (c["record_ts"], c["seq"]))
    state, effects, listed_since_delete = {}, set(), {}
    deletes = set()
    for c in unique:
        r = c["rule_id"]
        if c["is_tombstone"]:
            effects.add((c["seq"], None, "tombstone"))
            for (d, rr) in [k for k in state if k[1] == r]:
                effects.add((c["seq"], d, "removed"))
                del state[(d, rr)]
            for d in listed_since_delete.pop(r, set()):
                deletes.add((c["seq"], d, r))
            continue
        for d in dict.fromkeys(x for x in (c["device_ids"] or []) if x is not None):
            listed_since_delete.setdefault(r, set()).add(d)
            if (d, r) in state:
                effects.add((c["seq"], d, "removed"))
                del state[(d, r)]
            if c["is_enabled"] is not False:
                effects.add((c["seq"], d, "added"))
                state[(d, r)] = c["seq"]
    return effects, deletes


def model_upsert(changes):
    best = {}
    for c in {c["seq"]: c for c in changes}.values():
        if c["is_tombstone"]:
            continue
        for d in set(x for x in (c["device_ids"] or []) if x is not None):
            key = (d, c["rule_id"])
            if key not in best or (c["record_ts"], c["seq"]) > best[key]:
                best[key] = (c["record_ts"], c["seq"])
    return {(d, r, s) for (d, r), (_, s) in best.items()}


@SETTINGS
@given(histories())
def test_changelog_operators_match_state_machine(spark, history):
    from vigil.operators import changelog as C
    changes, _ = history
    df = rules_df(spark, changes)
    effects, deletes = model_audit(changes)
    got = {(r.seq, r.device_key, r.action) for r in C.rule_change_audit(df).collect()}
    assert got == effects
    got = {(r.tomb_seq, r.device_key, r.rule_id) for r in C.rule_delete(df).collect()}
    assert got == deletes
    got = {(r.device_key, r.rule_id, r.seq) for r in C.rule_upsert(df).collect()}
    assert got == model_upsert(changes)
