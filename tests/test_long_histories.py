"""Joins and rule order over years of history."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from rows import reading, readings_df, rule, rules_df

from vigil.operators import asof
from vigil.operators.bindings import binding_versions
from vigil.operators.changelog import EVENT_ORDER, LOG_ORDER, with_later

DAY = 86_400


def test_blocks_make_up_each_span_once(spark):
    rng = random.Random(4)
    spans = [(first, first + int(10 ** rng.uniform(0, 4.3)) - 1, top)
             for first in (rng.randint(-70_000, 70_000) for _ in range(60)) for top in range(asof.LEVELS)]
    table = spark.createDataFrame(spans, "first long, last long, top int")
    for r in table.selectExpr("*", f"{asof.blocks('first', 'last', 'top')} AS keys").collect():
        days = []
        for key in r["keys"]:
            block, level = divmod(key, 4)
            size = 64 ** level
            assert level <= r["top"]
            days += range(block * size, (block + 1) * size)
        assert sorted(days) == list(range(r["first"], r["last"] + 1))


def test_an_open_version_over_ten_years_takes_tens_of_rows(spark):
    first, last = 20_000, 23_650
    assert spark.range(1).selectExpr(f"size({asof.blocks(f'{first}L', f'{last}L', '1')})").first()[0] < 200


def test_pairs_over_years_equal_a_plain_join(spark):
    rng = random.Random(5)
    changes = [rule(f"r{rng.randint(1, 4)}", ts=rng.randint(0, 3000) * DAY + rng.randint(0, 9), seq=n, devices=["d1", "d2"],
                    tombstone=rng.random() < 0.1) for n in range(80)]
    readings = readings_df(spark, [reading(n, rng.randint(-5, 3100) * DAY, device=rng.choice(["d1", "d2"])) for n in range(300)])
    versions = binding_versions(rules_df(spark, changes)).cache()
    key = ["seq", "rule_id", "change_seq"]
    found = asof.pair_as_of(readings, versions).select(*key).collect()
    plain = readings.join(versions, "device_key").where(
        "valid_from <= record_ts AND (valid_to IS NULL OR record_ts < valid_to)").select(*key).collect()
    assert sorted(found) == sorted(plain) and found


def test_what_comes_later_is_found_across_blocks(spark):
    """One busy rule changes over many days; blocks of the log give the same as one look at all."""
    rng = random.Random(6)
    rows = rules_df(spark, [rule("busy" if n % 3 else f"r{n % 5}", ts=rng.randint(0, 40) * DAY / 2, seq=n * 400_000,
                                 tombstone=n % 7 == 0) for n in range(120)])
    columns = {"next_delete": F.when(F.col("is_tombstone"), F.struct("record_ts", "seq")), "next_time": F.col("record_ts")}
    for order in (EVENT_ORDER, LOG_ORDER):
        found, plain = (with_later(rows, ["rule_id"], order, columns, blockwise).select("seq", *columns).collect()
                        for blockwise in (True, False))
        assert sorted(found, key=lambda r: r.seq) == sorted(plain, key=lambda r: r.seq)


def test_versions_are_repeated_by_the_day_only_where_a_device_has_many(spark):
    readings = spark.sql("SELECT 'a' AS device_key, timestamp'2026-03-01' + make_interval(0, 0, 0, id) AS record_ts FROM range(32)")
    few = spark.sql("SELECT 'a' AS device_key, id AS rule_id, timestamp'2026-01-01' AS valid_from, CAST(null AS timestamp) AS valid_to FROM range(5)")
    many = few.union(spark.sql("SELECT 'b', id, timestamp'2026-03-02', timestamp'2026-03-02 01:00:00' FROM range(5000)"))
    for versions, periods in ((few, 4), (many, 32)):
        keyed, spread = asof.in_blocks(readings, versions, 86_400, "record_ts")
        assert keyed.count() == 32
        assert spread.where("device_key = 'a'").count() == 5 * periods
        assert asof.pair_as_of(readings, versions).count() == 5 * 32
