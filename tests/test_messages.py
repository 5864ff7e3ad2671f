"""Alert message text: thresholds print as Java prints a 32-bit float."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vigil.functions.alerts import float_text, message


def java_float_text(x) -> str:
    """Shortest round-trip digits of a float32 in Java's Float.toString layout."""
    f = np.float32(x)
    if np.isnan(f):
        return "NaN"
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    mantissa, exponent = np.format_float_scientific(f, unique=True, trim="-").split("e")
    exponent = int(exponent)
    negative = mantissa.startswith("-")
    digits = mantissa.lstrip("-").replace(".", "")
    if 1e-3 <= abs(float(f)) < 1e7:
        point = exponent + 1
        if point <= 0:
            text = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
    else:
        text = digits[0] + "." + (digits[1:] or "0") + "E" + str(exponent)
    return ("-" if negative else "") + text


def test_float_text_is_shortest_round_trip(spark):
    rng = np.random.default_rng(7)
    bits = rng.integers(0, 2**32, 20000, dtype=np.uint64).astype(np.uint32).view(np.float32)
    special = np.array([225.0, 807.3, 0.5, 1e7, 9999999.0, 1e-4, 0.001, 3.0653904e11, -0.0,
                        np.nan, np.inf, -np.inf, 1e-45, 3.4028235e38], dtype=np.float32)
    values = np.concatenate([bits, special, (10 ** rng.uniform(-6, 10, 5000)).astype(np.float32)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = df.select(F.col("x").cast("float").alias("f"),
                     float_text(F.col("x")).alias("s")).collect()
    wrong = [(r.f, r.s, java_float_text(r.f)) for r in rows if r.s != java_float_text(r.f)]
    assert not wrong, wrong[:5]


def test_message_layout(spark):
    rows = [("ENERGY_CONSUMED", "GREATER_THAN", 1e7), ("TAMPER", "UNKNOWN", None),
            ("VOLTAGE", "LESS_THAN", float("nan")), (None, "LESS_THAN", 1.0)]
    df = spark.createDataFrame(rows, "metric_name string, threshold_type string, "
                                     "threshold_value float")
    got = [r.m for r in df.select(message().alias("m")).collect()]
    assert got == ["The value of energy consumed is greater than, defined normal threshold 1.0E7",
                   "The value of tamper is unknown, defined normal threshold null",
                   "The value of voltage is less than, defined normal threshold NaN",
                   None]
