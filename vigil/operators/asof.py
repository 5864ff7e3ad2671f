"""Joins of readings to rule versions.

pair_as_of: each reading with every version in force on its device at its
record_ts (valid_from <= record_ts < valid_to). Spark has no interval join, so time
is cut into periods, and periods into blocks of 64, blocks of 64 such blocks and so
on. A version's span is made up of the fewest blocks: an open version over ten
years takes tens of rows. A reading looks in the one block of each size that holds
its period; replays of up to 64 periods have no larger blocks, so each reading stays
one row. The equi-join on (device_key, block) then filters on the span.

A period is a day where a device has many versions, so that its candidates per reading
are those overlapping one day rather than its whole history. Where all devices have few,
periods are longer, up to a quarter of the replay, since each version is repeated for every
period it lasts. A hot device's readings are spread over blocks, which AQE's skew-join
splitting divides further. Spans are clipped to the readings' own time range, taken
by a scalar subquery over the same plan.

pair_snapshot: each reading with every version of one fixed snapshot, whatever
its time; a plain equi-join on device_key.

Redelivered readings are not removed here: copies are identical, so consumers
drop repeated (reading, rule) pairs on the much smaller outputs they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400
BLOCK_BITS = 6  # a block holds 64 of the next smaller size
LEVELS = 3
FEW_VERSIONS = 64  # of one device, to be looked through for each reading
FEWEST_PERIODS = 4


def block_key(day: str, level: int | str) -> str:
    """SQL for the number of the block of size ``level`` that holds ``day``."""
    return f"(shiftright({day}, {BLOCK_BITS} * {level}) * 4 + {level})"


def blocks(first: str, last: str, top: str) -> str:
    """SQL for the fewest blocks, none larger than size ``top``, that make up the days from
    ``first`` to ``last``: within each size those that no larger block covers."""
    none = "CAST(array() AS array<bigint>)"

    def run(start: str, end: str, level: int) -> str:
        return f"IF({start} <= {end}, sequence(({start}) * 4 + {level}, ({end}) * 4 + {level}, 4L), {none})"

    # whole blocks of a size, from the first that starts in the span to the last that ends in it
    inside = [(f"(-shiftright(-{first}, {BLOCK_BITS * n}))", f"(shiftright({last} + 1, {BLOCK_BITS * n}) - 1)")
              for n in range(LEVELS)]
    found = []
    for level, (start, end) in enumerate(inside):
        own = run(start, end, level)
        if level + 1 < LEVELS:
            low, high = (f"{edge} * {1 << BLOCK_BITS}" for edge in (inside[level + 1][0], f"({inside[level + 1][1]} + 1)"))
            own = (f"IF({top} > {level} AND {low} < {high}, "
                   f"concat({run(start, f'{low} - 1', level)}, {run(high, end, level)}), {own})")
        found.append(f"IF({top} >= {level}, {own}, {none})")
    return f"concat({', '.join(found)})"


def in_blocks(readings: DataFrame, versions: DataFrame, bucket_seconds: int, at: str,
              listed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``_block``: a reading's are those that hold its time, a version's those it is made up of."""
    width = bucket_seconds * 1_000_000
    keyed = readings.where(F.col("device_key").isNotNull())
    # one column, so that the subquery stands once in each side's plan
    span = keyed.select(F.expr(f"struct(floor(unix_micros(min({at})) / {width}) AS first,"
                               f" floor(unix_micros(max({at})) / {width}) AS last)").alias("s")).scalar()
    most = (versions if listed is None else listed).groupBy("device_key").agg(F.count(F.lit(1)).alias("n")).select(F.max("n")).scalar()
    days = "(_span.last - _span.first + 1)"
    length = f"greatest(1, least({days} div {FEWEST_PERIODS}, {days} * {FEW_VERSIONS} div _most))"

    def timed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_span": span, "_most": most}).selectExpr("*", f"{length} AS _length")

    period = lambda day: f"(({day} - _span.first) div _length)"
    last = period("_span.last")
    top = " + ".join(f"int({last} >= {1 << BLOCK_BITS * n})" for n in range(1, LEVELS))
    keyed = timed(keyed).selectExpr("*", f"explode(sequence(0, {top})) AS _level").selectExpr(
        *readings.columns, f"{block_key(period(f'floor(unix_micros({at}) / {width})'), '_level')} AS _block")

    spread = timed(versions).selectExpr(
        "*", f"greatest(floor(unix_micros(valid_from) / {width}), _span.first) AS _from",
        f"least(floor((unix_micros(valid_to) - 1) / {width}), _span.last) AS _to").where("_from <= _to").selectExpr(
        "*", f"{period('_from')} AS _first", f"{period('_to')} AS _last", f"{top} AS _top").selectExpr(
        *versions.columns, f"explode({blocks('_first', '_last', '_top')}) AS _block")
    return keyed, spread


def pair_as_of(readings: DataFrame, versions: DataFrame,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, at: str = "record_ts",
               listed: DataFrame | None = None) -> DataFrame:
    """Readings (with device_key and record_ts) joined to versions in force at record_ts,
    or at another timestamp column of the readings.

    Readings with a null device_key match nothing and are dropped first. ``bucket_seconds``
    is the length of a day, the shortest period. How many versions a device has is judged by
    ``listed``, one row with a device_key for each, if that is quicker to work out.

    A reading meets a version in one ``_block`` only, which stays in the result: rows that
    repeat are in the same one, so they can be folded where the join left them.
    """
    keyed, spread = in_blocks(readings, versions, bucket_seconds, at, listed)
    return keyed.join(spread, ["device_key", "_block"]).where(
        f"valid_from <= {at} AND (valid_to IS NULL OR {at} < valid_to)")


def pair_snapshot(readings: DataFrame, snapshot: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Readings joined to every snapshot version of their device, whatever the time.

    ``also`` names further columns that both sides must agree in."""
    return readings.where(F.col("device_key").isNotNull()).join(snapshot, ["device_key", *also])
