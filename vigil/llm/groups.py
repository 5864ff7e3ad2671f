"""Comparing rows within groups of any size, and joining links to components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import settled

PAIR = ["key", "left_tile", "right_tile"]


def tile_pairs(rows: DataFrame, reach: int = 0, tile_rows: int = 2048) -> DataFrame:
    """Seat ``rows`` (key, item, level, ...) so that any two rows of a key meet once.

    A key with more than ``tile_rows`` rows is split into tiles in order of ``level``,
    and every two tiles of it whose levels come within ``reach`` become a pair; a row
    is repeated for each pair its tile is in. Small keys are one tile. ``side`` tells
    the two tiles of a pair apart, and is 0 throughout where a tile meets itself.
    """
    in_key = Window.partitionBy("key")
    spans = settled(
        rows.groupBy("key", "level").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(in_key))
        .withColumn("before", F.sum("n").over(
            in_key.orderBy("level").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
        .where(F.col("total") > tile_rows).drop("total"), "tile-spans")
    tile = lambda nth: F.floor(nth / tile_rows).cast("int")
    tiles = (spans.select("key", "level", F.explode(F.sequence(
                tile(F.col("before")), tile(F.col("before") + F.col("n") - 1))).alias("tile"))
             .groupBy("key", "tile").agg(F.min("level").alias("low"), F.max("level").alias("high")))
    left = tiles.select("key", F.col("tile").alias("left_tile"), "high")
    right = tiles.select("key", F.col("tile").alias("right_tile"), "low")
    pairs = left.join(right, "key").where(
        "left_tile <= right_tile AND low - high <= " + str(int(reach))).select(*PAIR)
    seats = (pairs.withColumn("tile", F.col("left_tile")).withColumn("side", F.lit(0))
             .unionByName(pairs.where("left_tile < right_tile").withColumn("tile", F.col("right_tile"))
                          .withColumn("side", F.lit(1))))
    nth = F.col("before") + F.pmod(F.xxhash64("item"), F.col("n"))
    placed = rows.join(spans, ["key", "level"], "left").withColumn("tile", tile(nth)).drop("before", "n")
    return placed.join(seats, ["key", "tile"], "left").drop("tile").fillna(
        0, ["left_tile", "right_tile", "side"])


def compare_pairs(seated: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """``compare`` applied to the rows of each pair of tiles; a task holds one pair at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = batch[PAIR].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            held = batch.iloc[starts[-1]:]
            found = [compare(batch.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:]) if b > a + 1]
            if found:
                yield pd.concat(found, ignore_index=True)
        if held is not None and len(held) > 1:
            yield compare(held)

    return seated.repartition(*PAIR).sortWithinPartitions(*PAIR).mapInPandas(run, schema)


def joined_labels(near: np.ndarray, rows: np.ndarray, columns: np.ndarray, label: np.ndarray) -> None:
    """Give rows and columns that ``near`` links one label, in place.

    Leaves at most one edge a row to report, where listing the links would take one
    for every two rows of a group of copies."""
    for i in np.flatnonzero(near.any(axis=1)):
        mine = np.unique(np.append(label[columns[near[i]]], label[rows[i]]))
        if mine.size > 1:
            label[np.isin(label, mine)] = mine[0]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each step moves every node to the neighbour, or itself, that comes first in a fresh
    random order and keeps the links between the nodes that are left, which shrinks the
    graph by a constant factor whatever its shape. Links and moves are written out at
    every step; the driver only learns whether links are left.
    """
    edges = settled(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                                F.greatest("a", "b").alias("b")).distinct(), "links")
    labels, step = None, 0
    while not edges.isEmpty():
        step += 1
        order = lambda node: F.xxhash64(F.lit(step), node)
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
        moves = settled(
            both.groupBy("node").agg(F.min_by("other", order(F.col("other"))).alias("first"))
            .select("node", F.when(order(F.col("first")) < order(F.col("node")), F.col("first"))
                    .otherwise(F.col("node")).alias("to")), "moves")
        edges = settled(
            edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
            .where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"),
                                          F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        labels = moves if labels is None else labels.join(
            moves.toDF("to", "next"), "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    if labels is None:
        return edges.toDF("node", "component")
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return settled(labels.join(smallest, "to").select("node", "component"), "components")
