"""Near-duplicate vectors by a pivot-permutation index, verified by exact cosine.

Reference points (pivots) are vectors of a sample that lie far apart, so that a large group
of near vectors gets few of them and its members agree on which are nearest. Every vector is described by its
nearest pivots and entered in an inverted list for every two of them, so vectors that
share two pivots or more meet; they are compared only in the list of their first two, and
linked if their cosine in double precision reaches the threshold. Pivots grow in number
with the table, which keeps the lists short. Vectors of different lengths have pivots of
their own and link with their like only. Equal vectors are compared once and counted as often as they occur.

Vectors that are null, zero or hold null or non-finite components link with nothing. An empty table gives an empty result. Columns
other than the id and vector are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import compare_pairs, components, joined_labels, tile_pairs
from vigil.llm.storage import settled

SAMPLED = 8


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very small components would vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_apart(points: np.ndarray, most: int, least: int, closest: float) -> np.ndarray:
    """At most ``most`` of the unit vectors ``points``, each the farthest from those before it.

    Ends after ``least`` once every point has a cosine of ``closest`` or more to a chosen one."""
    chosen, nearness = [0], points @ points[0]
    nearness[0] = np.inf
    while len(chosen) < min(most, len(points)):
        farthest = int(nearness.argmin())
        if nearness[farthest] >= closest and len(chosen) >= least or nearness[farthest] == np.inf:
            break
        chosen.append(farthest)
        nearness = np.maximum(nearness, points @ points[farthest])
        nearness[farthest] = np.inf
    return points[chosen]


def reference_points(vectors: DataFrame, cosine: float, density: float, nearest: int) -> dict[int, np.ndarray]:
    """Pivots for each length of ``vectors`` (item, vector) that occurs more than once.

    Their number grows with the square root of that of the vectors, and that of their pairs
    with the vectors, so lists of pairs stay about as long. The driver holds a sample of
    SAMPLED vectors for each pivot."""
    counts = vectors.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect()
    points = {}
    for size, count in counts:
        pivots = max(4 * nearest, math.ceil(density * math.sqrt(count)))
        sample = vectors.where(F.size("vector") == size).orderBy(F.xxhash64("item"), "item").limit(
            SAMPLED * pivots).select("vector").toPandas()
        # within twice the angle of a link, another pivot would only split a group
        points[size] = spread_apart(unit(sample["vector"]), pivots, 4 * nearest, 2 * cosine**2 - 1)
    return points


def pair_keys(batch: pd.Series, points: dict[int, np.ndarray], nearest: int) -> tuple[list, list]:
    """The nearest pivots of each vector, sorted by number, and a key for every two of them.

    A key holds the vector's length and both numbers. With a single pivot it pairs with itself."""
    orders, keys = [None] * len(batch), [None] * len(batch)
    sizes = batch.map(len).to_numpy()
    for size in np.unique(sizes):
        rows, pivots = np.flatnonzero(sizes == size), points[int(size)]
        order = np.sort(np.argsort(-(unit(batch.iloc[rows]) @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)
        low, high = np.triu_indices(order.shape[1], 1) if order.shape[1] > 1 else ([0], [0])
        own = int(size) << 40 | order[:, low] << 20 | order[:, high]
        for row, pivot_numbers, key in zip(rows, order.astype(np.int32), own):
            orders[row], keys[row] = pivot_numbers, key
    return orders, keys


def pivot_links(vectors: DataFrame, cosine: float = 0.95, density: float = 2.5, nearest: int = 6) -> DataFrame:
    """(item, n_links, other): links found for distinct ``vectors`` (item, vector, copies).

    ``n_links`` sums over rows to the number of vectors linked to the item; ``other`` joins
    it to its group. There are ``density`` pivots for each unit of the square root of the
    number of vectors, and a vector is listed under every two of its ``nearest``.
    """
    points = reference_points(vectors, cosine, density, nearest)

    @F.pandas_udf("pivots array<int>, keys array<long>")
    def described(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("pivots", "keys"), pair_keys(batch, points, nearest))))

    listed = vectors.where(F.size("vector").isin(list(points))).withColumn("place", described("vector")).select(
        F.explode("place.keys").alias("key"), "item", "vector", "copies", "place.pivots", F.lit(0).alias("level"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        key, side = int(pair["key"].iloc[0]), pair["side"].to_numpy()
        low, high = key >> 20 & 0xFFFFF, key & 0xFFFFF
        rows = np.flatnonzero(side == 0)
        others = np.flatnonzero(side == 1) if side.any() else rows
        # two vectors are compared where their first two common pivots meet, so no other may come before
        numbers = np.stack(pair["pivots"].to_list())
        earlier = (numbers < high) & (numbers != low)
        columns, at = np.unique(numbers[earlier], return_inverse=True)
        has = np.zeros((len(pair), len(columns)), dtype=np.float32)
        has[np.nonzero(earlier)[0], at] = 1
        units, copies = unit(pair["vector"]), pair["copies"].to_numpy()
        links, label = np.zeros(len(pair), dtype=np.int64), np.arange(len(pair))
        for start in range(0, len(rows), 512):
            part = rows[start:start + 512]
            near = units[part] @ units[others].T >= cosine
            near &= has[part] @ has[others].T == 0
            near &= part[:, None] != others[None, :]
            links[part] += near @ copies[others]
            if side.any():
                links[others] += copies[part] @ near
            joined_labels(near, part, others, label)
        items, kept = pair["item"].to_numpy(), links > 0
        return pd.DataFrame({"item": items[kept], "n_links": links[kept], "other": items[label[kept]]})

    return compare_pairs(tile_pairs(listed), compare, "item long, n_links long, other long")


def near_vectors(table: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding",
                 **index) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector; ``kept`` marks one of each group."""
    whole = F.col("vector")
    sound = (F.size(whole) > 0) & F.forall(whole, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(whole, lambda x: x != 0)
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
    groups = rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies"))
    groups = settled(groups, "distinct-vectors")
    links = settled(pivot_links(groups, cosine, **index), "vector-links")
    joined = components(links.select(F.col("item").alias("a"), F.col("other").alias("b")))
    known = (groups.join(links.groupBy("item").agg(F.sum("n_links").alias("n_links")), "item", "left")
             .join(joined.toDF("item", "component"), "item", "left")
             .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "item").alias("component_id")))
    found = rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
