"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly.

A fingerprint is the bitwise majority over the hashes of a text's word shingles. Two
documents are linked if their fingerprints differ in at most ``radius`` bits. Distinct
fingerprints are compared in tiles with exclusive-or and bit counts; tiles lie in order
of their fingerprints' population counts, and two tiles whose counts are further apart
than the radius are never paired. To keep the work near the size of the input, tiles are
drawn within blocks: with one bit segment more than the radius, two linked fingerprints
agree on a whole segment, so no link is missed.

Null and blank texts get fingerprint zero and are linked with each other. Copies share a
fingerprint and meet as one. An empty table gives an empty result. Columns other than
the id and text are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import compare_pairs, components, joined_labels, tile_pairs
from vigil.llm.storage import settled

HASH_SEED = 42
VOTES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint as an unsigned number; bytes.split() splits at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    first, last = starts[:max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b], HASH_SEED) for a, b in zip(first, last)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="uint64").astype("int64")

    return docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text).alias("fingerprint"))


def fingerprint_links(prints: DataFrame, radius: int, segments: int | None = None) -> DataFrame:
    """Links (a, b) that join all items of ``prints`` (item, fingerprint) within ``radius`` bits.

    Fingerprints must be distinct. Of a group in which all are near, only enough links
    to hold it together are returned. More ``segments`` than radius + 1 give smaller
    blocks for more copies of each row, which pays beyond some hundred million rows.
    """
    segments = segments or radius + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in kept)
             for kept in combinations(range(segments), segments - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    rows = prints.select("item", "fingerprint", F.bit_count("fingerprint").alias("level"), F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("level", kind="stable")
        prints_, levels = pair["fingerprint"].to_numpy().view(np.uint64), pair["level"].to_numpy()
        side = pair["side"].to_numpy()
        rows_ = np.flatnonzero(side == 0)
        others = np.flatnonzero(side == 1) if side.any() else rows_
        label = np.arange(len(pair))
        for at in range(0, len(rows_), 512):
            part = rows_[at:at + 512]
            low, high = np.searchsorted(levels[others], [levels[part[0]] - radius, levels[part[-1]] + radius + 1])
            near = np.bitwise_count(prints_[part, None] ^ prints_[None, others[low:high]]) <= radius
            if near.sum() > (0 if side.any() else len(part)):
                joined_labels(near, part, others[low:high], label)
        items = pair["item"].to_numpy()
        moved = label != np.arange(len(pair))
        return pd.DataFrame({"a": items[moved], "b": items[label[moved]]})

    return compare_pairs(tile_pairs(rows, reach=radius), compare, "a long, b long")


def near_duplicates(docs: DataFrame, radius: int = 4, shingle: int = 4, segments: int | None = None) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id each document is linked to,
    directly or through others, itself included."""
    prints = settled(fingerprints(docs, shingle), "fingerprints")
    distinct = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("item")), "distinct-prints")
    joined = components(fingerprint_links(distinct, radius, segments))
    groups = distinct.join(joined.toDF("item", "component"), "item", "left").select(
        "fingerprint", F.coalesce("component", "item").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
