"""Vector best-fit packing of tokenised documents into training sequences.

A sequence has room in three dimensions: tokens, documents and attention cost
(the sum of squared piece lengths). Pieces are placed longest first; each goes to
the open sequence that has room in every dimension and the best score, either the
smallest weighted norm of what would remain or the largest weighted dot product of
room and need. All three needs follow from a piece's length, so the plan is made
on counts per length: a table no longer than the token capacity, whatever the
number of documents. Pieces then look up their places by their rank in their length.

Null texts count as empty. A document has at least its end token, so every document
gets a piece and none is dropped. Repeated rows are packed as often as they occur.
An empty table gives an empty result. Columns other than the id and text are ignored.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import settled

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 2
RANKED_TOGETHER = 50_000


@dataclass(frozen=True)
class Capacity:
    """Room of one sequence. By default only the tokens bind, which gives the fewest
    sequences; a lower document count or attention cost limits mixing."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.attention or self.tokens**2], dtype=np.int64)


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, capacity: Capacity, ranks_path: str | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as runs of token ids.

    Only documents longer than a sequence are cut; the first piece takes what doesn't
    fill a whole sequence."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    limit = capacity.tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(path).encode_to_numpy
        for batch in batches:
            rows = []
            for key, value in zip(batch["id"], batch["text"]):
                ids = np.append(encode(value or "", allowed_special="all"), END_ID).astype("<u4")
                total = len(ids)
                start, stop = 0, (total - 1) % limit + 1
                for piece in range(-(-total // limit)):
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop = stop, stop + limit
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: Capacity, weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
         rule: str = "norm") -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    A row (length, rank, sequence, each, offset) places the pieces from that rank on:
    ``each`` of them side by side from ``offset`` in every sequence from ``sequence`` on.
    Sequences that look alike are one entry with a multiplicity, and pieces of one length
    fill the chosen sequence before the next is chosen."""
    room = capacity.room()
    scale = np.array(weights) / room.astype(float) ** 2
    # an entry: room left in the three dimensions, first sequence, number of sequences
    opened = np.empty((0, 5), dtype=np.int64)
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length**2], dtype=np.int64), counts[length], 0
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens has no room in an empty sequence")
        while left:
            fits = np.flatnonzero((opened[:, :3] >= need).all(axis=1))
            if fits.size:
                free = opened[fits, :3]
                score = ((free - need) ** 2 @ scale if rule == "norm" else -(free * need @ scale))
                chosen = fits[np.argmin(score)]
            else:
                more = -(-left // int((room // need).min()))
                opened = np.vstack([opened, [*room, sequences, more]])
                sequences += more
                chosen = len(opened) - 1
            *free, first, alike = opened[chosen].tolist()
            each = min(int((np.array(free) // need).min()), left)
            filled = min(alike, left // each)
            rows.append((length, rank, first, each, capacity.tokens - free[0]))
            rest = np.array([[*(free - each * need), first, filled], [*free, first + filled, alike - filled]])
            opened = np.vstack([np.delete(opened, chosen, axis=0), rest[(rest[:, 4] > 0) & (rest[:, 0] > 0)]])
            left, rank = left - each * filled, rank + each * filled
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "each", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: Capacity, **scoring) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``."""
    pieces = settled(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan(counts, capacity, **scoring)
    # a length may hold a third of all pieces, so ranks are counted in shares of it
    shares = max(1, sum(counts.values()) // RANKED_TOGETHER)
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = shared.withColumn("nth", F.row_number().over(inside)).join(starts, ["length", "share"])

    key = places["length"].to_numpy() << 44 | places["rank"].to_numpy()
    order = np.argsort(key)
    key, table = key[order], places.to_numpy()[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = table[np.searchsorted(key, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3],
                             "offset": row[:, 4] + nth % row[:, 3] * length.to_numpy()})

    placed = ranked.withColumn("place", place("length", F.col("earlier") + F.col("nth") - 1))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, capacity: Capacity = Capacity(), ranks_path: str | None = None,
                     **scoring) -> DataFrame:
    """Every document's token pieces with their places in as few sequences as possible."""
    return pack(token_pieces(docs, capacity, ranks_path), capacity, **scoring)
