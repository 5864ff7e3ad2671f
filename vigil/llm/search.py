"""Ranked lexical search: the best documents for each of a set of query texts.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. A term
weighs more the fewer documents hold it, and counts less the more often it occurs already and
the longer the document is. All scores are whole numbers.

One pass over the texts keeps each document's length and its counts of the queries' terms.
Blocks of documents then meet all queries: bitmaps say which terms of a query a document holds,
documents with equal bitmaps form a group, and groups are scored by descending upper bound until
none left can reach the best documents so far. Tasks hand on their best documents only.

Null and blank texts have no terms: such documents are never found, such queries find nothing.
Rows that repeat a document count, and are found, as often as they occur; a query that repeats
with its text counts once. Empty tables give an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import settled

# Bytes of terms as they count; all other ASCII characters part terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
QUERY_TERMS = 200_000  # distinct terms of the queries that go through the documents together
BLOCK = 8192  # documents that are compared with all queries at once


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """Queries (item_id, text) with their terms, as many at a time as have QUERY_TERMS terms."""
    block, size = [], 0
    for row in queries.distinct().toLocalIterator():
        own = Counter(terms(row["text"]))
        if size and size + len(own) > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], own))
        size += len(own)
    if block:
        yield block


def term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times): a document's number of terms, and its counts of ``places``."""

    @F.pandas_udf("n long, terms array<int>, times array<long>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = terms(text)
            found = Counter(filter(places.__contains__, own))
            rows.append((len(own), [places[t] for t in found], list(found.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "times"])

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*")


class BestDocuments:
    """The ``most`` best documents of each query among those seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], total: int, all_terms: int, most: int):
        self.queries, self.total, self.all_terms, self.most = queries, total, all_terms, most
        self.scores = [np.empty(0, dtype=np.int64)] * len(queries)
        self.ids = [np.empty(0, dtype=np.int64)] * len(queries)

    def add(self, docs: pd.DataFrame) -> None:
        """Compare a block of documents (doc_id, n, terms, times) with every query."""
        ids, size = docs["doc_id"].to_numpy(), docs["terms"].str.len().to_numpy()
        length = 75 + 25 * docs["n"].to_numpy() * self.total // self.all_terms
        owner = np.repeat(np.arange(len(docs)), size)
        term, times = (np.concatenate(docs[c].to_list()).astype(np.int64) for c in ("terms", "times"))
        worth = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
        order = np.argsort(term, kind="stable")
        term, owner, worth = term[order], owner[order], worth[order]
        for nth, (own, weights) in enumerate(self.queries):
            starts, ends = np.searchsorted(term, own), np.searchsorted(term, own, side="right")
            held = [(owner[a:b], worth[a:b], w) for a, b, w in zip(starts, ends, weights) if b > a and w > 0]
            if held:
                self.search(nth, ids, held)

    def search(self, nth: int, ids: np.ndarray, held: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        """``held`` has, for each term of the query, its documents, their worth and its weight."""
        bitmaps = np.zeros((len(ids), -(-len(held) // 64)), dtype=np.uint64)
        for bit, (docs, _, _) in enumerate(held):
            bitmaps[docs, bit // 64] |= np.uint64(1 << bit % 64)
        masks, group = np.unique(bitmaps, axis=0, return_inverse=True) if bitmaps.shape[1] > 1 else np.unique(
            bitmaps[:, 0], return_inverse=True)
        masks, group = masks.reshape(len(masks), -1), group.ravel()
        highest = np.zeros(len(masks), dtype=np.int64)
        for bit, (_, worth, weight) in enumerate(held):
            highest += np.where(masks[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) > 0, worth.max() * weight, 0)
        by_bound = np.argsort(-highest, kind="stable")
        place = np.empty(len(masks), dtype=np.int64)
        place[by_bound] = np.arange(len(masks))
        members = np.argsort(place[group], kind="stable")  # documents, those of the most promising group first
        bounds = highest[group[members]]
        at, step = 0, 4 * self.most
        while at < len(members):
            least = max(1, self.scores[nth][-1] if len(self.scores[nth]) == self.most else 1)
            end = min(at + step, int(np.searchsorted(-bounds, -least, side="right")))
            if end <= at:  # no document left can reach the worst of the best
                break
            chosen = np.sort(members[at:end])
            scores = np.zeros(len(chosen), dtype=np.int64)
            for docs, worth, weight in held:
                seat = np.minimum(np.searchsorted(docs, chosen), len(docs) - 1)
                scores += np.where(docs[seat] == chosen, worth[seat] * weight, 0)
            self.keep(nth, ids[chosen[scores > 0]], scores[scores > 0])
            at, step = end, 2 * step

    def keep(self, nth: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[nth], ids), np.append(self.scores[nth], scores)
        best = np.lexsort((ids, -scores))[:self.most]
        self.ids[nth], self.scores[nth] = ids[best], scores[best]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"item": np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids]),
                             "doc_id": np.concatenate(self.ids), "score": np.concatenate(self.scores)})


def best_of_block(docs: DataFrame, block: list[tuple[object, Counter[bytes]]], most: int) -> DataFrame:
    """(item, doc_id, score): ``item`` is the query's place in ``block``."""
    places = {term: i for i, term in enumerate(sorted(set().union(*[own for _, own in block])))}
    counts = settled(term_counts(docs, places), "term-counts")
    total, all_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(places))]
    queries = []
    for _, own in block:
        at = np.array(sorted(places[t] for t in own), dtype=np.int64)
        times = {places[t]: n for t, n in own.items()}
        queries.append((at, np.array([times[i] * weight[i] for i in at.tolist()], dtype=np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestDocuments(queries, total, all_terms, most)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                best.add(batch.iloc[at:at + BLOCK])
        yield best.rows()

    found = counts.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return found.mapInPandas(run, "item int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents of each query with a score
    above 0, equal scores by ascending ``doc_id``, an integer."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    names = queries.select(F.lit(0).alias("item"), "item_id").schema
    parts = []
    for block in query_blocks(queries):
        named = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], names)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best_of_block(docs, block, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        parts.append(ranked.join(named, "item").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return queries.where("false").selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return reduce(DataFrame.union, parts)
