"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

The features of a text are its densities of lexicon words (overall and in its worst
passage), second-person words near them, and rates of capitals, punctuation and words
with symbols or digits inside. The lexicon holds words and word beginnings that are far
commoner in toxic than in other labelled texts. Spark ML fits the trees, and an isotonic
regression on rows that the trees haven't seen turns their output into a probability.

Null, empty and blank texts have all features zero and get the score the model gives
those. Rows with a null label aren't learnt from. Without both labels every score is the
share of toxic rows, or 0 without any. Repeated rows give repeated scores, an empty table
an empty result. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled
from vigil.llm.words import WordMemory, text_runs

# Rows that a model is fitted on: for the lexicon, the trees and the calibration.
LEXICON_ROWS, TREE_ROWS, CALIBRATION_ROWS = 8_000, 20_000, 10_000
BEGINNINGS = range(3, 9)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous "
                          "votre vos usted ustedes ti tus vosotros".split())
SYMBOL_LETTERS = str.maketrans("013457@$!", "oieastasi")
LISTED, SECOND, CAPITALS, OBFUSCATED, PUNCTUATED = 1, 2, 4, 8, 16
PASSAGE, NEAR = 50, 5
FEATURES = ["words", "listed", "density", "passage_density", "second_person", "near_second_person",
            "capitals", "obfuscated", "punctuated"]


def folded(word: str) -> str:
    """Lower case, without surrounding punctuation, look-alike symbols inside as letters."""
    word = word.lower().strip(".,;:!?\"'()[]{}*#%&|-_")
    return word if word.isalpha() or word.isdigit() else word.translate(SYMBOL_LETTERS)


def terms(word: str) -> Iterator[str]:
    """The word itself, marked by a final dot, and its beginnings."""
    word = folded(word)
    if len(word) > 2:
        yield word + "."
        yield from (word[:n] for n in BEGINNINGS if n < len(word))


def lexicon(labelled: DataFrame, ratio: float = 20.0, least: int = 4) -> frozenset[str]:
    """Terms at least ``ratio`` times as common in toxic texts as in others, from
    ``labelled`` (text, toxic).

    A text counts a term once for each distinct word that has it, so that a beginning
    shared by several words of a text weighs more than a chance find. All terms are
    compared in Spark; only those that qualify reach the driver."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(set(map(folded, (text or "").split())))
            for toxic, n in found.items():
                times, none = list(n.values()), [0] * len(n)
                yield pd.DataFrame({"word": list(n), "toxic": times if toxic else none, "other": none if toxic else times},
                                   dtype=object)

    @F.pandas_udf("array<string>")
    def terms_of(words: pd.Series) -> pd.Series:
        return words.map(lambda word: list(terms(word)))

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    scale = totals.get(0, 0) / max(1, totals.get(1, 0))
    words = labelled.select("text", "toxic").mapInPandas(counted, "word string, toxic long, other long").groupBy(
        "word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = words.select(F.explode(terms_of("word")).alias("term"), "toxic", "other").groupBy("term").agg(
        F.sum("toxic").alias("n"), F.sum("other").alias("other"),
        F.max(F.when(F.col("toxic") >= least, F.col("toxic")).otherwise(0)).alias("single"))
    # a beginning that mostly comes from one word would only add that word's look-alikes
    telling = counts.where((F.col("n") >= least) & (F.col("n") * scale >= ratio * (F.col("other") + 0.5))
                           & (F.col("term").endswith(".") | (F.col("n") >= 2 * F.col("single"))))
    return frozenset(r["term"] for r in telling.select("term").collect())


class WordSigns(WordMemory):
    """Words -> what they say about toxicity, as one small number."""

    def __init__(self, listed: frozenset[str]):
        super().__init__()
        self.listed = listed

    def compute(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        for word in words:
            core = word.strip(".,;:!?\"'()[]")
            yield word, (LISTED * any(t in self.listed for t in terms(word)) + SECOND * (core.lower() in SECOND_PERSON)
                         + CAPITALS * (len(core) > 1 and core.isupper())
                         + OBFUSCATED * (not core.isalnum() and any(map(str.isalpha, core)))
                         + PUNCTUATED * (word[-1] in "!?"))


def measures(signs: np.ndarray) -> tuple[float, ...]:
    """FEATURES of a text from the signs of its words."""
    size = len(signs)
    if not size:
        return (0.0,) * len(FEATURES)
    listed, second = signs & LISTED > 0, signs & SECOND > 0
    hits = int(listed.sum())
    worst = near = 0
    if hits:
        at, upto = np.flatnonzero(listed), np.r_[0, np.cumsum(second)]
        worst = int((np.searchsorted(at, at + PASSAGE) - np.arange(hits)).max())
        near = int((upto[np.minimum(at + NEAR + 1, size)] > upto[np.maximum(at - NEAR, 0)]).sum())
    rate = lambda flag: float((signs & flag > 0).mean())
    return (float(np.log1p(size)), float(np.log1p(hits)), hits / size, worst / min(size, PASSAGE), float(second.mean()),
            near / size, rate(CAPITALS), rate(OBFUSCATED), rate(PUNCTUATED))


def text_features(docs: DataFrame, listed: frozenset[str]) -> DataFrame:
    """(doc_id, *FEATURES) of every whole text."""
    made: list[WordSigns] = []

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(WordSigns(listed))
        signs, rows = made[0], []
        for run in text_runs(texts):
            split = [text.split() for text in run]
            signs.learn(word for words in split for word in words)
            rows += [measures(np.fromiter(map(signs.__getitem__, words), np.int64, len(words))) for words in split]
        return pd.DataFrame(rows, columns=FEATURES)

    return docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")


def toxicity_scores(docs: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 3) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text), learnt from
    ``labels`` (doc_id, toxic)."""
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    first = known.where(order % 3 == 0).orderBy(order, "doc_id").limit(LEXICON_ROWS)
    # 8,000 pairs of numbers at most, so the texts stay where they are
    sample = settled(docs.select("doc_id", "text").join(F.broadcast(first), "doc_id"), "lexicon-texts")
    features = settled(text_features(docs, lexicon(sample)), "toxicity-features")

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rest = settled(known.where(order % 3 != 0).join(features, "doc_id"), "labelled-features")
    fitted = vectors.transform(rest.where(order % 3 == 1).orderBy(order, "doc_id").limit(TREE_ROWS))
    held = vectors.transform(rest.where(order % 3 == 2).orderBy(order, "doc_id").limit(CALIBRATION_ROWS))
    if min(rows.select("toxic").distinct().count() for rows in (fitted, held)) < 2:
        share = known.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        scored = features.select("doc_id", F.lit(float(share)).alias("score"))
    else:
        model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, seed=1).fit(fitted)
        raw = lambda rows: model.transform(rows).withColumn(
            "raw", vector_to_array("rawPrediction")[1])
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
            raw(held).select("raw", "toxic"))
        scored = calibration.transform(raw(vectors.transform(features)).select("doc_id", "raw")).select("doc_id", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
