"""The operators applied to whole tables of a folder, with production settings.

Every job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<name>.parquet`` and returns
its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (bpe, embeddings, language, lines, packing, quality, search, secrets, simhash, token_counts,
                       toxicity, urls, whitening)
from vigil.sources.tables import read_table

URL_RULES = [
    urls.Rule("com", "/", urls.ALLOW),
    urls.Rule("example.com", "/en/", urls.BLOCK),
    urls.Rule("www.example.com", "/en/", urls.ALLOW),
    urls.Rule("net", "/es/", urls.BLOCK),
    urls.Rule("net", "/fr/", urls.BLOCK),
]


def fold(doc_id: Column, folds: int) -> Column:
    """A row's fixed share, for keeping rows out of training."""
    return F.crc32(doc_id.cast("string")) % folds


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token pieces, packed into training sequences of 1,024 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoded text."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, by its URL alone."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name one."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding whose cosine to another is 0.95 or more."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, to budget training data."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = toxicity.toxicity_scores(docs.select("doc_id", "text"), labels.where(~held_out).select("doc_id", "toxic"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its number of lines and those that repeat an earlier line."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = docs.select("doc_id", F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    found = lines.removals(docs)
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, each scaled to variance one."""
    found = whitening.whitened_vectors(read_table(spark, tables_dir, "embeddings"))
    # the exact number outgrows a long only with some ten million vectors
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to see where its text came from."""
    return search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document, and how many seem live.

    A document stands for a repository, its source for the owner."""
    found = secrets.secret_spans(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    count = lambda kind: F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    by_form = F.filter("secrets", lambda s: s["kind"] != secrets.SUSPECT)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(by_form), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
