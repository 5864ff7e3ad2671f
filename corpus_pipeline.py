"""From raw documents to packed training sequences, one written stage at a time.

``run(spark, tables_dir)`` applies the stages of STAGES to the ``documents`` table in
order. Each stage's result is written as Parquet to the shared working folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import language, lines, packing, simhash, toxicity
from vigil.llm.storage import settled
from vigil.sources.tables import read_table


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told; a missing ``lang`` is filled in.

    Null texts and texts without a letter go. Repeated rows stay repeated."""
    found = language.identify_languages(docs, docs).where("NOT rejected").groupBy("doc_id").agg(
        F.min("lang_pred").alias("lang_pred"))
    filled = docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id") == F.col("found.doc_id"))
    return filled.select(*[F.coalesce("docs.lang", "found.lang_pred").alias("lang") if name == "lang"
                           else F.col(f"docs.`{name}`") for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic. Null and empty texts are scored, too, and
    an empty table stays empty."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    toxic = toxicity.toxicity_scores(docs.select("doc_id", "text"), labels).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one; a document may end up empty.

    Null texts stay null. Repeated rows count as one document and change alike."""
    return lines.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Texts without a word are near-duplicates of each other. Repeated rows of it stay."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences. A null or empty
    text is one piece with the closing token only."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", keep_known_language),
    ("toxicity", drop_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
