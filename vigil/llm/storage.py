"""Intermediate tables that outlive executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vigil.session import run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within the block leave no shuffle files behind."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared working folder and read back.

    Cuts the lineage: later steps reread the files, so a lost executor never
    repeats the work before this point and rows can't change between two uses.
    The shuffle files behind it go at once.
    """
    return written(df, run_dir(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``settled`` whose tables are deleted at the end of the block."""
    paths = []

    def passing(df: DataFrame, name: str) -> DataFrame:
        paths.append(run_dir(spark, name))
        return written(df, paths[-1])

    try:
        yield passing
    finally:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for path in paths:
            folder = hadoop.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
