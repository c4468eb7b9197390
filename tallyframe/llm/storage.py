"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_dir


#: Parquet looks at a page's size after 100 rows only, by then hundreds of MB if rows hold large arrays, and compresses a page as a whole.
PAGES = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}


def shared_path(df: DataFrame, name: str) -> str:
    """A new path under the session's checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote under a path from :func:`shared_path` and has replaced by a later one."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet and read back: later steps neither recompute them nor depend on an executor's disk."""
    path = shared_path(df, name)
    df.write.options(**PAGES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apart(docs: DataFrame, text_col: str, *more: Column) -> DataFrame:
    """``row`` with all columns but the text, ``text``, and ``more``: work on the text then never meets a clashing name."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    return docs.select(others.alias("row"), F.col(text_col).alias("text"), *more)


def together(rows: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """The ``columns`` that :func:`apart` took apart, in their order, with the present ``text``."""
    return rows.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in columns))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")
