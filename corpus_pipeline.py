"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns packed pieces.  Stages meet only through
Parquet tables, so a run that breaks off can go on from the last table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import bpe, language, near_duplicates, packing, repeats, secret_scan
from tallyframe.llm.storage import materialise, read_documents
from tallyframe.session import small_batches


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with that language in ``lang``."""
    small_batches(spark)
    return language.keep_known(docs)


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    small_batches(spark)
    return near_duplicates.keep_first_of_class(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 20 words and more that occur earlier."""
    small_batches(spark)
    return repeats.without_repeats(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with credentials masked."""
    small_batches(spark)
    return secret_scan.redact(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 2048 tokens."""
    small_batches(spark)
    return packing.pack_documents(docs, bpe.tokenizer_file(None, "byte_bpe_50k.json"), keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", known_languages),
    ("first copies", first_copies),
    ("new passages", new_passages),
    ("without secrets", without_secrets),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next begins."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
