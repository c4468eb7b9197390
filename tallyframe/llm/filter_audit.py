"""What each filter of a chain removes, for every order in which the filters can run.

Five filters give 32 combinations of passed and failed.  Spark counts the
documents of each combination for each part of the corpus; these counts are a
2x2x2x2x2 tensor.  What a filter removes at some step of some order is that
tensor summed with "passed" chosen for the filters before it, "failed" for
itself and both for those after it, so no document is looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise, read_documents
from tallyframe.llm.words import split_words, text_chunks

FILTERS = "ABCDE"
#: Filter A wants this many words, B this percentage of distinct ones, C at most this percentage of capitals.
LEAST_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT = 200, 50, 2
SYMBOLS = r"[#$%&*|]"
PASSED, FAILED, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key that equal texts share, and which of the filters A to D fail, the first as the highest of four bits."""
    from xxhash import xxh3_128_digest

    for chunk in text_chunks(batches):
        texts = pc.fill_null(chunk["text"], "")
        codes, offsets, vocabulary = split_words(texts)
        words = np.diff(offsets)
        owner = np.repeat(np.arange(len(texts)), words)
        pairs = np.unique(owner * max(len(vocabulary), 1) + codes)
        distinct = np.bincount(pairs // max(len(vocabulary), 1), minlength=len(texts))
        capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy().astype(np.int64)
        fails = (
            words < LEAST_WORDS,
            100 * distinct < DISTINCT_PERCENT * words,
            100 * capitals > CAPITALS_PERCENT * pc.utf8_length(texts).to_numpy().astype(np.int64),
            pc.match_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
        )
        bits = sum(f.astype(np.int32) << (3 - i) for i, f in enumerate(fails))
        keys = pa.array([xxh3_128_digest(x.as_buffer()) for x in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([chunk["id"], chunk["part"], keys, pa.array(bits)], ["id", "part", "key", "fails"])


def judge_documents(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, part, key, fails, good, toxic)`` for every document.

    ``good`` and ``toxic`` are 1 where a row of ``labels`` says so; documents
    without labels are neither.  Texts are read once; what is shuffled and
    kept are a few dozen bytes for each document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    judged = rows.mapInArrow(_judge, f"id {kind}, part string, key binary, fails int")
    flags = labels.groupBy(F.col(id_col).alias("id")).agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    flags = flags.where("good + toxic > 0")
    none = F.lit(0)
    return judged.join(flags, "id", "left").select("id", "part", "key", "fails", F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))


def combination_counts(judged: DataFrame) -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents of each part by the five filters that they fail.

    The last filter lets one document of each text pass, that with the
    smallest id.  Its failures are all documents less these first ones, so
    copies are never brought together row by row: both counts combine before
    the shuffle, however many copies a text has.
    """
    judged = materialise(judged, "judged-documents")
    firsts = judged.groupBy("key").agg(F.min(F.struct("id", "part", "fails", "good", "toxic")).alias("first")).select("first.*")

    def counted(rows: DataFrame, last: int, sign: int) -> DataFrame:
        sums = (F.sum(F.lit(sign)), F.sum(sign * F.col("good")), F.sum(sign * F.col("toxic")))
        return rows.groupBy("part", (2 * F.col("fails") + last).alias("fails")).agg(*(s.alias(n) for s, n in zip(sums, ("n", "good", "toxic"))))

    passed = materialise(counted(firsts, 0, 1), "first-texts")
    less = passed.select("part", (F.col("fails") + 1).alias("fails"), *((-F.col(c)).alias(c) for c in ("n", "good", "toxic")))
    every = passed.union(less).union(counted(judged, 1, 1))
    return every.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def contract(tensor: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """For each row of ``choices`` the sum of ``tensor`` with the two places of every axis weighted as it says."""
    axes = "abcdefghijklmnopqrstuvwxy"[: tensor.ndim]
    return np.einsum(f"{axes},{','.join('z' + a for a in axes)}->z", tensor, *choices.transpose(1, 0, 2))


def audit(counts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of every order and step, in the order of :func:`steps`; each tensor has an axis of two for each filter."""
    n = counts.ndim
    shape = (-1, n, 2)
    orders = list(permutations(range(n)))
    at = np.array([f for order in orders for f in order])
    here = np.array([[PASSED if order.index(f) < s else FAILED if order[s] == f else ALL for f in range(n)] for order in orders for s in range(n)]).reshape(shape)
    after = np.array([[PASSED if order.index(f) <= s else ALL for f in range(n)] for order in orders for s in range(n)]).reshape(shape)
    single = np.array([[FAILED if f == own else ALL for f in range(n)] for own in range(n)])
    only = np.array([[FAILED if f == own else PASSED for f in range(n)] for own in range(n)])
    removed = contract(counts, here)
    credit = np.zeros(n, np.int64)
    np.add.at(credit, at, removed)
    return {
        "kept": contract(counts, after),
        "removed": removed,
        "redundant": contract(counts, single)[at] - removed,
        "unique_fails": contract(counts, only)[at],
        "good_lost": contract(good, here),
        "toxic_lost": contract(toxic, here),
        "shapley": credit[at],
    }


def steps(filters: str = FILTERS) -> list[tuple[str, int]]:
    """``(order, step)`` of every row of an audit."""
    return [("".join(order), s + 1) for order in permutations(filters) for s in range(len(filters))]


def _audit_part(key: tuple, rows: pa.Table) -> pa.Table:
    tensors = []
    for column in ("n", "good", "toxic"):
        tensor = np.zeros(2 ** len(FILTERS), np.int64)
        tensor[rows["fails"].to_numpy()] = rows[column].to_numpy()
        tensors.append(tensor.reshape((2,) * len(FILTERS)))
    orders, numbers = zip(*steps())
    found = audit(*tensors)
    named = {"part": pa.array([key[0].as_py()] * len(orders)), "filter_order": pa.array(orders), "step": pa.array(numbers, pa.int32())}
    return pa.table(named | {m: pa.array(found[m]) for m in MEASURES})


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each part, order of the five filters and step, zeros included.

    A document fails A with fewer than 200 words, B if fewer than half of its
    words are distinct, C if more than 2 % of its characters are capitals, D
    if it holds one of ``#$%&*|``, and E if a document with a smaller id has
    the same text anywhere in the table.

    Documents of the part that are left after the step are ``kept``,
    those that the step takes ``removed``; ``redundant`` ones fail its filter
    but were removed before, ``unique_fails`` fail no other.  ``good_lost``
    and ``toxic_lost`` are the removed ones with that label.  ``shapley`` is
    what the filter removes in all orders together, its fair share of the work.

    A NULL text is empty and a NULL part the empty string.  A row that repeats
    an id and text is a copy and fails E; a row without an id comes before
    all others.  Labels that repeat an id count if one of them does.  No
    documents give no rows.
    """
    counts = combination_counts(judge_documents(docs, labels, part_col, id_col, text_col))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)
    return counts.groupBy("part").applyInArrow(_audit_part, schema)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the five filters for every source of documents."""
    return audit_filters(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
