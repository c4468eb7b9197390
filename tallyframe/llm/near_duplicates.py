"""Near-duplicate documents by ProbMinHash over word shingles.

A document is the set of its five-word shingles, which all weigh the same
however often they occur.  ProbMinHash gives the document registers that
agree between two documents with the probability of their Jaccard similarity.
Documents that agree in a whole band of registers are candidates, and every
link is verified with that same similarity of the two sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.storage import materialise, read_documents
from tallyframe.llm.words import frees_memory, mix, split_words, text_chunks, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 share none of 24 bands of 5 registers once in 14,000 times.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Leaders are tried again as long as more than one in this many of their comparisons finds a link.
FEW = 100


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes | None]]:
    """``(owner, shingle, key)``: the distinct shingles of each text, and a key that equal word sequences share.

    A text of one to four words is one shingle; a text without words has
    none, and no key.
    """
    from xxhash import xxh3_128_digest

    codes, offsets, vocabulary = split_words(texts)
    words = word_hashes(vocabulary)[codes]
    bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    keys = [xxh3_128_digest(words[a:b]) if b > a else None for a, b in bounds]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    shingles = window_hashes(words, SHINGLE)
    inside = np.flatnonzero(owner[: len(shingles)] == owner[SHINGLE - 1 :]) if len(shingles) else np.zeros(0, np.int64)
    short = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < SHINGLE))
    owner = np.concatenate([owner[inside], short])
    shingles = np.concatenate([shingles[inside], np.array([int.from_bytes(keys[i][:8], "little") for i in short], np.uint64)])
    _, at = np.unique(mix(shingles ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return owner[at], shingles[at], keys


def signatures(owner: np.ndarray, shingles: np.ndarray, documents: int) -> np.ndarray:
    """Registers of each document: the shingle that arrives there first, 32 bits of it.

    Each shingle arrives again and again as a Poisson process of the same
    rate, each time at a random register.  A shingle is done as soon as its
    last arrival is later than all registers of its document, so most take
    one or two steps.  Arrival time and shingle share one integer, the time
    in front, so the smaller integer is the earlier arrival.
    """
    empty = np.uint64(np.array(np.inf, np.float32).view(np.uint32)) << np.uint64(32)
    registers = np.full((documents, REGISTERS), empty, np.uint64)
    flat, times = registers.reshape(-1), np.zeros(len(owner))
    low = shingles & np.uint64(0xFFFFFFFF)
    for step in count(1):
        draw = mix(shingles + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        times = times - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        place = (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        arrival = (times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | low
        np.minimum.at(flat, owner * REGISTERS + place, arrival)
        if step < 8 or step % 8 == 0:  # an older figure only keeps a shingle longer
            latest = registers.max(axis=1)
        going = arrival <= latest[owner]
        if not going.any():
            return (registers & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        owner, shingles, times, low = (x[going] for x in (owner, shingles, times, low))


@frees_memory
def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        owner, shingles, keys = shingle_sets(chunk["text"])
        registers = signatures(owner, shingles, chunk.num_rows).reshape(chunk.num_rows, BANDS, ROWS).astype(np.uint64)
        bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (chunk.num_rows, 1))
        for row in range(ROWS):
            bands = mix(bands * np.uint64(31) + registers[:, :, row])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(chunk.num_rows + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([chunk["id"], pa.array(keys, pa.binary()), lists], ["id", "key", "bands"])


@frees_memory
def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct shingles as an array of 32-bit hashes, enough to tell the shingles of two documents apart."""
    for chunk in text_chunks(batches):
        owner, shingles, _ = shingle_sets(chunk["text"])
        order = np.argsort(owner, kind="stable")
        packed = (shingles[order] >> np.uint64(32)).astype(np.uint32)
        cuts = np.searchsorted(owner[order], np.arange(chunk.num_rows + 1)).tolist()
        yield pa.RecordBatch.from_arrays([chunk["id"], pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["id", "shingles"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of distinct shingles."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def _verify(least: float):
    @frees_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_a, of_b = ([np.frombuffer(x, np.uint32) for x in batch[c].to_numpy(zero_copy_only=False)] for c in ("of_a", "of_b"))
            near = [similarity(a, b) >= least for a, b in zip(of_a, of_b)]
            yield pa.RecordBatch.from_arrays([batch["class_a"], batch["class_b"], pa.array(near, pa.bool_())], ["a", "b", "near"])

    return verify


def _compared(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """For each of the ``pairs`` of documents their two classes, and whether the documents are ``near``.

    Many documents may share one ``b``.  Its shingles join first, so that all
    shingles that move with a pair are dealt by ``a``.
    """
    of_a = bags.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    of_b = bags.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(of_b, "b").join(of_a, "a").select("class_a", "class_b", "of_a", "of_b").mapInArrow(_verify(least), "a long, b long, near boolean")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a document."""
    for batch in batches:
        for i in range(batch.num_rows):
            shingles = np.frombuffer(batch["shingles"][i].as_py(), np.int32)
            same = [pa.array(np.full(len(shingles), batch[c][i].as_py(), np.int64)) for c in ("id", "class")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(shingles), pa.array(np.full(len(shingles), len(shingles), np.int32))], ["id", "class", "shingle", "size"])


def _possible_pairs(bags: DataFrame, least: float) -> DataFrame:
    """All pairs ``(a, b)`` of documents of different classes whose similarity may reach ``least``; no such pair is left out.

    Each document's shingles are put in one order for all: first those that
    no other class has, then the others from rare to frequent.  Similar
    documents share one of their first shingles, and at the first that they
    share, what is left of the shorter rest bounds their similarity.
    """
    rows = bags.mapInArrow(_unpack, "id long, class long, shingle int, size int")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    ordered = (
        rows.join(shared.select("shingle", "n"), "shingle")
        .groupBy("id", "class", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("order"))
        .select("id", "class", "size", (F.col("size") - F.size("order")).alias("own"), "order")
    )
    needed = F.ceil(F.col("size") * least - 1e-6)
    first = F.slice("order", F.lit(1), F.greatest(F.col("size") - needed + 1 - F.col("own"), F.lit(0)).cast("int"))
    entries = ordered.select("id", "class", "size", "own", F.posexplode(first).alias("at", "entry"))
    entries = materialise(entries.select("entry.shingle", "id", "class", "size", (F.col("size") - F.col("own") - F.col("at")).alias("rest")), "first-shingles")
    # Of two documents of different classes at least one is outside the shingle's largest class.
    sizes = entries.groupBy("shingle", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("class", "n").alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    outside = entries.join(largest, "shingle").where("class <> largest")
    x, y = outside.alias("x"), entries.alias("y")
    common = F.least("x.rest", "y.rest")
    close = common >= least * (F.col("x.size") + F.col("y.size") - common) - 1e-6
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") != F.col("y.class")) & close)
    ends = F.struct("x.id", "x.class"), F.struct("y.id", "y.class")
    pairs = pairs.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b")).distinct()
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.class").alias("class_a"), F.col("b.class").alias("class_b"))


def _renamed(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the class that each ``class`` is now part of."""
    now = joined.select(F.col("id").alias("class"), "component")
    return rows.join(now, "class", "left").withColumn("class", F.coalesce("component", "class")).select(*rows.columns)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``(id, class_id)`` for every document: the smallest id it is linked with, over any number of links.

    Copies with equal words are one document from the start.  In each bucket
    of a band, documents are compared with a leader instead of with each
    other.  Where documents of a bucket stay apart, others take the lead in
    the next round, until a round finds hardly any link; a large group of copies
    thus costs one comparison for each copy and band, not one for each pair.
    Of the documents in buckets that are still mixed then, all pairs of
    different classes are compared that no exact bound keeps apart.

    Texts without words, NULL among them, are alone.  Rows that repeat an id
    give one row.  Rows without an id are left out.  Ids must be integers.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialise(texts.mapInArrow(_sign, "id long, key binary, bands array<long>"), "signatures")
    worded = signed.where("key IS NOT NULL")
    # Equal words have equal bands, so one row stands for all copies from here on.
    firsts = materialise(worded.groupBy("key").agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "first-copies")
    copies = worded.select("id", "key").join(firsts.select("key", "first"), "key").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    # Each document is a class of its own at first.
    known = firsts.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"), F.col("first").alias("class"))
    leader = F.struct(F.min("id").alias("id"), F.min("class").alias("class"))
    classes, bags = signed.select("id", F.col("id").alias("class")).distinct(), None
    for turn in count():
        apart = known.groupBy("bucket").agg(leader.alias("leader"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        led = materialise(known.join(apart.select("bucket", "leader"), "bucket"), "led-members")
        if bags is None:
            # The merge join leaves the texts dealt and sorted by id, so repeated ids are dropped without moving anything again.
            candidates = texts.join(led.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
            bags = materialise(candidates.mapInArrow(_bags, "id long, shingles binary"), "shingle-bags")
        pairs = led.where("class <> leader.class").selectExpr("id AS a", "leader.id AS b", "class AS class_a", "leader.class AS class_b").distinct()
        compared = _compared(pairs, bags, least)
        if turn:
            compared = materialise(compared, "compared-pairs")
            tried, found = compared.agg(F.count("*"), F.count_if("near")).first()
        links = compared.where("near").select("a", "b")
        if turn and found <= tried / FEW:
            break
        joined = connected_components(links if turn else links.union(copies))
        classes = _renamed(classes, joined)
        # Buckets whose documents are all in one class are done.
        known = materialise(_renamed(led.select("bucket", "id", "class"), joined), "member-classes")
        leader = F.min_by(F.struct("id", "class"), F.xxhash64("id", F.lit(turn + 1)))
    mixed = materialise(bags.join(led.select("id", "class").distinct(), "id"), "mixed-bags")
    rest = materialise(_compared(_possible_pairs(mixed, least), mixed.select("id", "shingles"), least).where("near").select("a", "b"), "near-links")
    if found or not rest.isEmpty():
        classes = _renamed(classes, connected_components(links.union(rest)))
    return classes.select(F.col("id").alias(id_col), F.col("class").alias("class_id"))


def keep_first_of_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller id; rows without an id stay."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    later = classes.where(F.col("class_id") < F.col(id_col)).select(F.col(id_col).alias("_later"))
    return docs.join(later, docs[id_col] == later["_later"], "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    classes = near_duplicate_classes(read_documents(spark, folder))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
