"""Removal of passages that occur earlier in the corpus.

Texts are parsed greedily against an index of the whole corpus, as in relative
Lempel-Ziv compression.  Where a run of :data:`LEAST` words has an earlier
place, the longest stretch that reads on alike from there becomes a factor,
and the parse goes on with the first run that leaves it, so a passage that
crosses the boundary of two factors is looked up too.  Factors are cut.

The index is dealt into blocks.  A run is sent, by the smallest hash of five
of its words, to the one block that holds all its equals, so it need not be
compared with the others, and neighbouring runs mostly travel together.  Runs
around five words that are common in the whole corpus are dealt one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import apart, read_documents, remove_own, shared_path, together
from tallyframe.llm.words import frees_memory, mix, split_words, strings, text_chunks, window_hashes, word_hashes

LEAST = 20
SEED = 5
COMMON = 1e-4  # share of all runs from which on a seed's runs are dealt one by one
SPANS = "id long, start int, runs int"


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values; ``size`` is a power of two."""
    span = 1
    while span < size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values


def _stretches(*keys: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: any key differs from the one before; the last key must rise by one."""
    new = np.ones(len(keys[0]), bool)
    if len(new) > 1:
        new[1:] = (keys[-1][1:] != keys[-1][:-1] + 1) | np.logical_or.reduce([k[1:] != k[:-1] for k in keys[:-1]])
    return np.flatnonzero(new)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many values at the beginning of both, which are equally long, are the same."""
    done, width = 0, 64
    while done < len(a):
        differ = a[done : done + width] != b[done : done + width]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, width = done + width, 2 * width
    return len(a)


def _parse(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(factors, lengths, new)``: where factors begin, how many runs they have, and the runs outside them.

    The runs are given in the order of documents and positions.  The source of
    a factor is the earliest place of its first run; a later one might give a
    longer factor, but the same words are covered in the end.
    """
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.ones(len(order), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    source = np.empty(len(order), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    repeated = (ids != ids[source]) | (starts != starts[source])

    pieces = np.append(_stretches(ids, starts), len(ids))
    piece = np.repeat(np.arange(len(pieces) - 1), np.diff(pieces))
    room = pieces[piece[source] + 1] - source
    at = np.flatnonzero(repeated)
    heads = _stretches(piece[at], at)
    begin, lengths = at[heads], np.diff(np.append(heads, len(at)))
    factors = []
    for now, stop in zip(begin.tolist(), (begin + lengths).tolist()):
        while now < stop:
            origin, size = int(source[now]), min(stop - now, int(room[now]))
            size = _agree(source[now : now + size], source[origin : origin + size])
            factors.append((now, size))
            now += size
    found = np.array(factors, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1], np.flatnonzero(~repeated)


def _runs(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, start, run, seed)`` of every run of :data:`LEAST` words: row, first word, hash, and smallest hash of five words."""
    codes, offsets, vocabulary = split_words(chunk["text"])
    words = word_hashes(vocabulary)[codes]
    runs = window_hashes(words, LEAST)
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int32), runs, runs
    seeds = _smallest(window_hashes(words, SEED), LEAST - SEED + 1)
    owner = np.repeat(np.arange(chunk.num_rows), np.diff(offsets))
    inside = np.flatnonzero(owner[: len(runs)] == owner[LEAST - 1 :])
    owner = owner[inside]
    return owner, (inside - offsets[owner]).astype(np.int32), runs[inside], seeds[inside]


@frees_memory
def _seed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs each chunk has (seed NULL), and how many of them have each of its frequent seeds."""
    for chunk in text_chunks(batches):
        seeds = np.sort(_runs(chunk)[3])
        begin = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1])) if len(seeds) else np.zeros(0, np.int64)
        counts = np.diff(np.append(begin, len(seeds)))
        often = counts >= COMMON / 2 * len(seeds)
        found = pa.array(np.append(seeds[begin[often]].view(np.int64), 0), mask=np.append(np.zeros(often.sum(), bool), True))
        yield pa.RecordBatch.from_arrays([found, pa.array(np.append(counts[often], len(seeds)))], ["seed", "runs"])


def common_seeds(rows: DataFrame) -> np.ndarray:
    """The seeds that at least :data:`COMMON` of all runs have, in order.

    A chunk leaves out seeds below half that share of its own runs, so at
    least half of a common seed's runs are counted, and no more than
    ``2 / COMMON`` seeds can be returned, however large the corpus is.
    """
    path = shared_path(rows, "seeds")
    rows.select("text").mapInArrow(_seed_counts, "seed long, runs long").groupBy("seed").agg(F.sum("runs").alias("runs")).write.parquet(path)
    counts = rows.sparkSession.read.schema("seed long, runs long").parquet(path)
    total = counts.where("seed IS NULL").agg(F.sum("runs")).first()[0] or 0
    found = counts.where(F.col("seed").isNotNull() & (F.col("runs") >= COMMON / 2 * total)).select("seed").collect()
    remove_own(rows.sparkSession, path)
    return np.sort(np.array([r.seed for r in found], np.int64).view(np.uint64))


def _index_rows(blocks: int, common: np.ndarray):
    """Rows for the index: of each block the runs that it gets, packed as arrays.

    Every chunk is first parsed against itself, and runs inside its factors
    travel only as spans, so a passage copied many times adds one run for
    each chunk.
    """

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            chunk = chunk.take(pa.array(np.argsort(chunk["id"].to_numpy(), kind="stable")))
            owner, starts, runs, seeds = _runs(chunk)
            if not len(runs):
                continue
            ids = chunk["id"].to_numpy()[owner]
            block = (mix(np.where(np.isin(seeds, common), runs, seeds)) % np.uint64(blocks)).astype(np.int32)

            begin, sizes, at = _parse(runs, ids, starts)
            settled = [ids[begin], starts[begin], sizes.astype(np.int32)]

            at = at[np.argsort(block[at], kind="stable")]
            begin = _stretches(block[at], ids[at], starts[at])
            sizes = np.diff(np.append(begin, len(at))).astype(np.int32)
            heads, head_blocks = at[begin], block[at][begin]
            cuts = np.flatnonzero(np.diff(head_blocks, prepend=-1))
            ends = np.append(cuts[1:], len(heads))
            run_at = np.append(begin, len(at))
            out = [
                (int(head_blocks[a]), ids[heads[a:b]].tobytes(), starts[heads[a:b]].tobytes(), sizes[a:b].tobytes(), runs[at[run_at[a] : run_at[b]]].tobytes())
                for a, b in zip(cuts.tolist(), ends.tolist())
            ]
            if len(settled[0]):
                out.append((int(settled[0][0] % blocks), *(x.tobytes() for x in settled), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 4)], ["block", "ids", "starts", "sizes", "hashes"]
            )

    return rows


def _resolve(block: pa.Table) -> pa.Table:
    """The factors of the texts in one block of the index, and those found before."""

    def joined(table: pa.Table, column: str, kind) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in table[column])])

    asked = block.filter(block["hashes"].is_valid())
    known = block.filter(block["hashes"].is_null())
    ids, starts, sizes = (joined(asked, c, k) for c, k in (("ids", np.int64), ("starts", np.int32), ("sizes", np.int32)))
    hashes = joined(asked, "hashes", np.uint64)
    order = np.lexsort((starts, ids))
    before = (np.cumsum(sizes, dtype=np.int64) - sizes)[order]
    sizes = sizes[order]
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes, dtype=np.int64) - sizes, sizes)
    hashes = hashes[np.repeat(before, sizes) + within]
    ids, starts = np.repeat(ids[order], sizes), np.repeat(starts[order], sizes) + within.astype(np.int32)
    begin, runs, _ = _parse(hashes, ids, starts)
    return pa.table(
        {
            "id": np.concatenate([ids[begin], joined(known, "ids", np.int64)]),
            "start": np.concatenate([starts[begin], joined(known, "starts", np.int32)]),
            "runs": np.concatenate([runs.astype(np.int32), joined(known, "sizes", np.int32)]),
        }
    )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """``(id, start, runs)``: from word ``start`` on, ``runs`` consecutive runs of 20 words all occur earlier.

    Earlier means in a document with a smaller id, or sooner in the same one.
    ``blocks`` is the number of index blocks, by default eight for each
    shuffle partition; one block is handled at a time.
    """
    blocks = blocks or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = rows.mapInArrow(_index_rows(blocks, common_seeds(rows)), "block int, ids binary, starts binary, sizes binary, hashes binary")
    return index.groupBy("block").applyInArrow(_resolve, SPANS)


def _cut(digest: bool):
    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            codes, offsets, vocabulary = split_words(chunk["text"])
            spans = chunk["spans"]
            flat = spans.flatten()
            owner = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            first = offsets[owner] + flat.field("start").to_numpy()
            edges = np.zeros(len(codes) + 1, np.int32)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + flat.field("runs").to_numpy() + LEAST - 1, -1)
            kept = np.cumsum(edges[:-1]) == 0
            total = np.concatenate(([0], np.cumsum(kept)))[offsets]
            codes, word = codes[kept], strings(vocabulary).__getitem__
            texts = [" ".join(map(word, codes[a:b].tolist())) for a, b in zip(total[:-1].tolist(), total[1:].tolist())]
            n_words = np.diff(offsets)
            removed = n_words - np.diff(total)
            if digest:
                kept = pa.array([sha256(t.encode()).hexdigest() for t in texts], pa.string())
            else:
                kept = pc.if_else(pa.array(removed > 0), pa.array(texts, pa.string()), chunk["text"])
            columns = [pa.array(n_words), pa.array(removed), kept]
            yield pa.RecordBatch.from_arrays([chunk["row"], *columns], ["row", "n_words", "n_removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """``(row, n_words, n_removed, kept)`` for every row: the words left when all repeated spans are cut.

    ``row`` holds the other columns of the input, whatever their names.
    ``kept`` is the text if nothing was removed, and else the remaining words
    joined by one space; with ``digest`` it is always the SHA-256 of the
    words so joined.  Spans are judged on the input, not on what is left.  A
    NULL text has no words.  Rows with the same id count as one place, so
    they do not remove each other's words; rows without an id are left whole
    and remove nothing.  Ids must be integers.
    """
    spans = (
        repeated_spans(docs, id_col, text_col)
        .groupBy(F.col("id").alias("_id"))
        .agg(F.collect_list(F.struct("start", "runs")).alias("spans"))
    )
    rows = apart(docs, text_col, F.col(id_col).cast("long").alias("id"))
    found = rows.join(spans, rows["id"] == spans["_id"], "left").select("row", "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return found.mapInArrow(_cut(digest), schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated spans cut from the texts; documents of which no word is left go."""
    left = remove_repeats(docs, id_col, text_col).where("n_removed = 0 OR n_removed < n_words")
    return together(left.withColumnRenamed("kept", "text"), docs.columns, text_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return remove_repeats(docs, digest=True).select("row.doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
