"""Class-based bigram language model over the whole corpus, and each document's probability under it.

The most frequent words are put into classes by exchange clustering.  Every
other word seen often enough joins the class whose neighbours are most like
its own; the rest share one class, and text boundaries have one of their own.  A
word's probability is that of its class after the class before, times that of
the word within its class.

Word counts are exact and cover every training document.  Documents are
tokenised once, in blocks that hold each distinct word once.  Blocks ask for
the corpus counts and classes of their words.  The answers travel back to the
blocks once, which then keep a byte for each word, its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise, read_documents
from tallyframe.llm.words import single_rows, split_words, sums, text_chunks, word_hashes

#: Words that the classes are made from, the classes (a byte holds one), and how often any other word must occur to join one.
FREQUENT, CLASSES, OFTEN = 500, 32, 20
SWEEPS = 10
#: Parts of a block's vocabulary that are handed to Spark at once.
ROWS = 16
BLOCK = "block long, ids array<long>, held array<boolean>, sizes binary, codes binary, words binary, counts binary"
LINE = "ids array<long>, held array<boolean>, known array<long>, smoothed array<double>, inside array<double>, sizes binary, classes binary"


def to_planes(codes: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all second ones and so on; small numbers then compress to half."""
    return np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_planes(planes: bytes) -> np.ndarray:
    """The numbers that :func:`to_planes` took apart."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").reshape(-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenised documents: codes into the block's distinct words, their hashes, and how often training text has them."""
    number = TaskContext.get().partitionId() << 32
    for chunk in text_chunks(batches):
        codes, offsets, vocabulary = split_words(pc.ascii_lower(pc.fill_null(chunk["text"], "")))
        sizes, held = np.diff(offsets), chunk["held"].to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(vocabulary))
        packed = sizes.astype(np.int32).tobytes(), to_planes(codes), word_hashes(vocabulary).tobytes(), counts.astype(np.int32).tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([number]),
                *(pa.ListArray.from_arrays(pa.array([0, chunk.num_rows], pa.int32()), chunk[c]) for c in ("id", "held")),
                *(pa.array([x], pa.binary()) for x in packed),
            ],
            ["block", "ids", "held", "sizes", "codes", "words", "counts"],
        )
        number += 1


def _parts(words: np.ndarray, parts: int) -> tuple[np.ndarray, list[int]]:
    """The words' order by part of the vocabulary, and where each part begins in it."""
    part = (words % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1)).tolist()


def _ask(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            words, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int32)
            order, cuts = _parts(words, parts)
            words, counts = words[order], counts[order]
            out = [(p, row["block"], words[a:b].tobytes(), counts[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            for few in batched(out, ROWS):
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*few), kinds)], ["part", "block", "words", "counts"])

    return ask


def _answer(frequent: int):
    def answer(asked: pa.Table) -> pa.Table:
        """Corpus counts for each block that asked; the first row also has the part's totals and its most frequent words."""
        words = [np.frombuffer(x, np.uint64) for x in asked["words"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.int32) for x in asked["counts"].to_pylist()]).astype(np.int64)
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts)
        top = np.lexsort((distinct, -total))[:frequent]
        pairs = [{"word": int(w), "n": int(n)} for w, n in zip(distinct[top].view(np.int64), total[top]) if n]
        cuts = np.cumsum([len(w) for w in words])[:-1]
        rest = [None] * (len(words) - 1)
        return pa.table(
            {
                "block": asked["block"],
                "part": asked["part"],
                "counts": pa.array([x.tobytes() for x in np.split(total[place], cuts)], pa.binary()),
                "known": pa.array([int((total > 0).sum()), *rest], pa.int64()),
                "tokens": pa.array([int(total.sum()), *rest], pa.int64()),
                "top": pa.array([pairs, *rest], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
            }
        )

    return answer


def _indexed(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Position of each word in the sorted ``frequent``, or its length for any other."""
    at = np.searchsorted(frequent, words)
    found = at < len(frequent)
    found[found] = frequent[at[found]] == words[found]
    return np.where(found, at, len(frequent))


def _sequences(sizes: np.ndarray, values: np.ndarray, border: int) -> np.ndarray:
    """All documents' values in one line, each document followed by ``border``."""
    ends = np.cumsum(sizes + 1) - 1
    out = np.full(len(values) + len(sizes), border, np.int64)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = values
    return out


def _bigrams(frequent: np.ndarray):
    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        border, width = len(frequent) + 1, len(frequent) + 2
        total = np.zeros(width * width, np.int64)
        for row in single_rows(batches):
            sizes, codes, train = np.frombuffer(row["sizes"], np.int32), from_planes(row["codes"]), ~np.array(row["held"], bool)
            place = _indexed(np.frombuffer(row["words"], np.uint64), frequent)
            line = _sequences(sizes[train], place[codes[np.repeat(train, sizes)]], border)
            if len(line):
                total += np.bincount(np.concatenate(([border], line[:-1])) * width + line, minlength=width * width)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return bigrams


def exchange(bigrams: np.ndarray, words: int, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each row of ``bigrams``: the first ``words`` are moved, the others keep classes of their own.

    Each word in turn goes to the class where the likelihood of the class
    bigrams is highest, until a sweep moves none.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    others = len(bigrams) - words
    of = np.concatenate([np.arange(words) % classes, classes + np.arange(others)])
    table = bigrams.astype(np.float64)
    member = np.eye(classes + others)[of]
    joint = member.T @ table @ member
    own = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in np.argsort(-table[:words].sum(axis=1), kind="stable"):
            itself = table[w, w]
            after, before = table[w] @ member, table[:, w] @ member
            old = of[w]
            after[old] -= itself
            before[old] -= itself
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= itself
            rows, columns = joint[:classes], joint[:, :classes].T
            gain = (f(rows + after) - f(rows)).sum(axis=1) + (f(columns + before) - f(columns)).sum(axis=1)
            diagonal = joint[own, own]
            a, b = after[own], before[own]
            gain += f(diagonal + a + b + itself) + f(diagonal) - f(diagonal + a) - f(diagonal + b)
            first, second = rows.sum(axis=1), columns.sum(axis=1)
            gain -= f(first + after.sum() + b + itself) - f(first) + f(second + before.sum() + a + itself) - f(second)
            new = int(gain.argmax())
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += itself
            member[w, old], member[w, new], of[w] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return of


def _neighbours(frequent: np.ndarray, of: np.ndarray, parts: int):
    width = 2 * (int(of.max()) + 1)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each part of the vocabulary the block's words, and how often which class stands before and after them.

        Of each word ``met`` has the number of its ``slots``; frequent words have their class already and so no slots.
        """
        for row in single_rows(batches):
            sizes, codes, words = np.frombuffer(row["sizes"], np.int32), from_planes(row["codes"]), np.frombuffer(row["words"], np.uint64)
            train = ~np.array(row["held"], bool)
            order, cuts = _parts(words, parts)
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            own = codes[np.repeat(train, sizes)]
            places = _sequences(sizes[train], _indexed(words, frequent)[own], len(frequent) + 1)
            line, at = of[places], np.flatnonzero(places == len(frequent))
            first = _sequences(sizes[train], rank[own], 0)[at] * width
            keys, n = np.unique(np.concatenate([first + line[at - 1], first + width // 2 + line[at + 1]]), return_counts=True)
            word, slots = np.divmod(keys, width)
            met, slots, n = np.bincount(word, minlength=len(words)).astype(np.int32), slots.astype(np.int16), n.astype(np.int32)
            edges, words = np.searchsorted(word, cuts).tolist(), words[order]
            out = [
                (p, row["block"], words[a:b].tobytes(), met[a:b].tobytes(), slots[c:d].tobytes(), n[c:d].tobytes())
                for p, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], edges, edges[1:]))
                if b > a
            ]
            for few in batched(out, ROWS):
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*few), kinds)], ["part", "block", "words", "met", "slots", "n"])

    return neighbours


def _assign(frequent: np.ndarray, of: np.ndarray, joint: np.ndarray):
    width, rare = len(joint), int(of[len(frequent)])
    after = np.log((joint + 1) / (joint.sum(axis=1, keepdims=True) + width))[:rare].T
    before = np.log((joint + 1) / (joint.sum(axis=0) + width))[:, :rare]

    def assign(asked: pa.Table) -> pa.Table:
        """The class of each word for each block that asked; the first row also has how many words are in one."""
        words = [np.frombuffer(x, np.uint64) for x in asked["words"].to_pylist()]
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        seen, begin = np.zeros(len(distinct) * 2 * width), 0
        for own, met, slots, n in zip(words, asked["met"], asked["slots"], asked["n"]):
            word = np.repeat(place[begin : begin + len(own)], np.frombuffer(met.as_py(), np.int32))
            np.add.at(seen, word * 2 * width + np.frombuffer(slots.as_py(), np.int16), np.frombuffer(n.as_py(), np.int32))
            begin += len(own)
        seen = seen.reshape(-1, 2 * width)
        best = (seen[:, :width] @ before + seen[:, width:] @ after).argmax(axis=1)
        at = _indexed(distinct, frequent)
        classes = np.where(at < len(frequent), of[at], np.where(seen[:, :width].sum(axis=1) >= OFTEN, best, rare)).astype(np.int16)
        replies = np.split(classes[place], np.cumsum([len(w) for w in words])[:-1])
        named = pa.array([int((classes != rare).sum()), *[None] * (len(words) - 1)], pa.int64())
        return pa.table({"block": asked["block"], "part": asked["part"], "classes": pa.array([x.tobytes() for x in replies], pa.binary()), "named": named})

    return assign


def _replies(row: dict, column: str, kind, parts: int) -> np.ndarray:
    """What the parts of the vocabulary answered, in the order of the block's words."""
    order, _ = _parts(np.frombuffer(row["words"], np.uint64), parts)
    out = np.zeros(len(order), kind)
    out[order] = np.frombuffer(b"".join(x[column] for x in sorted(row["answers"] or [], key=lambda x: x["part"])), kind)
    return out


def _lines(rare: int, parts: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes of each text's words, and what its scores need of the word counts."""
        for row in single_rows(batches):
            sizes, codes = np.frombuffer(row["sizes"], np.int32), from_planes(row["codes"])
            counts, classes = _replies(row, "counts", np.int64, parts), _replies(row, "classes", np.int16, parts)
            smoothed, offsets = np.log10(counts + 1), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            inside = np.where(classes == rare, smoothed, np.log10(np.maximum(counts, 1)))
            known = (counts > 0).astype(np.int64)
            columns = [row["ids"], row["held"], *(sums(x[codes], offsets) for x in (known, smoothed, inside))]
            packed = row["sizes"], classes.astype(np.uint8)[codes].tobytes()
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x], pa.list_(t)) for x, t in zip(columns, kinds)), *(pa.array([x], pa.binary()) for x in packed)],
                ["ids", "held", "known", "smoothed", "inside", "sizes", "classes"],
            )

    return lines


def _class_bigrams(width: int):
    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for row in single_rows(batches):
            sizes, train = np.frombuffer(row["sizes"], np.int32), ~np.array(row["held"], bool)
            line = _sequences(sizes[train], np.frombuffer(row["classes"], np.uint8)[np.repeat(train, sizes)], width - 1)
            if len(line):
                total += np.bincount(np.concatenate(([width - 1], line[:-1])) * width + line, minlength=width * width)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return bigrams


def _summed(pairs: DataFrame, width: int) -> np.ndarray:
    out, found = np.zeros(width * width, np.int64), pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(width, width)


class Model(NamedTuple):
    """Base-10 logarithms of a fitted model, by class; the last two classes are those of rare words and of text boundaries."""

    transitions: np.ndarray
    totals: np.ndarray
    tokens: int
    known: int
    texts: int


def fit(joint: np.ndarray, tokens: int, known: int, named: int) -> Model:
    """Add-one smoothed transitions, and what a word's count is divided by in its class.

    ``tokens`` and ``known`` count words and distinct words of the training
    text without the ends of texts, ``named`` those not in the rare class.
    Rare words share their class with one place for all words never seen.
    """
    transitions = np.log10((joint + 1) / (joint.sum(axis=1, keepdims=True) + len(joint)))
    totals, texts = joint.sum(axis=0), int(joint[:, -1].sum())
    totals[-2] += known - named + 1
    return Model(transitions, np.log10(np.maximum(totals, 1)), tokens + texts, known + (texts > 0), texts)


def _score(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        border = len(model.totals) - 1
        shift = np.log10(model.tokens + model.known + 1)
        for row in single_rows(batches):
            sizes, classes = np.frombuffer(row["sizes"], np.int32), np.frombuffer(row["classes"], np.uint8)
            offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            line = _sequences(sizes, classes, border)
            steps = model.transitions[np.concatenate(([border], line[:-1])), line]
            total = sums(steps, offsets + np.arange(len(offsets))) + np.array(row["inside"]) - sums(model.totals[classes], offsets)
            base = np.array(row["smoothed"]) + np.log10(model.texts + 1) - (sizes + 1) * shift
            n_known = np.array(row["known"]) + (model.texts > 0)
            columns = [row["ids"], row["held"], sizes.astype(np.int64) + 1, n_known, np.full(len(sizes), model.tokens), base, total]
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            )

    return score


def score_documents(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``held_out`` is a condition; rows for which it holds are scored but teach
    nothing.  Tokens are the words, A-Z lower-cased, and one end of text.
    ``base_score`` is the text's log10 probability under add-one smoothed
    word counts, ``score`` that under the class model.  A NULL or empty text
    is one end.  Repeated rows count as often as they occur.  Ids must be
    integers.  ``parts`` is into how many tasks the vocabulary is dealt, by
    default two for each shuffle partition.
    """
    parts = parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text_col).alias("text"))
    blocks = materialise(rows.mapInArrow(_blocks, BLOCK), "token-blocks")
    asked = blocks.select("block", "words", "counts").mapInArrow(_ask(parts), "part int, block long, words binary, counts binary")
    answers = materialise(
        asked.groupBy("part").applyInArrow(
            _answer(FREQUENT), "block long, part int, counts binary, known long, tokens long, top array<struct<word: long, n: long>>"
        ),
        "word-counts",
    )
    known, tokens = answers.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    top = answers.select(F.inline("top")).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([word for word, _ in top], np.int64).view(np.uint64))
    bigrams = _summed(blocks.select("held", "sizes", "codes", "words").mapInArrow(_bigrams(frequent), "pair long, n long"), len(frequent) + 2)
    of = exchange(bigrams, len(frequent), min(CLASSES, max(len(frequent), 1)))
    member = np.eye(int(of.max()) + 1)[of]
    met = blocks.select("block", "held", "sizes", "codes", "words").mapInArrow(
        _neighbours(frequent, of, parts), "part int, block long, words binary, met binary, slots binary, n binary"
    )
    assign = _assign(frequent, of, member.T @ bigrams @ member)
    classes = materialise(met.groupBy("part").applyInArrow(assign, "block long, part int, classes binary, named long"), "word-classes")
    named = classes.agg(F.coalesce(F.sum("named"), F.lit(0))).first()[0]
    both = answers.select("block", "part", "counts").join(classes.select("block", "part", "classes"), ["block", "part"])
    replies = both.groupBy("block").agg(F.collect_list(F.struct("part", "counts", "classes")).alias("answers"))
    asking = blocks.select("block", "ids", "held", "sizes", "codes", "words").join(replies, "block", "left")
    lines = materialise(asking.mapInArrow(_lines(int(of[len(frequent)]), parts), LINE), "class-lines")
    joint = _summed(lines.select("held", "sizes", "classes").mapInArrow(_class_bigrams(len(member.T)), "pair long, n long"), len(member.T))
    scored = lines.mapInArrow(
        _score(fit(joint, tokens, known, named)),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model learned from six documents in seven."""
    return score_documents(read_documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
