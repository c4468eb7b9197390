"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import bpe
from tallyframe.llm.storage import read_documents
from tallyframe.llm.words import frees_memory, strings, text_chunks

REMEMBERED = 500_000
SEPARATOR = b"\0\0\0\0"
#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(library: Tokenizer) -> dict[bytes, int]:
    """The vocabulary by the bytes of its tokens.

    Printable characters of Latin-1 stand for their own byte, the other bytes
    in turn for the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own)}
    return {bytes(map(alphabet.__getitem__, token)): i for token, i in library.get_vocab(with_added_tokens=False).items()}


class SpacedEncoder:
    """Ids of whole texts, put together from those of their parts between spaces.

    The vocabulary splits a text before every single space that follows and
    precedes other characters, so such parts are encoded once and remembered.
    Texts where a space meets more white space after it, begins or ends the
    text, or that hold special strings, are encoded as a whole.  Single parts
    go through tiktoken, which gives the same ids several times faster.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.parts = tiktoken.Encoding("parts", pat_str=PATTERN, mergeable_ranks=_byte_ranks(self.library), special_tokens={})
        self.known: dict[str, bytes | None] = {}

    def _part(self, word: str) -> bytes | None:
        """Ids of a space and ``word``; none where the rest of the text may matter."""
        if not word or word[0].isspace() or "<|" in word and any(s in word for s in self.special):
            return None
        return array("I", self.parts.encode_ordinary(f" {word}")).tobytes()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; NULL has none."""
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        encoded = lists.flatten().dictionary_encode()
        codes, offsets = encoded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        known, table = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        for word in strings(encoded.dictionary):
            ids = known.get(word, 0)
            if ids == 0:
                ids = known[word] = self._part(word)
            table.append(ids)
        unclear = np.fromiter((ids is None for ids in table), bool, len(table))
        whole = np.maximum.reduceat(unclear[codes], offsets[:-1]) if len(texts) else unclear
        firsts = strings(encoded.dictionary.take(pa.array(codes[offsets[:-1]])))
        out = []
        for i, (a, b, skip) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), whole.tolist())):
            if skip:
                ids = self.library.encode(texts[i].as_py(), add_special_tokens=False).ids
                out.append(array("I", ids).tobytes())
            else:
                first = array("I", self.parts.encode_ordinary(firsts[i])).tobytes()
                out.append(first + b"".join(map(table.__getitem__, codes[a + 1 : b].tolist())))
        return out


def best_fit(lengths: list[int], capacity: int, items: list[int], bins: list[list[int]]) -> list[list[int]]:
    """``bins`` with ``items`` added, the longest first, each where it leaves the least room.

    Bit ``n`` of ``open_rooms`` says that some bin has room for exactly ``n``.
    """
    rooms: dict[int, list[int]] = defaultdict(list)
    bins = [list(b) for b in bins]
    for i, own in enumerate(bins):
        rooms[capacity - sum(map(lengths.__getitem__, own))].append(i)
    open_rooms = sum(1 << n for n in rooms)
    for item in sorted(items, key=lambda i: -lengths[i]):
        n = lengths[item]
        if fitting := open_rooms >> n:
            room = (fitting & -fitting).bit_length() - 1 + n
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        rooms[room - n].append(at)
        open_rooms |= 1 << (room - n)
    return bins


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins filled greedily, whose smallest item then gives way to two that fill its place and the room better.

    A bin is filled with the longest item that fits, again and again.  As
    long as room is left, its smallest item is exchanged for the two unused
    items that fit best.  Items of up to a sixth of a bin wait until the end:
    used up early, they would be missing where only they fit.  Bit ``n`` of
    ``free`` says that an unused item of length ``n`` exists, bit ``capacity
    - n`` of ``mirror`` the same, so that shifting one against the other
    shows all pairs with a given sum at once.
    """
    unused: dict[int, list[int]] = defaultdict(list)
    small = [i for i, n in enumerate(lengths) if 6 * n <= capacity]
    for i in range(len(lengths) - 1, -1, -1):
        if 6 * lengths[i] > capacity:
            unused[lengths[i]].append(i)
    free = sum(1 << n for n in unused)
    mirror = sum(1 << (capacity - n) for n in unused)

    def take(n: int) -> tuple[int, int]:
        nonlocal free, mirror
        item = unused[n].pop()
        if not unused[n]:
            free ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return n, item

    def pair(most: int, least: int) -> tuple[int, int] | None:
        for total in range(most, least, -1):
            fitting = free & (mirror >> (capacity - total))
            while fitting:
                n = fitting.bit_length() - 1
                if 2 * n != total or len(unused[n]) > 1:
                    return n, total - n
                fitting ^= 1 << n
        return None

    bins = []
    while free:
        own = [take(free.bit_length() - 1)]
        room = capacity - own[0][0]
        while room and (fitting := free & ((1 << (room + 1)) - 1)):
            own.append(take(fitting.bit_length() - 1))
            room -= own[-1][0]
        while room:
            smallest = min(own)
            if not (better := pair(room + smallest[0], smallest[0])):
                break
            own.remove(smallest)
            own += [take(better[0]), take(better[1])]
            n, item = smallest
            if not unused[n]:
                free |= 1 << n
                mirror |= 1 << (capacity - n)
            unused[n].append(item)
            room += n - sum(better)
        bins.append([item for _, item in own])
    return best_fit(lengths, capacity, small, bins)


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` (1 to ``capacity`` each) in bins whose sums are at most ``capacity``.

    Bins come from :func:`best_two_fit`.  Exchanges can leave later bins
    worse off than no exchange at all, so the lengths are also packed without
    any, and the packing with fewer bins stands.
    """
    return min(best_two_fit(lengths, capacity), best_fit(lengths, capacity, list(range(len(lengths))), []), key=len)


def tokenised_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32[, ids])``: each document's ids and the separator 0, cut if longer than ``capacity``.

    All pieces but the first of a cut document are full.
    """

    @frees_memory
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder(vocabulary_path)  # built in a fraction of a second; kept, it would fill idle Python processes
        for chunk in text_chunks(batches):
            owner, rows = [], []
            for i, ids in enumerate(encoder(chunk["text"])):
                ids += SEPARATOR
                start, total, piece = 0, len(ids) // 4, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    own = ids[4 * start : 4 * (start + length)]
                    owner.append(i)
                    rows.append((piece, start, length, zlib.crc32(own), *([own] if keep_ids else [])))
                    start, piece = start + length, piece + 1
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([chunk["id"].take(pa.array(owner)), *columns], ["id", "piece", "start", "length", "ids_crc32", "ids"][: 1 + len(columns)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(tokenise, f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = 2048, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document with ``sequence_id`` and ``offset``, their place in a training sequence.

    Only the pieces' lengths are shuffled (with ``keep_ids`` the ids too).
    Each task packs its share, some hundred thousand pieces at Spark's usual
    partition size; that leaves one partly filled sequence or so for each
    task.  Sorting first makes a task that runs again pack alike.  A NULL or
    empty text is a piece of one separator.  Repeated rows are packed as often
    as they occur.
    """

    @frees_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        bins = pack_lengths(lengths.tolist(), capacity)
        order = np.array([i for own in bins for i in own])
        sizes = np.array([len(own) for own in bins])
        packed, number = lengths[order], np.repeat(np.arange(len(bins)), sizes)
        before = np.cumsum(packed) - packed
        offsets = before - before[np.cumsum(sizes) - sizes][number]
        sequence = (TaskContext.get().partitionId() << 32) + number
        out = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))
        yield from out.to_batches(max_chunksize=100_000)

    pieces = tokenised_pieces(docs, vocabulary_path, capacity, keep_ids, id_col, text_col)
    dealt = pieces.repartition(F.xxhash64("ids_crc32", "id", "piece"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, folder), bpe.tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))
