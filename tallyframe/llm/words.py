"""Arrow and numpy helpers that the text operators share inside their tasks.

A word is a run of characters other than space and the control characters
tab to carriage return.  Texts are cut into words once per chunk and encoded
as codes into the chunk's distinct words, so an operator does its own work
once for each distinct word and spreads it over the texts with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def free_memory() -> None:
    """Give unused memory back to the system.

    Spark keeps Python processes for later tasks, several for each core, and
    their allocators would hold what the largest chunk so far needed.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # numpy's arrays and Python's large objects lie there too


def frees_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task``, a function for ``mapInArrow``, giving back what it used when it is done."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        free_memory()

    return run


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut by whole rows so that the texts of each have about ``max_bytes`` (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
            free_memory()


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row after the other, for tables whose rows hold large arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(codes, offsets, vocabulary)``: text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``; NULL has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes, vocabulary = encoded.indices.to_numpy(), encoded.dictionary
    offsets = offsets - offsets[0]
    empty = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py() if len(vocabulary) else -1
    if empty >= 0:  # texts that begin or end with white space
        real = codes != empty
        offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
        codes = codes[real]
    return codes, offsets, vocabulary


def strings(array: pa.Array) -> list[str]:
    """The values as Python strings, by a way much faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each slice ``offsets[i]:offsets[i + 1]``; empty slices give 0."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value stirred so that every bit of the result depends on every bit of the input."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same on every machine."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, strings(vocabulary)), np.uint64, len(vocabulary))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive values, built from halves; shorter input gives none."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    whole, span, out, done = hashes, 1, None, 0
    while True:
        if size & span:
            part = whole[done : done + len(hashes) - size + 1]
            out = part if out is None else mix(out * np.uint64(3) + part)
            done += span
        if done == size:
            return mix(out)
        whole = mix(whole[: len(whole) - span] * np.uint64(5) + whole[span:])
        span *= 2
