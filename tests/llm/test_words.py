"""What tasks leave behind in Python processes that Spark keeps for later ones."""

from __future__ import annotations

import gc
import os

import pyarrow as pa

from tallyframe.llm import language, near_duplicates
from tallyframe.llm.automaton import SuffixAutomaton
from tallyframe.llm.words import free_memory


def _resident_mb() -> float:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


def test_a_task_gives_its_memory_back(prose):
    words = prose(1, 30_000).split()
    texts = [" ".join(words[i % 29_000 : i % 29_000 + 500]) for i in range(0, 8_000 * 97, 97)]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    assert sum(out.num_rows for out in near_duplicates._sign(iter([batch]))) == len(texts)
    held = _resident_mb()
    free_memory()
    assert held - _resident_mb() < 10


def test_a_task_keeps_no_learned_text():
    def automata():
        gc.collect()
        return sum(isinstance(x, SuffixAutomaton) for x in gc.get_objects())

    before = automata()
    batch = pa.RecordBatch.from_pydict({"row": [1, 2], "text": ["the cat and the dog", "le chat et le chien"]})
    found = pa.Table.from_batches(language._predict({"en": "the and of cat dog", "fr": "le et de chat chien"}, False)(iter([batch])))
    assert found["lang_pred"].to_pylist() == ["en", "fr"]
    assert automata() == before
