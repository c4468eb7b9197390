"""Token counts, encoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from llm.conftest import ODD_TEXTS
from tallyframe.llm.encoding import encode_texts
from tallyframe.llm.packing import best_fit, pack_documents, pack_lengths
from tallyframe.llm.token_counts import count_tokens, merged_length

ALPHABET = ["a", "b", "the", "ing", "É", "Σ", "σς", "İ", "'s", "7", "½", "漢", "😀", "́", "\x85", "\xa0", " ", " ", "  ", "\n", "\t", "<|endoftext|>", "<|start", "...", "#$"]


def random_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choice(ALPHABET) for _ in range(draw.randint(0, 15))) for _ in range(n)]


def test_counts_and_ids_equal_the_library(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), random_texts(400) + ODD_TEXTS
    docs = documents(texts)
    counts = {r.doc_id: r for r in count_tokens(docs, path, limit=50).collect()}
    encoded = {r.doc_id: r for r in encode_texts(docs, path).collect()}
    digests = {r.doc_id: r for r in encode_texts(docs, path, digest=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[i].n_tokens, counts[i].n_bytes, counts[i].over_limit) == (len(ids), len((text or "").encode()), len(ids) > 50)
        assert np.frombuffer(encoded[i].ids, "<u4").tolist() == ids
        assert encoded[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[i].ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_merging_takes_the_leftmost_of_equal_pairs():
    ranks = {("a", "a"): 0, ("aa", "a"): 1}
    assert merged_length(list("aaa"), ranks) == 1
    assert merged_length(list("aaaa"), ranks) == 2
    assert merged_length(["a"], ranks) == 1


def test_empty_tables(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    assert count_tokens(documents([]), path).count() == encode_texts(documents([]), path).count() == 0
    assert pack_documents(documents([]), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def test_packed_pieces_give_back_every_document(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), random_texts(300) + ODD_TEXTS
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(texts), path, capacity=64, keep_ids=True).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(r.ids)
        pieces[r.doc_id].append((r.piece, r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        assert [x for _, _, ids in own for x in ids] == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p for p, _, _ in own] == list(range(len(own))) and all(len(ids) == 64 for _, _, ids in own[1:])
        assert [s for _, s, _ in own] == [sum(len(x[2]) for x in own[:k]) for k in range(len(own))]
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64


def test_two_items_replace_the_smallest():
    # Filling greedily leaves 6+3 in a bin of 10; 2+2 in place of the 3 fill it.
    assert sorted(map(sorted, pack_lengths([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]
    draw = random.Random(3)
    lengths = [draw.randint(1, 100) for _ in range(3000)]
    bins = pack_lengths(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert len(bins) <= sum(lengths) / 100 * 1.01 + 1


def test_no_more_bins_than_best_fit_needs():
    draw = random.Random(8)
    for n, length in ((3000, lambda: draw.gauss(900, 150)), (3000, lambda: draw.uniform(1, 2048)), (5000, lambda: draw.lognormvariate(6, 1)), (50, lambda: 2048)):
        lengths = [min(2048, max(1, int(length()))) for _ in range(n)]
        bins = pack_lengths(lengths, 2048)
        assert sorted(i for b in bins for i in b) == list(range(n)) and all(sum(lengths[i] for i in b) <= 2048 for b in bins)
        assert len(bins) <= len(best_fit(lengths, 2048, list(range(n)), []))
    assert pack_lengths([], 2048) == []
