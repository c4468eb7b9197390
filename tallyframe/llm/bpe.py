"""The byte-pair vocabulary of a tokenizer file, and how it cuts a word into pieces before merging."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordVocabulary:
    """Merges, ids and special strings of a lower-casing vocabulary whose last symbols carry an end-of-word mark.

    White space separates pieces and is dropped, so a text's tokens are those
    of its words in order, and each distinct word needs work only once.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._library = Tokenizer.from_file(path)

    def pieces(self, word: str) -> list[str]:
        """The strings merged on their own, in the byte alphabet of the vocabulary; special strings are left as they are."""
        if "<|" in word:
            return [p for part in self._special.split(word) if part for p in ([part] if part in self.special else self._plain(part))]
        return self._plain(word)

    def _plain(self, word: str) -> list[str]:
        if word.isascii() and word.isprintable():
            return ASCII_PIECES.findall(word.lower())
        text = self._library.normalizer.normalize_str(word)
        return [piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]


@lru_cache(maxsize=4)
def load(path: str) -> WordVocabulary:
    """The vocabulary, read once in each Python process."""
    return WordVocabulary(path)


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
