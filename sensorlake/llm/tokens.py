"""Token ids of whole texts, word by word, with a bounded memory of words already encoded."""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from tokenizers import Tokenizer

#: The tokenizer's file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Id after each document.
END_ID = 1
#: Words that a Python worker keeps with their ids, about 200 bytes each. As many again are kept from before, and come back if they occur.
KEPT_WORDS = 500_000
#: What may follow the letters of a word.
MARKS = b".,;:!?)\"'*#$-"
#: How the vocabulary cuts words into pieces before it merges characters.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it shows, or else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merged = self.tokenizer.model.tokenize
        self.characters = byte_characters()
        self.earlier: dict[bytes, bytes] = {}

    def start_anew(self) -> None:
        self.earlier = dict(self)
        self.clear()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encoded(word)
        self[word] = ids
        return ids

    def encoded(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters alone are one piece, which needs no normalizing
            return self.piece(word.decode())
        letters = word.rstrip(MARKS)
        if len(letters) < len(word) and letters.isalpha():
            return self[letters] + self[word[len(letters) :]]
        text = word.decode()
        if max(text) >= "\u0250" or b"<|" in word:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(found)}I", *found)
        lower = text.lower()  # below U+0250, normalizing changes nothing else
        pieces = [lower] if lower.isalpha() else PIECES.findall(lower)
        if len(pieces) == 1:
            return self.piece(pieces[0].encode().decode("latin-1").translate(self.characters))
        return b"".join([self[p.encode()] for p in pieces])

    def piece(self, characters: str) -> bytes:
        found = [t.id for t in self.merged(characters)]
        return pack(f"<{len(found)}I", *found)


class WordEncoder:
    """Encodes texts with a tokenizer that ignores letter case and has no token across white space.

    For such a tokenizer, and only for such, a text's ids are those of its words one
    after another. Texts repeat words, so most are looked up instead of encoded.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.words = WordIds(path)
        self.kept_words = kept_words

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids; none for null."""
        if len(self.words) > self.kept_words:
            self.words.start_anew()
        data = (text or "").encode("utf-8", "replace")
        if b"<|" not in data:  # special tokens are told from other text by their case
            data = data.lower()
        return np.frombuffer(b"".join(map(self.words.__getitem__, data.split())), "<u4")


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """The Python worker's encoder, which lives as long as the worker."""
    return WordEncoder(path)
