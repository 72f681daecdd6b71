"""Token ids of whole texts, from a tokenizer file, with each distinct word encoded once per worker.

Byte-pair encoding is slow for long rare words, while most words of a corpus repeat. The
tokenizers this module serves never join characters across white space, so a text's ids are
its words' ids in a row; words are looked up and only unseen ones are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words and word parts kept per worker. Beyond it a store starts afresh, so memory stays bounded.
KEPT_WORDS = 250_000
KEPT_PARTS = 400_000
LONGEST_KEPT = 1000
CONTROL = regex.compile("[\x1c-\x1f]")
PARTS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_signs() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one visible character: itself if it is one, else from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Parts(dict):
    """Ids, as bytes, of lower-case letters, single digits and runs of signs, found on first use."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        super().__init__()
        self.tokenize, self.signs = tokenizer.model.tokenize, byte_signs()
        self.ids = [np.array(i, kind).tobytes() for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KEPT_PARTS:
            self.clear()
        ids = self.ids
        found = b"".join([ids[t.id] for t in self.tokenize(part.encode().decode("latin-1").translate(self.signs))])
        self[part] = found
        return found


class Words(dict):
    """Ids, as bytes, of whole words, found on first use. Plain words are put together from their parts."""

    def __init__(self, encode: Callable[[str], bytes], parts: Parts | None = None):
        super().__init__()
        self.encode, self.parts = encode, parts

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if self.parts is None or "'" in word or "<|" in word:
            found = self.encode(word)
        elif word.isalpha():
            found = self.parts[word]
        else:
            found = b"".join([self.parts[p] for p in PARTS.findall(word)])
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found


class WordEncoder:
    """Encodes texts to the bytes of their ids, little-endian, ``width`` bytes each.

    Gives what ``Tokenizer.encode(text, add_special_tokens=False)`` gives for a tokenizer that
    lower-cases, drops white space and splits letters, single digits and other signs.
    """

    def __init__(self, path: str, width: int):
        self.tokenizer, self.kind = Tokenizer.from_file(path), np.dtype(f"<u{width}")
        self.plain = Words(self.encode_whole, Parts(self.tokenizer, self.kind))
        self.other = Words(self.encode_whole)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if CONTROL.search(text):
            return self.encode_whole(text)
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return b"".join([self.other[w] for w in text.split()])
        words = self.plain
        return b"".join([words[w] for w in text.lower().split()])


@lru_cache(maxsize=2)
def encoder(path: str, width: int = 4) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its store of words serves all tasks of the worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, width)


def encode_all(texts: Iterable[str | None], path: str, width: int = 4) -> list[bytes]:
    """Ids of every text as bytes; a null text has none."""
    e = encoder(path, width)
    return [e.encode(t) for t in texts]
