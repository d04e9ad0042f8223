"""Byte-pair vocabularies of public tokenizers, read from their files' bytes and cached per process.

Token ids travel as binary columns of little-endian unsigned 32-bit integers: compact, and ready for
Spark's own ``sha2``, ``crc32`` and ``octet_length``.
"""

from __future__ import annotations

import base64
import json
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How text is split before byte pairs are merged, as the rank files' own notes state it.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split of the lower-case vocabulary with word ends.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: Strings whose ids a process keeps at hand, at some 200 bytes each.
REMEMBERED = 250_000


def pack_ids(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Remembered(dict):
    """The ids that ``make`` gives for each string met so far. It starts afresh when full."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class ByteVocabulary:
    """A vocabulary of byte ranks: text to ids, and ids back to bytes."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        self.split = regex.compile(BYTE_SPLIT).findall
        self.encoding = tiktoken.Encoding("ranks", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def encode(self, text: str) -> bytes:
        return pack_ids(self.encoding.encode_ordinary(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class WordVocabulary:
    """A lower-case vocabulary whose tokens know whether they end a word.

    Merging runs in the rank-based encoder, with one blank standing for the word end: blanks never
    occur inside a word. Texts that spell out a special token, or use letters so new that libraries
    disagree whether they are letters, go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: bytes):
        spec = json.loads(tokenizer_file)
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.new = {c for c in regex.findall(r"[\p{L}\p{N}\p{M}]", every) if unicodedata.category(c) == "Cn"}
        added = [t["content"] for t in spec["added_tokens"]]
        self.marks = [*added, *"\x1c\x1d\x1e\x1f"]  # the last four are white space to Python alone
        self.words, self.parts = Remembered(self._word), Remembered(self._part)
        to_byte = {char: byte for byte, char in _printable_bytes().items()}
        ranks, self.ends_sentence = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, rank in spec["model"]["vocab"].items():
            if token not in added:
                core = token.removesuffix("</w>")
                ranks[bytes(to_byte[c] for c in core) + b" " * (core != token)] = rank
                self.ends_sentence[rank] = core != token and core[-1:] in (".", "!", "?")
        self.split = regex.compile(WORD_SPLIT).findall
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.marks) or not text.isascii() and not self.new.isdisjoint(text):
            return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([self.words[w] for w in text.split()])

    def _word(self, word: str) -> bytes:
        # Lower case goes letter by letter, without the special form of a final sigma.
        parts = self.split(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())
        return b"".join([self.parts[p] for p in parts])

    def _part(self, part: str) -> bytes:
        return pack_ids(self.encoding.encode_ordinary(part + " "))


def _printable_bytes() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_vocabulary(ranks_file: bytes) -> ByteVocabulary:
    """The vocabulary of a rank file's bytes, built once per process."""
    return ByteVocabulary(ranks_file)


@lru_cache(maxsize=2)
def word_vocabulary(tokenizer_file: bytes) -> WordVocabulary:
    """The vocabulary of a tokenizer file's bytes, built once per process."""
    return WordVocabulary(tokenizer_file)
