"""Byte-level BPE encoding of whole texts with a cache of words.

Encoding a text word by word gives the ids of encoding it at once, because the splitting
rule of this tokenizer family always breaks before a space that separates two words.
Words repeat so often that most of the work becomes a dictionary lookup.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

CACHED_WORDS = 200_000
# Longer stretches go to the tokenizer itself; the rank encoder below is fast on short ones.
SHORT = 1000
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space between white space and white space or the end of the text belongs to a run that
# must be encoded together.
LONG_GAP = re.compile(r" (?:(?<=\s\s)|(?<=\A\s))(?=\s|\Z)")


class WordEncoder(dict):
    """Maps a word to the ids of a space and that word, as little-endian 32-bit bytes.

    ``encode`` gives the ids of a whole text, the same as the tokenizer's own ``encode``
    with ``add_special_tokens=False``.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added]
        # In this family an id is also the rank of its merge, so the same vocabulary serves
        # an encoder with a lower cost per call.
        special = set(self.tokenizer.get_added_tokens_decoder())
        ranks = {b: i for i, b in enumerate(token_bytes(path)) if i not in special}
        self.ranked = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def plain(self, text: str) -> bytes:
        if len(text) <= SHORT and not self.has_special(text):
            ids = self.ranked.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < SHORT:
            ids = array("I", self.ranked.encode_ordinary(" " + word)).tobytes()
        else:
            ids = self.plain(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if LONG_GAP.search(text) or self.has_special(text):
            return self.plain(text)
        words = text.split(" ")
        return b"".join([self.plain(words[0]) if words[0] else b"", *map(self.__getitem__, words[1:])])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; each Python worker loads it once."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    tokenizer = Tokenizer.from_file(path)
    # Byte-level vocabularies write printable bytes as themselves and the others, in order,
    # as the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    out = []
    for i in range(tokenizer.get_vocab_size(with_added_tokens=True)):
        token = tokenizer.id_to_token(i)
        out.append(added.get(i) or (bytes(byte_of[c] for c in token) if token else b""))
    return out
