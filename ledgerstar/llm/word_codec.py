"""Token ids of texts by a word-end BPE vocabulary of the tokenizers library.

The library splits a text at white space before anything else, so a text's ids are those of its words
in a row. Words recur: each is encoded once and its ids are kept. Words of plain letters, digits and
signs take a short way, straight to the library's merges; all others go through its whole pipeline.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import tokenizers
from tokenizers import pre_tokenizers

from ledgerstar.llm.recent import Recent

TOKENIZER_FILE = "word_bpe_49k.json"
# Bounds on memory only: what was not used lately is encoded again.
_KEPT_WORDS, _KEPT_PARTS = 1 << 20, 1 << 19
_LONGEST_KEPT = 64
# Python takes these control characters for white space, the library does not.
_NO_SPACES = "\x1c\x1d\x1e\x1f"
# Characters whose lower case and kind are the same everywhere: printable ASCII and the letters of Latin-1.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# How the vocabulary parts a lower-case word before merging: endings, letters, single digits, runs of signs.
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordCodec:
    """Encoder for one tokenizer file; equal to the library's ``encode`` without special tokens added."""

    def __init__(self, tokenizer: str):
        self._library = tokenizers.Tokenizer.from_str(tokenizer)
        self._merges = self._library.model.tokenize
        self.size = self._library.get_vocab_size()  # ids are smaller than this
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        # The vocabulary spells bytes as letters; ASCII signs stand for themselves.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelled = {ord(c): spell(c)[0][0] for c in map(chr, range(ord("ß"), ord("ÿ") + 1)) if c.isalpha()}
        self._parts = Recent(self._encode_part, _KEPT_PARTS)
        self._words = Recent(self._encode_word, _KEPT_WORDS, _LONGEST_KEPT)

    def _encode_part(self, part: str) -> bytes:
        return array("i", [t.id for t in self._merges(part if part.isascii() else part.translate(self._spelled))]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            return self._whole(word)
        word = word.lower()
        return self._parts[word] if word.isalpha() else b"".join([self._parts[p] for p in _PARTS.findall(word)])

    def _whole(self, text: str) -> bytes:
        return array("i", self._library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for an empty or null one."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if any(c in text for c in _NO_SPACES) or any(s in text for s in self._special):
            return np.frombuffer(self._whole(text), dtype=np.int32)
        return np.frombuffer(b"".join(map(self._words.__getitem__, text.split())), dtype=np.int32)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the 49k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()
