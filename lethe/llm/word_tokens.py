"""Token ids of a tokenizer whose tokens never cross white space, word by word.

Corpora repeat their words, so each word's ids are looked up and only new words are encoded.
New words of plain letters skip the tokenizer's text normalization, which costs more than the
encoding itself. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

MAX_WORDS = 300_000  # remembered in each Python worker; later words are encoded each time
_LETTERS_THEN_MARKS = re.compile(rb"([A-Za-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]+)")


def _only_letters(word: bytes) -> bool:
    """Whether the tokenizer sees only letters. Its normalization splits some into a letter and a
    mark, and it keeps a mark that is not ASCII together with the ASCII marks after it."""
    return word.isalpha() or unicodedata.normalize("NFC", word.decode()).lower().isalpha()


class WordTokens(dict):
    """Ids by word, both as bytes; ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        # The model spells each byte as a printable character.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(128, 256) if chr(i).isalpha()}

    @staticmethod
    @lru_cache(maxsize=4)
    def of(path: str) -> WordTokens:
        """One instance for each file and process."""
        return WordTokens(path)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, without special tokens."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters
            ids = self._letters(word.lower().decode())
        elif (parts := _LETTERS_THEN_MARKS.fullmatch(word)) and _only_letters(parts[1]):
            ids = self[parts[1]] + self[parts[2]]
        else:
            text = word.decode()
            if text.isalpha() and max(text) < "\u0100":
                ids = self._letters(text.lower().translate(self.spelling))
            else:
                ids = b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        if len(self) < MAX_WORDS:
            self[word] = ids
        return ids

    def _letters(self, spelled: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.model.tokenize(spelled)])
