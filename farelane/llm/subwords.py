"""Tokenizer files opened once per worker, with the tokens of simple words remembered."""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence

#: Distinct words whose tokens a worker keeps.
CACHED_WORDS = 150_000

# Letters of Western languages, with at most one space before them and ASCII punctuation behind.
_SIMPLE = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def byte_of_character() -> dict[str, int]:
    """The byte behind each character in which a byte-level vocabulary is written.

    Printable Latin-1 characters stand for themselves, all other bytes, in order, for
    the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(x): x for x in shown} | {chr(0x100 + n): x for n, x in enumerate(hidden)}


class Subwords:
    """A byte-level BPE tokenizer file and its tokens for words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._characters = {byte: character for character, byte in byte_of_character().items()}
        self._known: dict[str, array] = {}

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, by the tokenizer itself."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _unsplit(self, text: str) -> array:
        if text not in self._known:
            written = text.encode().decode("latin-1").translate(self._characters)
            self._known[text] = array("I", [x.id for x in self.tokenizer.model.tokenize(written)])
        return self._known[text]

    def encode_words(self, words: list[str], lower: bool = False) -> list[Sequence[int]]:
        """The ids of each word, the same as :meth:`encode_batch` gives.

        Letters and the punctuation behind them are always split, so their tokens are
        looked up one by one; every other word goes through the tokenizer. ``lower``
        tells that the tokenizer puts texts in lower case.
        """
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        simple = [_SIMPLE.fullmatch(word) for word in words]
        others = iter(self.encode_batch([word for word, match in zip(words, simple) if not match]))
        found = []
        for match in simple:
            if match:
                letters, marks = match.groups()
                ids = self._unsplit(letters.lower() if lower else letters)
                found.append(ids + self._unsplit(marks) if marks else ids)
            else:
                found.append(next(others))
        return found
