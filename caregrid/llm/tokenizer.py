"""Token ids of whole texts, with each word encoded once and then looked up."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel


class TextEncoder:
    """Turns texts into token ids, as little-endian 32-bit bytes.

    Texts repeat their words, and a tokenizer that drops white space encodes every word by itself,
    so its words are encoded once and remembered; beyond ``limit`` words the memory starts anew.
    Where the file also folds case and splits words from punctuation, a word of Latin letters goes
    straight to the file's merges, which give the same ids for a third of the time. Both are tried
    on a few words at the start. Any other tokenizer gets the whole text. Null texts
    have no ids.
    """

    def __init__(self, definition: str, limit: int = 600_000):
        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.bytes_as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[str, bytes] = {}
        whole = self._encode
        self.by_word = whole("The end\n  was. ") == whole("The") + whole("end") + whole("was.")
        self.by_letters = self.by_word and all(
            whole(word) == self._merge(word.lower()) and whole(word + ".") == whole(word) + whole(".")
            and whole(word + ",") == whole(word) + whole(",")
            for word in ("The", "a", "etc", "u", "don", "Straße", "naïveté", "ÉCOLE"))

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = self.bytes_as_letters(letters)[0][0]
        return np.fromiter((token.id for token in self.tokenizer.model.tokenize(letters)), "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if self.by_letters:
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return self[word[:-1]] + self[word[-1]]
            # Latin letters below this one have one lower-case form and no accents apart.
            if word.isalpha() and max(word) < "ɐ":
                lower = word.lower()
                if lower.isalpha():
                    return self._merge(lower) if lower == word else self[lower]
        return self._encode(word)

    def __getitem__(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self._word(word)
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[word] = ids
        return ids

    def __call__(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        for text in texts:
            if not text:
                yield b""
            elif self.by_word:
                words = text.replace("\n", " ").split(" ")
                found = list(map(self.known.get, words))
                if None in found:
                    found = [self[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
                yield b"".join(found)
            else:
                yield self._encode(text)


def tokenizer_definition(path: str) -> str:
    """A tokenizer file's content, which tasks get from the driver; executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer, kept for all batches that a Python worker gets."""
    return TextEncoder(definition)
