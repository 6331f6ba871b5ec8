"""Byte-level BPE encoding of whole texts, with the ids of the tokenizers library.

``Coder`` gives each text to tiktoken, built from the same tokenizer file, and holds nothing between texts, so a worker's
memory does not grow with the words of a corpus. Texts that tiktoken's pattern search refuses (very long white space) go to the
tokenizers library.

``WordTable`` segments a distinct word once and suits texts with few distinct words. The split pattern of these vocabularies
never joins what stands before a single space to the space and the word after it, so the words of a text are encoded
independently of each other and their ids joined in order. Whatever is irregular (neighbouring white space, very long words, a
text's first word) goes to the tokenizers library as it is.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level vocabularies: contractions, letters, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words a worker keeps (about 250 bytes each); later ones are encoded again for each batch of texts.
TABLE_WORDS = 400_000
LONGEST_KEPT = 64


def _byte_of_character() -> dict[str, int]:
    """Vocabularies write printable Latin-1 bytes as themselves and all others as characters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Coder:
    """Encodes whole texts, each on its own.

    With ``specials``, special tokens written in a text get their own ids, as the library does by default.
    """

    def __init__(self, tokenizer_file: str, specials: bool) -> None:
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.encode_special_tokens = not specials
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        of = _byte_of_character()
        entries = {i: bytes(map(of.__getitem__, t)) for t, i in content["model"]["vocab"].items() if t not in added}
        #: The bytes of each token, by id.
        self.tokens = [b""] * (1 + max([*entries, *added.values()]))
        for i, token in chain(entries.items(), ((i, t.encode()) for t, i in added.items())):
            self.tokens[i] = token
        self.coder = tiktoken.Encoding(
            "texts", pat_str=PATTERN, mergeable_ranks={t: i for i, t in entries.items()}, special_tokens=added
        )
        self.allowed = set(added) if specials else set()

    def _direct(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def _ids(self, text: str) -> bytes:
        try:
            return self.coder.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=()).tobytes()
        except ValueError:  # the pattern search ran out of its stack
            return self._direct(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text as the bytes of 32-bit integers, without begin or end ids; null is encoded as the empty text."""
        return [self._ids(t) if t else b"" for t in texts]


class WordTable(Coder, dict):
    """Word after a space -> its ids, as the bytes of 32-bit integers; None if the word can't stand alone."""

    def __init__(self, tokenizer_file: str, specials: bool) -> None:
        super().__init__(tokenizer_file, specials)
        self.lengths = np.array([len(t) for t in self.tokens])

    def __missing__(self, word: str) -> bytes | None:
        return None if word.strip() != word or not word else self._direct(" " + word)

    def _learn(self, found: set[str]) -> None:
        """Add the words that the table lacks, all encoded in one call."""
        new = [w for w in found if w and w not in self and len(w) <= LONGEST_KEPT and w.strip() == w]
        if not new:
            return
        data = self._ids(" " + " ".join(new))
        ids = np.frombuffer(data, np.int32)
        word_ends = np.cumsum([1 + len(w.encode()) for w in new])
        ends = [0, *(np.searchsorted(np.cumsum(self.lengths[ids]), word_ends) + 1).tolist()]
        self.update((w, data[4 * a : 4 * b]) for w, a, b in zip(new, ends, ends[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text, without begin or end ids; null is encoded as the empty text."""
        split = [(t or "").split(" ") for t in texts]
        firsts = self.library.encode_batch_fast([s[0] for s in split], add_special_tokens=False)
        self._learn(set(chain.from_iterable(s[1:] for s in split)))
        found = []
        for text, words, first in zip(texts, split, firsts):
            rest = list(map(self.__getitem__, words[1:]))
            if None in rest or words[0][-1:].isspace():
                found.append(self._direct(text or ""))
            else:
                found.append(b"".join([np.array(first.ids, np.int32).tobytes(), *rest]))
        while len(self) > TABLE_WORDS:
            self.popitem()  # the latest; frequent words come early
        return found


@cache
def coder(tokenizer_file: str, specials: bool = True) -> Coder:
    """One coder per Python worker, shared by the tasks that it runs."""
    return Coder(tokenizer_file, specials)
