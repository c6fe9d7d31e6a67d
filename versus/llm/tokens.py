"""Encoding texts with a stored tokenizer, each distinct word once.

The file is read where the job starts and travels to the tasks as text, so the
workers need no copy of it.
"""

from __future__ import annotations

import os
import re
from array import array

# Words remembered by one Python worker, across the tasks it runs. Common ones soon return after a clearance.
REMEMBERED = 1_000_000
LETTERS = "à-öø-ÿ"
_ENCODERS: dict[tuple[type, str], object] = {}


def encoder(kind: type, definition: str):
    """This worker's encoder of ``kind`` for a tokenizer definition; made once and kept."""
    if (kind, definition) not in _ENCODERS:
        _ENCODERS[kind, definition] = kind(definition)
    return _ENCODERS[kind, definition]


def read_definition(path: str) -> str:
    """The tokenizer definition stored in the JSON file at ``path``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """A dictionary that finds what it lacks by calling ``find``."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        value = self[key] = self.find(key)
        return value


class WordEncoder:
    """Token ids of words by a byte-level tokenizer, with a short way for plain ones.

    A word that matches ``plain`` (letters, with a space before them or not, then perhaps a
    comma or full stop) needs no normalising or splitting; the tokenizer's model gets it straight.
    """

    def __init__(self, definition: str, plain: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.plain = re.compile(plain)
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in (32, *range(0xC0, 0x100))}
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ("", ",", ".")}

    def encode(self, word: str) -> list[int]:
        """Ids of ``word``, the same as in an encoding of the word alone."""
        match = self.plain.fullmatch(word)
        if not match:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, mark = match.groups()
        letters = letters.replace(" ", self.spelling[32]) if letters.isascii() else letters.translate(self.spelling)
        return [t.id for t in self.model.tokenize(letters)] + self.marks[mark]


class PieceEncoder(WordEncoder):
    """Token ids of texts, for tokenizers that ignore case and drop white space.

    Such a text's ids are those of its words, one after the other, and most words
    occur again and again.
    """

    def __init__(self, definition: str):
        super().__init__(definition, rf"([a-z{LETTERS}]+)([,.]?)")
        self.letters = re.compile(f"[a-z{LETTERS}]+")
        self.known = Remembered(self._find)
        self.closing = {ord(mark): array("I", self.marks[mark]).tobytes() for mark in (",", ".")}

    def _find(self, word: bytes) -> bytes:
        """Ids of a word that is not remembered; one that a comma or full stop closes is put together."""
        if word.isalpha():
            return array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        if word[-1] in self.closing and (word[:-1].isalpha() or self.letters.fullmatch(word[:-1].decode())):
            return self.known[word[:-1]] + self.closing[word[-1]]
        text = word.decode()
        if self.letters.fullmatch(text):
            return array("I", [t.id for t in self.model.tokenize(text.translate(self.spelling))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # A special token has a case of its own, so texts that may hold one are encoded whole.
        return [
            array("I", self.tokenizer.encode(t.decode(), add_special_tokens=False).ids).tobytes() if t and b"<|" in t
            else b"".join(map(self.known.__getitem__, (t or b"").lower().split()))
            for t in texts
        ]
