"""Token counts of whole texts; huge ones are encoded in overlapping chunks that resynchronise.

Where two neighbouring chunks overlap, their encodings soon agree again. They are
spliced behind a token that both have at the same place and that ends a word in
both: the tokenizer's word pattern starts afresh there, so all that follows is
the same as in an encoding of the whole text. If no such token lies in the overlap,
it is doubled.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from versus.llm.tables import slices
from versus.llm.tokens import LETTERS, REMEMBERED, Remembered, WordEncoder, encoder

CHUNK = 32_768
OVERLAP = 512
# Characters at a chunk's end that may belong to a word, or to a special token, cut off there.
UNSETTLED = 64


class TokenCounter(WordEncoder):
    """Counts tokens of a byte-level tokenizer whose words take one space in front of them.

    Its words never join across white space, so a text is counted by its runs of visible
    characters, with the space before them, and every distinct run is encoded once.
    Texts longer than ``chunk`` characters go through chunks.
    """

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        super().__init__(definition, rf"( ?[A-Za-zÀ-ÖØ-Þ{LETTERS}]+)([,.]?)")
        self.chunk, self.overlap = chunk, overlap
        self.known = Remembered(lambda run: len(self.encode(run)))
        visible, blank = r"[\S\x1c-\x1f]", r"[^\S\x1c-\x1f]"
        self.runs = re.compile(f" ?{visible}+|{blank}+(?!{visible})|{blank}+")

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # White space before a special token splits differently, so texts that may hold one are encoded whole.
        return [
            self.count_chunked(t) if len(t) > self.chunk or "<|" in t else sum(map(self.known.__getitem__, self.runs.findall(t)))
            for t in texts
        ]

    def _chunk(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count_chunked(self, text: str) -> int:
        """Number of tokens of ``text``, encoded ``chunk`` characters at a time."""
        total, start, end = 0, 0, min(self.chunk, len(text))
        left, used = self._chunk(text[start:end]), 0  # the first ``used`` tokens of left are counted already
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, end - overlap)
                stop = min(len(text), begin + max(self.chunk, 2 * overlap))
                if begin == start:  # no common border in the whole chunk: take both as one
                    left, end = self._chunk(text[start:stop]), stop
                    break
                right = self._chunk(text[begin:stop])
                splice = self._splice(text, left, start, right, begin, end)
                if splice:
                    total += splice[0] - used
                    left, used, start, end = right, splice[1], begin, stop
                    break
                overlap *= 2
        return total + len(left) - used

    @staticmethod
    def _splice(text: str, left, start: int, right, begin: int, end: int) -> tuple[int, int] | None:
        """How many tokens of ``left`` come before a common border, and how many of ``right``; None without one.

        The first token of ``right`` may be the rest of a word and is not used.
        """

        def border(found, ids, k, offset):
            """Place and id of token ``k`` if it is visible and ends a word."""
            a, b = found.token_to_chars(k)
            ends = k + 1 == len(ids) or found.token_to_word(k) != found.token_to_word(k + 1)
            return (offset + a, offset + b, ids[k]) if ends and text[offset + a : offset + b].strip() else None

        settled, ids = {}, left.ids
        for k in range(len(ids) - 1, -1, -1):
            place = left.token_to_chars(k)
            if start + place[0] <= begin:
                break
            if start + place[1] <= end - UNSETTLED:
                settled[border(left, ids, k, start)] = k + 1
        settled.pop(None, None)
        ids = right.ids
        for k in range(1, len(ids)):
            if begin + right.token_to_chars(k)[1] > end - UNSETTLED:
                return None
            if (found := border(right, ids, k, begin)) in settled:
                return settled[found], k + 1
        return None


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``, and ``over_limit``: more than ``limit`` tokens.

    ``definition`` is the JSON text of a byte-level tokenizer. Special tokens are
    neither added nor treated differently from the tokenizer's default when a text
    contains one. A null text counts as empty; repeated rows each get their row.
    """

    def run(batches):
        counter = encoder(TokenCounter, definition)
        for batch in slices(batches):
            texts = batch.column("text").fill_null("")
            n = pa.array(counter.count(texts.to_pylist()), pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, n, pc.greater(n, limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
