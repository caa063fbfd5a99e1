"""Token counts of whole texts without producing token ids.

No piece of the vocabulary crosses a line break or the start of a run of
spaces, so a text's count is the sum over its pre-tokens: a word with the
spaces before it, a line break, or trailing spaces. Each task counts the pieces
of a distinct pre-token once and joins those counts to every text's pre-token
frequencies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import mul
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
PRE_TOKEN = re.compile(r" *[^ \n]+|\n| +")
LINE_BREAK = "<0x0A>"
# Longer pre-tokens, such as lines of scripts without spaces, rarely return and are not kept, which bounds the memory.
KNOWN_PRE_TOKENS, KNOWN_LENGTH = 1_000_000, 32


def load_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary, checked to keep pre-tokens apart."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if "\n" in piece or SPACE in piece.lstrip(SPACE):
            raise ValueError(f"piece {piece!r} crosses pre-tokens; texts can't be counted by pre-token with this vocabulary")
    return pieces


def count_pieces(pieces: sentencepiece.SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
    """Pieces of each pre-token, from one encoding of all of them set apart by line breaks."""
    ids = np.array(pieces.encode("\n" + "\n".join("" if word == "\n" else word for word in pre_tokens) + "\n"))
    breaks = np.flatnonzero(ids == pieces.piece_to_id(LINE_BREAK))
    return [1 if word == "\n" else n for word, n in zip(pre_tokens, (np.diff(breaks) - 1).tolist(), strict=True)]


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]:
    """The vocabulary and the pre-tokens counted so far; tasks that share a Python worker share both."""
    return load_pieces(model), {}


def count_texts(texts: Iterable[str | None], model: bytes) -> list[int]:
    """Tokens of each text; null and empty texts have none."""
    pieces, known = _vocabulary(model)
    totals = []
    for text in texts:
        # The vocabulary puts one space before a text and writes spaces as SPACE.
        frequency = Counter(PRE_TOKEN.findall(" " + text.replace(SPACE, " "))) if text else Counter()
        new = list(set(frequency).difference(known))
        if new:
            if len(known) > KNOWN_PRE_TOKENS:
                known.clear()
                new = list(frequency)
            known.update(zip(new, count_pieces(pieces, new), strict=True))
        totals.append(sum(map(mul, frequency.values(), map(known.__getitem__, frequency))))
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del known[word]
    return totals


def token_count(text: Column | str, model_file: str) -> Column:
    """Tokens of a text under a SentencePiece vocabulary, without begin or end tokens; null and empty texts have 0."""
    model = Path(model_file).read_bytes()

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_texts((text.as_py() for text in texts), model), pa.int64())

    return F.arrow_udf(count, "long")(text)
