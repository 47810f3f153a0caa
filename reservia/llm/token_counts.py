"""Exact token counts of whole texts without shuffling a word.

A byte-level tokenizer first cuts a text into pieces and then encodes each
piece on its own, so a text's count is the sum over its pieces. Counts come
from two tiers of lookup. The first is a broadcast table with the token counts
of the most frequent pieces, taken from a bounded sample of the texts; it saves
time and never changes a result. Whatever it lacks is encoded by the tokenizer
itself, once per worker, and remembered there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Added to the count of a piece that borders on more white space, whose cut depends on its neighbours.
_UNEVEN = 1 << 60


class PieceCounts(dict):
    """Token counts by piece: frequent ones given, the others encoded when first asked for.

    A key is a word between spaces, with the space before it. No piece reaches
    across such a border unless the white space goes on there; a text with
    that is cut by the tokenizer itself.
    """

    def __init__(self, tokenizer: str, frequent: dict[str, int], most: int):
        super().__init__(frequent)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.frequent, self.most = frequent, most
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
            self.update(self.frequent)
        uneven = piece[:1] == " " and (piece[1:2].isspace() or piece[-1].isspace())
        n = self[piece] = self.encoded(piece) + _UNEVEN * uneven
        return n

    def of_text(self, text: str) -> int:
        if any(special in text for special in self.specials):
            return self.encoded(text)
        first, *others = text.split(" ")
        n = self[first] + sum(map(self.__getitem__, map(" ".__add__, others)))
        if n < _UNEVEN:
            return n
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return sum(self[text[start:end]] % _UNEVEN for _, (start, end) in cut)


def frequent_pieces(
    docs: DataFrame, tokenizer: str, text_col: str, sample_rows: int, most: int
) -> dict[str, int]:
    """Token counts of the ``most`` frequent words of about ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    words = docs.sample(share, 0).select(F.explode(F.split(text_col, " ")).alias("word"))
    top = (
        words.filter(F.length("word").between(1, 40) & ~F.col("word").rlike(r"\s"))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    )
    pieces = [" " + row.word for row in top.select("word").toLocalIterator()]
    counts = PieceCounts(tokenizer, {}, most + 1)
    return {piece: counts.of_text(piece) for piece in pieces}


def token_count(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    sample_rows: int = 2000,
    frequent: int = 50_000,
    cached: int = 600_000,
) -> Column:
    """A column for ``docs`` with the number of tokens of each whole text, as a long.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; it is
    read here and sent to the workers. Strings of special tokens in a text count
    as that token, the library's default, and none are added. NULL and empty
    texts have 0 tokens. ``sample_rows`` and ``frequent`` bound the sample and
    the broadcast table, ``cached`` the pieces that one worker remembers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    table = frequent_pieces(docs, tokenizer, text_col, sample_rows, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, table))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PieceCounts(*shared.value, cached)
        for texts in batches:
            yield pd.Series([counts.of_text(text) for text in texts], dtype="int64")

    return count(F.coalesce(F.col(text_col), F.lit("")))
