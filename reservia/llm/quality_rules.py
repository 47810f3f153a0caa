"""Quality rules that reject text by how well it compresses.

Zstandard shrinks ordinary prose by a factor that depends on little but the
length of the text. Text far above that factor repeats itself; text far below
it is noise, such as encoded data. The whole text and each fixed-size chunk of
it are held against limits for their length: a text fails if it is outside the
limits as a whole, or if more than a third of its bytes lie in chunks that are.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.llm.text import scramble, utf8, window_hashes, word_hashes

#: From this many bytes on: the least and the greatest ratio of plain to compressed size.
BANDS = (
    (0, 0.0, 2.8),
    (256, 1.0, 2.8),
    (1024, 1.3, 3.2),
    (4096, 1.4, 3.8),
    (16384, 1.5, 4.5),
)
CHUNK_BYTES = 4096

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_share double, in_bands boolean"
)


def _in_band(size: int, packed: int, bands: Sequence[tuple[int, float, float]]) -> bool:
    _, least, most = bands[bisect_right(bands, size, key=lambda band: band[0]) - 1]
    return least <= size / packed <= most


def words_in_repeats(words: list[bytes], length: int = 3) -> int:
    """Words inside a run of ``length`` words that the text has at least twice."""
    windows = scramble(window_hashes(word_hashes(words), length))
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + length, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_measures(
    text: Column,
    bands: Sequence[tuple[int, float, float]] = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Struct of counts and compression figures of a text column.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in three-word runs found at least twice.
    ``ratio`` is the plain size over the compressed size, ``odd_share`` the
    share of bytes in chunks outside the limits. NULL counts as the empty text,
    which has no words, ratio 0 and is within the limits.
    """

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress

        def one(data: bytes) -> tuple:
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.strip()]
            size = len(data)
            packed = len(compress(data))
            chunks = [data[i : i + chunk_bytes] for i in range(0, size, chunk_bytes)]
            odd = sum(len(c) for c in chunks if not _in_band(len(c), len(compress(c)), bands))
            return (
                len(words),
                sum(len(word.decode()) for word in words),
                size - len(data.translate(None, b"#*$%&|<>")),
                len(lines) - len(set(lines)),
                words_in_repeats(words),
                size / packed,
                odd / max(size, 1),
                _in_band(size, packed, bands) and 3 * odd <= size,
            )

        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([one(data) for data in texts], columns=names)

    return measure(utf8(text))


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    name: str = "quality_rules",
) -> DataFrame:
    """``docs`` with a struct column ``name``: the measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated runs. ``kept``: neither
    that nor outside the compression limits. Every row stays, NULL and empty
    texts as failed; an earlier column called ``name`` is replaced.
    """
    m = F.col(name)
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)
    return docs.withColumn(name, text_measures(F.col(text_col))).withColumn(
        name, m.withField("base_failed", failed).withField("kept", ~failed & m.in_bands)
    )


def keep_good_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns unchanged."""
    verdict = "_quality_rules"
    return judge_quality(docs, text_col, name=verdict).filter(F.col(verdict).kept).drop(verdict)
