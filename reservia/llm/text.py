"""Words and their hashes, shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split()`` cuts at exactly those, and
none of them occurs inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_count(text: Column) -> Column:
    """Words in ``text`` as a long; 0 for NULL."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long")


def utf8(text: Column) -> Column:
    """``text`` as bytes, with NULL as the empty text."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_hash(key: Column, salt: int) -> Column:
    """A long that looks random, is the same on every run, and differs from salt to salt."""
    return F.xxhash64(F.lit(salt), key)


def packed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row whole as ``row``, with its ``row_id`` and ``row_digest``: names that none of its own can clash with."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{id_col}`").alias("row_id"), F.xxhash64(f"`{text_col}`").alias("row_digest"),
    )


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``packed_rows``."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def without_rows(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``gone`` (``id``, NULL or not, and ``digest``)."""
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
    left = packed_rows(docs, id_col, text_col).join(gone.select("id", "digest"), same, "left_anti")
    return unpacked(left, docs)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def join_hashes(left: np.ndarray, right: np.ndarray, right_length: int) -> np.ndarray:
    """Hashes of runs made of a left run followed by a right run of ``right_length`` words.

    Run hashes are polynomials in one factor, so a run has the same hash
    however it was put together.
    """
    return left * np.uint64(pow(_FACTOR, right_length, _MASK + 1)) + right


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words; empty if there are fewer words."""
    if len(hashes) < length:
        return hashes[:0]
    if length == 1:
        return hashes
    half = length // 2
    left, right = window_hashes(hashes, half), window_hashes(hashes, length - half)
    n = len(hashes) - length + 1
    return join_hashes(left[:n], right[half : half + n], length - half)


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over all 64 bits, one to one."""
    h = hashes ^ (hashes >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))
