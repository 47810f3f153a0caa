"""A quality classifier made of two compression dictionaries.

One Zstandard dictionary is built from text labelled good, one from text
labelled bad. Text resembles the side whose dictionary shrinks it more, so the
difference of the two compressed sizes over their sum tells how good it is. A
text is compressed in fixed-size chunks, each on its own, which keeps the
difference comparable from short to very long texts. A logistic curve, fitted
on labelled rows that the dictionaries have not seen, turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.llm.text import row_hash, utf8

CHUNK_BYTES = 1024


def _sizes(texts: list[bytes], dictionary: bytes, level: int) -> np.ndarray:
    """Compressed bytes of each text, cut into chunks, with one dictionary."""
    data = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level=level, dict_data=data, write_content_size=False, write_dict_id=False
    ).compress
    return np.array(
        [
            sum(len(compress(t[i : i + CHUNK_BYTES])) for i in range(0, len(t), CHUNK_BYTES))
            for t in texts
        ],
        float,
    )


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the curve; a few hundred kilobytes, whatever the corpus."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0
    level: int = 3

    def difference(self, texts: list[bytes]) -> np.ndarray:
        """From -1 to 1, above 0 where the good dictionary shrinks a text more; 0 if empty."""
        good, bad = _sizes(texts, self.good, self.level), _sizes(texts, self.bad, self.level)
        return (bad - good) / np.maximum(good + bad, 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not self.slope:  # nothing was learned but how common good text is
            return np.full(len(texts), 1 / (1 + np.exp(-self.offset)))
        return 1 / (1 + np.exp(-(self.slope * self.difference(texts) + self.offset)))


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``y`` over ``x``, by Newton steps."""
    scale = x.std() or 1.0
    inputs = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slack = 1e-3 * weights  # keeps the curve finite where the classes do not overlap
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(bend, inputs.T @ (p - y) + slack)
    return float(weights[0] / scale), float(weights[1])


def _pieces(text: Column, most: int) -> Column:
    """Up to ``most`` pieces of ``text``, spread evenly over its whole length; all of it if it has no more."""
    n = F.ceil(F.length(text) / CHUNK_BYTES)
    taken = F.least(n, F.lit(most))
    return F.transform(
        F.sequence(F.lit(0).cast("long"), taken - 1),
        lambda i: F.substr(text, (F.floor(i * n / taken) * CHUNK_BYTES + 1).cast("int"), F.lit(CHUNK_BYTES)),
    )


def _dictionary(pieces: list[bytes], most_bytes: int) -> bytes:
    size = min(most_bytes, sum(map(len, pieces)) // 4)
    try:
        return zstandard.train_dictionary(max(size, 1024), pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it serves
        return b" ".join(pieces)[-most_bytes:]


def fit_quality_model(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_label: int = 4000,
    per_text: int = 16,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit the model on a bounded sample of the labelled rows.

    The sample holds at most ``per_label`` rows of each label, chosen by a hash
    of their id, with up to ``per_text`` pieces of 1,024 characters from all over
    each text; only it reaches the driver. Half of the rows make the
    dictionaries, the other half the curve, weighted so that the score reflects
    how common the labels are. NULL ids, texts and labels teach nothing, nor do
    empty texts. With fewer than 16 usable rows of a label, the model gives
    every text the share of good labels, and 0.5 without any.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    labels = labels.dropna().groupBy("id").agg(F.min("label").alias("label"))
    counts = {0: 0, 1: 0} | {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    order = row_hash(F.col("id"), 3)
    chosen = [
        labels.filter(F.col("label") == label).orderBy(order, "id").limit(per_label) for label in (0, 1)
    ]
    rows = (
        texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .filter(F.length("text") > 0)
        .join(F.broadcast(chosen[0].union(chosen[1])), "id")  # at most 2 * per_label rows
        .select("id", "label", _pieces(F.col("text"), per_text).alias("pieces"))
        .orderBy(order, "pieces").limit(4 * per_label).collect()
    )
    found = {label: [[p.encode() for p in r.pieces] for r in rows if r.label == label] for label in (0, 1)}
    if min(map(len, found.values())) < 16:
        return QualityModel(b"", b"", 0.0, float(np.log((counts[1] + 0.5) / (counts[0] + 0.5))))

    good, bad = (
        _dictionary([p for text in found[label][::2] for p in text[:: max(1, len(text) // 4)]], dictionary_bytes)
        for label in (1, 0)
    )
    model = QualityModel(good, bad)
    held = {label: model.difference([b"".join(text) for text in of_label[1::2]]) for label, of_label in found.items()}
    prior = np.log((counts[1] / len(held[1])) / (counts[0] / len(held[0])))
    x = np.concatenate([held[0], held[1]])
    slope, offset = _logistic_fit(x, np.repeat([0.0, 1.0], [len(held[0]), len(held[1])]))
    return QualityModel(good, bad, slope, offset + float(prior))


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """A column for ``docs``: how likely each whole text is good, from 0 to 1.

    NULL and empty texts get the score of a text that neither side claims.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)))

    return score(utf8(F.col(text_col)))
