"""Remove passages that stand earlier in the corpus, found by doubling their length.

A run of twenty words can only repeat if the runs of ten words in it do. So the
first level files each run of the full length under one of its halves-long runs,
the one with the smallest hash, which equal runs have in common, and keeps those
whose half is found again. Only these are extended to twice the length and
compared as a whole on the second level.

Both levels work on chunks of texts. What repeats within a chunk is settled
there, so a line or a passage that millions of texts share reaches the others
once per chunk. The second level deals runs by the hash of all their words, so
texts that share a common half, but not what is around it, don't meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservia.llm.text import scramble, utf8, window_hashes, word_hashes

_CHUNK_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20
_LAST = (1 << 63) - 1  #: stands for an id that is NULL

#: Consecutive windows of a text, from ``start`` up to ``stop``, that have the run with this hash in common.
_RUN = np.dtype([("hash", "u8"), ("id", "i8"), ("tie", "u4"), ("start", "u4"), ("stop", "u4")])
#: Consecutive windows of a text.
_SPAN = np.dtype([("id", "i8"), ("tie", "u4"), ("start", "u4"), ("stop", "u4")])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first minimum of each ``width`` consecutive values; empty if there are fewer."""
    at = np.arange(len(values))
    if len(values) < width:
        return at[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        done += step
    return at


def _pack(records: np.ndarray) -> bytes:
    """The first byte of all records, then the second and so on, which compresses better."""
    return records.view("u1").reshape(-1, records.dtype.itemsize).T.tobytes()


def _unpack(parts: Iterable[bytes | None], kind: np.dtype) -> np.ndarray:
    planes = [np.frombuffer(data, "u1").reshape(kind.itemsize, -1) for data in parts if data]
    if not planes:
        return np.empty(0, kind)
    return np.frombuffer(np.concatenate(planes, axis=1).T.tobytes(), kind)


def _spans(runs: np.ndarray) -> np.ndarray:
    out = np.empty(len(runs), _SPAN)
    for name in _SPAN.names:
        out[name] = runs[name]
    return out


def _joined(spans: np.ndarray) -> np.ndarray:
    """The spans in order, with those of one text that touch or overlap made one."""
    spans = spans[np.lexsort((spans["start"], spans["tie"], spans["id"]))]
    if not len(spans):
        return spans
    text = np.cumsum(_new_texts(spans), dtype="i8") << 32
    reach = np.maximum.accumulate(text + spans["stop"])
    first = np.flatnonzero(np.append(True, (text + spans["start"])[1:] > reach[:-1]))
    out = spans[first]
    out["stop"] = reach[np.append(first[1:], len(spans)) - 1] & 0xFFFFFFFF
    return out


def _new_texts(spans: np.ndarray) -> np.ndarray:
    """Whether each span is the first of its text; they must be in order."""
    new = np.ones(len(spans), bool)
    new[1:] = (spans["id"][1:] != spans["id"][:-1]) | (spans["tie"][1:] != spans["tie"][:-1])
    return new


def _half_runs(text: tuple[int, int, bytes], length: int) -> np.ndarray:
    """All windows of a text, filed under their halves."""
    half = max(length // 2, 1)
    halves = scramble(window_hashes(word_hashes(text[2].split()), half))
    at = _smallest(halves, length - half + 1)
    begin = np.flatnonzero(np.diff(at, prepend=-1))
    runs = np.empty(len(begin), _RUN)
    runs["hash"], runs["id"], runs["tie"] = halves[at[begin]], text[0], text[1]
    runs["start"], runs["stop"] = begin, np.append(begin[1:], len(at))[: len(begin)]
    return runs


def _full_runs(text: tuple[int, int, bytes], spans: list[tuple[int, int]], length: int) -> np.ndarray:
    """The windows of a text that lie in ``spans``, each under the hash of all its words."""
    windows = scramble(window_hashes(word_hashes(text[2].split()), length))
    chosen = np.zeros(len(windows), bool)
    for start, stop in spans:
        chosen[start:stop] = True
    at = np.flatnonzero(chosen)
    runs = np.empty(len(at), _RUN)
    runs["hash"], runs["id"], runs["tie"], runs["start"], runs["stop"] = windows[at], text[0], text[1], at, at + 1
    return runs


def _repeated_halves(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What others need to know of these runs, and those whose half is found twice among them.

    Of a half that is found twice, others only need to know that it exists: an empty run says so.
    """
    _, first, kind, found = np.unique(runs["hash"], return_index=True, return_inverse=True, return_counts=True)
    told = runs[first]
    told["stop"] = np.where(found > 1, told["start"], told["stop"])
    again = runs[found[kind] > 1]
    return told, _spans(again[again["stop"] > again["start"]])


def _later_windows(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first window of each kind, and all later ones; copies of a row are no later ones."""
    runs = runs[np.lexsort((runs["start"], runs["tie"], runs["id"], runs["hash"]))]
    new = np.ones(len(runs), bool)
    new[1:] = runs["hash"][1:] != runs["hash"][:-1]
    first = runs[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(runs) else runs
    return runs[new], _spans(runs[runs != first])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for batch in batches:
        for text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            chunk.append(text)
            size += len(text[2])
            if size >= _CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _dealt(records: np.ndarray, buckets: int) -> dict[int, bytes]:
    """Runs by their hash, spans by their text, packed for each bucket."""
    if records.dtype == _RUN:
        key = records["hash"]
    else:
        key = scramble(records["id"].astype("u8") ^ (records["tie"].astype("u8") << np.uint64(32)))
    bucket = (key % np.uint64(buckets)).astype("i4")
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    found, begin = np.unique(bucket, return_index=True)
    return {b: _pack(part) for b, part in zip(found.tolist(), np.split(records, begin[1:]), strict=False)}


def _table(columns: dict[str, list], types: list[pa.DataType]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(columns.values(), types, strict=True)], list(columns))


def _level(texts: DataFrame, file, settle, buckets: int) -> DataFrame:
    """One length: the spans of each text that ``settle`` finds again, as ``starts`` and ``stops``.

    ``file`` makes runs of a chunk of texts. ``settle`` splits runs into what
    other chunks need to know and the spans found; it runs on each chunk, then
    on what all chunks tell of a hash.
    """

    def chunk_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            told, spans = settle(np.concatenate([np.empty(0, _RUN), *file(chunk)]))
            runs, found = _dealt(told, buckets), _dealt(_joined(spans), buckets)
            at = sorted(runs.keys() | found.keys())
            columns = {"bucket": at, "runs": [runs.get(b) for b in at], "spans": [found.get(b) for b in at]}
            yield from _table(columns, [pa.int32(), pa.binary(), pa.binary()]).to_batches()

    def bucket_spans(bucket: pa.Table) -> pa.Table:
        _, spans = settle(_unpack(bucket["runs"].to_pylist(), _RUN))
        found = _dealt(_joined(spans), buckets)
        home, known = bucket["bucket"][0].as_py(), _unpack(bucket["spans"].to_pylist(), _SPAN)
        columns = {"home": [*found, home], "spans": [*found.values(), _pack(_joined(known))]}
        return _table(columns, [pa.int32(), pa.binary()])

    def text_spans(home: pa.Table) -> pa.Table:
        spans = _joined(_unpack(home["spans"].to_pylist(), _SPAN))
        first = np.flatnonzero(_new_texts(spans))
        borders = pa.array(np.append(first, len(spans)), pa.int32())
        starts, stops = (pa.ListArray.from_arrays(borders, spans[n].astype("i8")) for n in ("start", "stop"))
        ids, ties = (pa.array(spans[n][first].astype("i8")) for n in ("id", "tie"))
        return pa.table([ids, ties, starts, stops], ["id", "tie", "starts", "stops"])

    told = texts.mapInArrow(chunk_runs, "bucket int, runs binary, spans binary")
    found = told.groupBy("bucket").applyInArrow(bucket_spans, "home int, spans binary")
    return found.groupBy("home").applyInArrow(
        text_spans, "id long, tie long, starts array<long>, stops array<long>"
    )


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` words that also start earlier in the corpus.

    ``texts`` has the columns ``id`` (long), ``tie`` (long below 2**32) and
    ``text`` (binary). Returns one row per ``id`` and ``tie`` with such windows:
    they start at the words from each of ``starts`` up to that of ``stops``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = ceil(size / _BUCKET_BYTES) + 1

    def halves(chunk: list[tuple]) -> Iterator[np.ndarray]:
        return (_half_runs(text, length) for text in dict.fromkeys(chunk))

    def extended(chunk: list[tuple]) -> Iterator[np.ndarray]:
        spans = {text[:3]: list(zip(*text[3:], strict=True)) for text in chunk}
        return (_full_runs(text, found, length) for text, found in spans.items())

    candidates = _level(texts.select("id", "tie", "text"), halves, _repeated_halves, buckets)
    longer = texts.join(candidates, ["id", "tie"]).select("id", "tie", "text", "starts", "stops")
    return _level(longer, extended, _later_windows, buckets)


def drop_repeats(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs`` with the words left of its text.

    A word goes if a window of ``length`` words around it also starts earlier:
    in a text with a smaller id, or before it in the same text. Columns: the id,
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    spaces. All windows are judged on the input. Ids are whole numbers; NULL
    comes after all others, texts that share an id are ordered by a hash, and
    rows equal in id and text count as one text. NULL and empty texts have no
    words.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
        F.crc32(utf8(F.col(text_col))).alias("tie"),
        utf8(F.col(text_col)).alias("text"),
    )
    repeats = find_repeats(rows, length)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, starts, stops, strict=True):
            words = text.split()
            n = len(words)
            if begin is not None:
                change = np.zeros(n + 1, "i8")
                np.add.at(change, np.asarray(begin), 1)
                np.add.at(change, np.minimum(np.asarray(end) + length - 1, n), -1)
                stays = np.cumsum(change)[:n] == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    joined = rows.join(repeats, ["id", "tie"], "left").select(
        F.when(F.col("id") != _LAST, F.col("id")).alias(id_col), cut("text", "starts", "stops").alias("_cut")
    )
    return joined.select(id_col, "_cut.*")
