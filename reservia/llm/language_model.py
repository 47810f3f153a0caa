"""Score texts with a three-word language model kept in a compact trie on disk.

The first level of the trie holds every word of the training texts by hash,
with its count. The second holds the successors of each word in one sorted
stretch, and the third those of each pair of words, both with quantised smoothed
probabilities. A run of words is looked up by finding its first word, following
the pointers to its successors, searching the second word among these alone, and
so on. What the successors of a word or pair leave over, the share of the runs
not seen, is kept beside it.

All levels are Elias-Fano coded: a sequence that only grows, be it of hashes or
of pointers to successors, is stored as one bit per step, plus a few low bits
per entry. The trie is cut into shards by the hash of the first word. Tasks
build them side by side and write them to the shared folder; scoring tasks map
them into memory one after the other, so the model may exceed it.
"""

from __future__ import annotations

import json
import mmap
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.llm.text import scramble, utf8, word_hashes
from reservia.session import scratch_dir

#: Before the first word and after the last; a word never holds a space.
_BEGIN, _END = scramble(word_hashes([b" begin", b" end"]))
_CHUNK_BYTES = 3 << 20  #: of text, handled together in one task
_HELD_BYTES = 256 << 20  #: of shards that a worker keeps from a store without files to map
_STEP = 0.03  #: probabilities are kept in steps of so many powers of ten


def _quantised(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(np.maximum(p, 1e-9)) / _STEP), 255).astype("u1")


_PROBABILITY = 10.0 ** (-_STEP * np.arange(256))


class Steps:
    """The growing half of an Elias-Fano code: how many entries each of n groups has.

    Each group is one 1 bit per entry and a closing 0 bit. Where a group begins
    and ends follows from the places of two 0 bits.
    """

    @staticmethod
    def arrays(sizes: np.ndarray) -> dict[str, np.ndarray]:
        bits = np.ones(-(-int(sizes.sum() + len(sizes)) // 64) * 64, "u1")
        bits[np.cumsum(sizes) + np.arange(len(sizes))] = 0
        words = np.packbits(bits, bitorder="little").view("u8")
        zeros = np.cumsum(np.bitwise_count(~words), dtype="i8")
        return {"bits": words, "zeros": np.append(0, zeros[:-1]).astype("u4")}

    def __init__(self, bits: np.ndarray, zeros: np.ndarray):
        self.bits, self.zeros = bits, zeros

    def _closing(self, group: np.ndarray) -> np.ndarray:
        """The place of each group's 0 bit."""
        word = np.searchsorted(self.zeros, group, "right") - 1
        left = group - self.zeros[word]
        rest, place = ~self.bits[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(rest & np.uint64((1 << half) - 1))
            on = left >= below
            left = left - below * on
            rest = rest >> (half * on).astype("u8")
            place = place + half * on
        return place

    def bounds(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first entry of each group and the one after its last."""
        start = np.where(group > 0, self._closing(np.maximum(group - 1, 0)) - group + 1, 0)
        return start, self._closing(group) - group


def _search(values: np.ndarray, wanted: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Where each value stands between its bounds, within which ``values`` grow; -1 if nowhere."""
    low, high = start.copy(), stop.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        right = values[middle] < wanted[left]
        low[left[right]] = middle[right] + 1
        high[left[~right]] = middle[~right]
        left = left[low[left] < high[left]]
    inside = np.flatnonzero(low < stop)
    found = np.full(len(low), -1)
    hit = inside[values[low[inside]] == wanted[inside]]
    found[hit] = low[hit]
    return found


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, firsts) if len(firsts) else values[:0]


class Runs:
    """Runs of three words that begin in one or more texts, as hashes.

    Every word but the end begins one. ``second`` and ``third`` are 32 bits of
    what follows; ``third`` is 0 behind the end.
    """

    def __init__(self, texts: list[bytes]):
        words = [word_hashes(text.lower().split()) for text in texts]
        self.sizes = np.array([len(w) for w in words], "i8") + 1  # tokens of each text: its words and the end
        self.tokens = np.zeros(int(self.sizes.sum()) + len(texts), "u8")
        begins = np.cumsum(self.sizes + 1) - self.sizes - 1
        ends = begins + self.sizes
        inner = np.ones(len(self.tokens), bool)
        inner[begins] = inner[ends] = False
        self.tokens[inner] = scramble(np.concatenate(words)) if words else 0
        self.tokens[begins], self.tokens[ends] = _BEGIN, _END
        self.at = np.delete(np.arange(len(self.tokens)), ends)  # where each run begins
        short = np.maximum(self.tokens >> np.uint64(32), np.uint64(1)).astype("u4")
        self.first, self.second = self.tokens[self.at], short[self.at + 1]
        self.third = short[np.minimum(self.at + 2, len(short) - 1)]
        self.third[self.tokens[self.at + 1] == _END] = 0


def _tail(second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return (second.astype("u8") << np.uint64(32)) | third


def _home(words: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each word; it grows with the hash."""
    return (((words >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype("i8")


def _place(words: np.ndarray, shards: int) -> np.ndarray:
    """Each word's place in its shard, spread over all 64 bits; it grows with the hash, too."""
    return (((words >> np.uint64(32)) * np.uint64(shards)) << np.uint64(32)) | (words & np.uint64(0xFFFFFFFF))


class Shard:
    """One part of the trie: some words and all runs that begin with them."""

    def __init__(self, data: memoryview):
        size = int.from_bytes(data[:8], "little")
        for name, kind, at, n in json.loads(bytes(data[8 : 8 + size])):
            setattr(self, name, np.frombuffer(data, kind, n, at))
        self.groups = Steps(self.group_bits, self.group_zeros)
        self.pairs = Steps(self.pair_bits, self.pair_zeros)
        self.runs = Steps(self.run_bits, self.run_zeros)
        self.width = int(self.high_bits[0])

    @staticmethod
    def build(
        first: np.ndarray, tail: np.ndarray, counts: np.ndarray, least: int, discount: float, shards: int
    ) -> tuple[bytes, int, int]:
        """The shard for different runs in order, with its number of tokens and of words."""

        def shares(counts: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Which successors are kept, their shares of the group, and what those leave over."""
            kept = counts >= least
            share = (counts - discount) / np.bincount(group, counts, groups)[group]
            return kept, share[kept], 1 - np.bincount(group[kept], share[kept], groups)

        second, third = tail >> np.uint64(32), tail & np.uint64(0xFFFFFFFF)
        pair_at = _firsts(first, second)
        word_at = _firsts(first)
        words = _place(first[word_at], shards)
        pair = np.repeat(np.arange(len(pair_at)), np.diff(np.append(pair_at, len(first))))
        word = np.searchsorted(word_at, pair_at, "right") - 1
        pair_counts = _sums(counts, pair_at)
        word_counts = np.bincount(word, pair_counts, len(word_at)).astype("i8")
        goes_on = third > 0
        pair_of_run = pair[goes_on]
        kept_runs, run_share, pair_left = shares(counts[goes_on], pair_of_run, len(pair_at))
        kept_pairs, pair_share, word_left = shares(pair_counts, word, len(word_at))

        width = max(len(words).bit_length(), 1)
        groups = Steps.arrays(np.bincount((words >> np.uint64(64 - width)).astype("i8"), minlength=1 << width))
        pairs = Steps.arrays(np.bincount(word[kept_pairs], minlength=len(words)))
        runs = Steps.arrays(np.bincount(pair_of_run[kept_runs], minlength=len(pair_at))[kept_pairs])
        arrays = {
            "high_bits": np.array([width], "u8"),
            "group_bits": groups["bits"], "group_zeros": groups["zeros"],
            "low": ((words >> np.uint64(32 - width)) & np.uint64(0xFFFFFFFF)).astype("u4"),
            "count": word_counts, "word_left": _quantised(word_left),
            "pair_bits": pairs["bits"], "pair_zeros": pairs["zeros"],
            "second": second[pair_at][kept_pairs].astype("u4"), "pair_share": _quantised(pair_share),
            "pair_left": _quantised(pair_left[kept_pairs]),
            "run_bits": runs["bits"], "run_zeros": runs["zeros"],
            "third": third[goes_on][kept_runs].astype("u4"), "run_share": _quantised(run_share),
        }
        head, at = [], 4096
        for name, array in arrays.items():
            head.append([name, array.dtype.str, at, len(array)])
            at += -(-array.nbytes // 8) * 8
        text = json.dumps(head).encode()
        body = b"".join(a.tobytes().ljust(-(-a.nbytes // 8) * 8, b"\0") for a in arrays.values())
        data = (len(text).to_bytes(8, "little") + text).ljust(4096, b"\0") + body
        return data, int(word_counts.sum()), len(words)

    def find(self, words: np.ndarray, shards: int) -> np.ndarray:
        """The entry of each word, -1 for unknown ones."""
        words = _place(words, shards)
        start, stop = self.groups.bounds((words >> np.uint64(64 - self.width)).astype("i8"))
        low = (words >> np.uint64(32 - self.width)) & np.uint64(0xFFFFFFFF)
        return _search(self.low, low.astype("u4"), start, stop)


def _follow(steps: Steps, values: np.ndarray, entries: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among the successors of its entry; -1 without entry or value."""
    found = np.full(len(entries), -1)
    known = np.flatnonzero(entries >= 0)
    found[known] = _search(values, wanted[known], *steps.bounds(entries[known]))
    return found


def _pick(quantised: np.ndarray, found: np.ndarray, otherwise: float) -> np.ndarray:
    """The probabilities at the places found, ``otherwise`` where that is -1."""
    picked = np.full(len(found), otherwise)
    picked[found >= 0] = _PROBABILITY[quantised[found[found >= 0]]]
    return picked


@dataclass(frozen=True)
class LanguageModel:
    """Where the shards are, and the totals of the training texts."""

    folder: str
    shards: int
    texts: int
    tokens: int
    words: int

    @cached_property
    def _held(self) -> dict[int, memoryview]:
        return {}

    def _shard(self, n: int) -> tuple[Shard | None, mmap.mmap | None]:
        """A shard, with its memory map if the store has files; None if no word is in it."""
        store, folder = fs.FileSystem.from_uri(self.folder)
        path = f"{folder}/{n}.trie"
        if store.type_name == "local":
            try:
                with open(path, "rb") as file:
                    mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            except FileNotFoundError:
                return None, None
            return Shard(memoryview(mapped)), mapped
        if n not in self._held:
            if sum(map(len, self._held.values())) > _HELD_BYTES:
                self._held.clear()
            if store.get_file_info(path).type == fs.FileType.NotFound:
                self._held[n] = memoryview(b"")
            else:
                with store.open_input_stream(path) as file:
                    self._held[n] = memoryview(file.read())
        return (Shard(self._held[n]) if len(self._held[n]) else None), None

    def score(self, texts: list[bytes]) -> pd.DataFrame:
        """Tokens, known tokens and both log10 probabilities of each text."""
        runs = Runs(texts)
        order = np.argsort(runs.first)
        homes = _home(runs.first[order], self.shards)
        n = len(runs.tokens)
        count, share_two, share_three = np.zeros(n), np.zeros(n), np.zeros(n)
        left_one, left_two = np.ones(n), np.ones(n)
        cuts = np.append(_firsts(homes), len(homes)).tolist() if len(homes) else []
        for begin, end in zip(cuts, cuts[1:]):
            shard, mapped = self._shard(int(homes[begin]))
            if shard is None:
                continue
            mine = order[begin:end]
            at = runs.at[mine]
            firsts = _firsts(runs.first[mine])  # a word is searched once, however often it occurs
            times = np.diff(np.append(firsts, len(mine)))
            word = np.repeat(shard.find(runs.first[mine[firsts]], self.shards), times)
            pair = _follow(shard.pairs, shard.second, word, runs.second[mine])
            third = _follow(shard.runs, shard.third, pair, runs.third[mine])
            count[at[word >= 0]] = shard.count[word[word >= 0]]
            left_one[at] = _pick(shard.word_left, word, 1.0)
            share_two[at] = _pick(shard.pair_share, pair, 0.0)
            left_two[at] = _pick(shard.pair_left, pair, 1.0)
            share_three[at] = _pick(shard.run_share, third, 0.0)
            if mapped is not None:
                mapped.madvise(mmap.MADV_DONTNEED)  # the pages stay in the system's cache
        count[runs.tokens == _END] = self.texts
        is_token = runs.tokens != _BEGIN
        alone = (count + 1) / (self.tokens + self.words + 1)
        after_one = np.roll(share_two, 1) + np.roll(left_one, 1) * alone
        after_two = np.roll(share_three, 2) + np.roll(left_two, 2) * after_one
        first = np.roll(~is_token, 1)  # has no word but the beginning before it
        text = np.repeat(np.arange(len(texts)), runs.sizes)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values[is_token], len(texts))

        return pd.DataFrame(
            {
                "n_tokens": runs.sizes, "n_known": total(count > 0).astype("i8"), "base_score": total(np.log10(alone)),
                "score": total(np.log10(np.where(first, after_one, after_two))),
            }
        )


def _batches(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lists of texts of some megabytes together, so that memory doesn't follow their number."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= _CHUNK_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def fit_language_model(
    docs: DataFrame, text_col: str = "text", least: int = 1, discount: float = 0.75,
    shard_bytes: int = 16 << 20,
) -> LanguageModel:
    """Learn from all texts of ``docs``.

    Words are lower-cased from A to Z; each text ends with a token of its own.
    Runs of two and three words seen fewer than ``least`` times aren't stored.
    What the ``discount`` and they leave over goes to runs of one word less.
    NULL counts as the empty text. A table without rows gives a model that
    knows no word. ``shard_bytes`` of text make one shard, on average.
    """
    folder = scratch_dir(docs.sparkSession, "language-model")
    texts = docs.select(utf8(F.col(text_col)).alias("text"))
    n_texts, size = texts.agg(F.count("*"), F.sum(F.octet_length("text").cast("long"))).first()
    shards = ceil((size or 0) / shard_bytes) + 1
    # A row has the runs of one batch in one shard: each first word, second and third once.
    kinds = {"words": "u8", "n_seconds": "u4", "seconds": "u4", "n_thirds": "u4", "thirds": "u4", "counts": "u4"}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(text for b in batches for text in b.column(0).to_pylist()):
            runs = Runs(batch)
            tail = _tail(runs.second, runs.third)
            order = np.lexsort((tail, runs.first))
            first, tail = runs.first[order], tail[order]
            new = _firsts(first, tail)
            counts = np.diff(np.append(new, len(first))).astype("u4")
            first, tail = first[new], tail[new]
            second, homes = (tail >> np.uint64(32)).astype("u4"), _home(first, shards)
            cuts = np.append(_firsts(homes), len(homes)).tolist()
            columns = {name: [] for name in ("shard", *kinds)}
            for begin, end in zip(cuts, cuts[1:]):
                pairs, words = _firsts(first[begin:end], second[begin:end]), _firsts(first[begin:end])
                row = (
                    first[begin:end][words], np.diff(np.append(np.searchsorted(pairs, words), len(pairs))),
                    second[begin:end][pairs], np.diff(np.append(pairs, end - begin)),
                    tail[begin:end] & np.uint64(0xFFFFFFFF), counts[begin:end],
                )
                columns["shard"].append(int(homes[begin]))
                for (name, kind), values in zip(kinds.items(), row, strict=True):
                    columns[name].append(values.astype(kind).tobytes())
            types = [pa.int32()] + [pa.binary()] * len(kinds)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns.values(), types, strict=True)], list(columns))

    def build(rows: pa.Table) -> pa.Table:
        words, n_seconds, seconds, n_thirds, thirds, counts = (
            np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in kinds.items()
        )
        first = np.repeat(np.repeat(words, n_seconds), n_thirds)
        tail = _tail(np.repeat(seconds, n_thirds), thirds)
        order = np.lexsort((tail, first))
        first, tail = first[order], tail[order]
        new = _firsts(first, tail)
        totals = _sums(counts[order].astype("i8"), new)
        data, n_tokens, n_words = Shard.build(first[new], tail[new], totals, least, discount, shards)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        n = rows["shard"][0].as_py()
        draft = f"{path}/{n}.{uuid.uuid4().hex}"  # another attempt may write the same shard
        with store.open_output_stream(draft) as file:
            file.write(data)
        store.move(draft, f"{path}/{n}.trie")
        return pa.table({"tokens": [n_tokens], "words": [n_words]})

    schema = ", ".join(["shard int", *[f"{name} binary" for name in kinds]])
    built = texts.mapInArrow(count, schema).groupBy("shard").applyInArrow(build, "tokens long, words long")
    # The beginnings of the texts count for their ends.
    total = built.agg(F.sum("tokens"), F.sum("words")).first()
    return LanguageModel(folder, shards, n_texts, total[0] or 0, total[1] or 0)


def text_scores(model: LanguageModel, text: Column) -> Column:
    """Struct with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a column of whole texts.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its words each on its own. NULL counts as the empty text, which still
    has its end as a token.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([model.score(batch) for batch in _batches(iter(texts))], ignore_index=True)

    return score(utf8(text))
