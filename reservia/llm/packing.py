"""Pack tokenized texts into training sequences of equal length and similar cost.

Attention costs more the longer a text is: part of it grows with the tokens, part
with their square. Texts are therefore placed by cost, the dearest first, each
into the cheapest sequence that still has room for it. Where none has, the text
is cut at the end of the cheapest one. What fills whole sequences is cut off
first.

The lengths of the sequences add up to the number of tokens, so all of them end
up full: as many of full length as fit, and for the rest a few shorter ones
whose lengths are powers of two, which need no padding either. Each task packs
its own texts, some million tokens at a time. Nothing is shuffled, and no text
is tokenized twice.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reservia.llm.text import utf8

_CACHED_WORDS = 1_000_000
_CACHED_BYTES = 64  #: longer words are encoded anew each time
#: Punctuation that neither starts a contraction nor belongs to a special token.
_MARKS = b'.,;:!?"#$%&()*+-/=@[]^_`{}~'


class WordIds(dict):
    """The token ids of words, as bytes; each word is encoded when first asked for.

    Most new words are runs of letters, perhaps with a punctuation mark behind.
    The tokenizer would cut these apart, lower-case the letters and leave the
    rest to its model, so the model is asked at once.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem[-1:].isalnum():
            return self[stem] + self[word[len(stem) :]]
        if word.isalpha():  # of bytes, so only A to Z
            numbers = [token.id for token in self.model.tokenize(word.lower().decode())]
        else:
            numbers = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        ids = struct.pack(f"<{len(numbers)}I", *numbers)
        if len(word) <= _CACHED_BYTES:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """The words that a worker has met, kept from task to task."""
    return WordIds(tokenizer)


def _check_cuts(tokenizer: str) -> None:
    """Raise ValueError unless the tokenizer treats words as ``WordIds`` does."""
    text = "One  two, TWO\n3rd!?\tÉtude's l'été. isn't 12 34; \r\n(five). Extraordinarily..."
    whole = Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
    if np.array(whole, "<u4").tobytes() != WordIds(tokenizer).of_text(text.encode()):
        raise ValueError("texts can only be packed with a tokenizer that cuts words at white space and lower-cases them")


def sequence_lengths(tokens: int, longest: int) -> np.ndarray:
    """Lengths of sequences that ``tokens`` fill exactly: ``longest`` while it fits, then powers of two."""
    rest = tokens % longest
    short = [1 << n for n in reversed(range(rest.bit_length())) if rest >> n & 1]
    return np.array([longest] * (tokens // longest) + short, "i8")


def pack(sizes: np.ndarray, longest: int, linear: float, quadratic: float) -> np.ndarray:
    """Places for texts of ``sizes`` tokens: rows of text, start in it, length, sequence, offset there."""
    room = sequence_lengths(int(sizes.sum()), longest)
    whole = sizes // longest
    n_whole = int(whole.sum())
    text = np.repeat(np.arange(len(sizes)), whole)
    nth = np.arange(n_whole) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.column_stack([text, nth * longest, np.full(n_whole, longest), np.arange(n_whole), np.zeros(n_whole, "i8")])
    length, room = room[n_whole:], room[n_whole:].copy()
    cost = np.zeros(len(room))
    pieces = []
    left = sizes % longest
    for n in np.argsort(-left, kind="stable").tolist():  # the cost grows with the length
        size, start = int(left[n]), int(whole[n]) * longest
        while size:
            fits = room >= size
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            part = min(size, int(room[to]))
            pieces.append((n, start, part, n_whole + to, int(length[to] - room[to])))
            room[to] -= part
            cost[to] += linear * part + quadratic * part**2
            size, start = size - part, start + part
    return np.concatenate([full, np.array(pieces, "i8").reshape(-1, 5)])


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    longest: int = 4096,
    linear: float = 1.0,
    quadratic: float = 1 / 4096,
    group_tokens: int = 1 << 22,
) -> DataFrame:
    """The pieces of all texts and their places in sequences of up to ``longest`` tokens.

    A text's tokens are those of the tokenizers library for ``tokenizer_file``,
    without special ones but for such strings in the text itself, and ``end_id``.
    The tokenizer must drop white space, lower-case words and cut them where
    letters or digits end, as ``word_bpe_49k.json`` does; others are refused. NULL counts as the empty
    text, which still has its end. Repeated rows and ids are packed like others.

    One row per piece: the id, ``start`` (tokens of the text before the piece),
    ``length``, ``doc_tokens`` (of the whole text), ``sequence_id``, ``offset``
    in the sequence, ``sequence_tokens`` (the sequence's length) and ``ids``,
    little-endian unsigned 32-bit numbers. The cost of a piece is ``linear`` times its
    length plus ``quadratic`` times its square. ``group_tokens`` are packed
    together, and one text at least.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    _check_cuts(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "ids"]

    def packed(keys: list[pa.Array], texts: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(ids) // 4 for ids in texts], "i8")
        lengths = sequence_lengths(int(sizes.sum()), longest)
        text, start, length, sequence, offset = pack(sizes, longest, linear, quadratic).T
        ids = [texts[t][4 * s : 4 * (s + n)] for t, s, n in zip(text.tolist(), start.tolist(), length.tolist(), strict=True)]
        columns = [
            pa.concat_arrays(keys).take(pa.array(text)), pa.array(start), pa.array(length), pa.array(sizes[text]),
            pa.array(first + sequence), pa.array(offset), pa.array(lengths[sequence]), pa.array(ids, pa.binary()),
        ]
        return pa.record_batch(columns, names), first + len(lengths)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        following = TaskContext.get().partitionId() << 40
        keys, texts, tokens = [], [], 0
        for batch in batches:
            begin = 0
            for n, text in enumerate(batch.column("text")):
                texts.append(words.of_text(text.as_py()) + end)
                tokens += len(texts[-1]) // 4
                if tokens >= group_tokens:
                    keys.append(batch.column("id")[begin : n + 1])
                    result, following = packed(keys, texts, following)
                    yield result
                    keys, texts, tokens, begin = [], [], 0, n + 1
            keys.append(batch.column("id")[begin:])
        if texts:
            yield packed(keys, texts, following)[0]

    pieces = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")).mapInArrow(
        place,
        f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "sequence_tokens long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_col)
