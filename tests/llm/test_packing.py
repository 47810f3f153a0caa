"""Packing: every token in exactly one place, sequences full and of similar cost."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reservia.llm import packing


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    odd = ["", None, " \n ", "<|endoftext|>a <|startoftext|>", "ΟΔΟΣ é ́x y z\x1cw", "ab" * 3000, "1 2\t3"]
    return odd + [f"Item {i} isn't\n\nmore than " + "word, Wort und él " * (i**2 % 97) for i in range(120)]


@pytest.mark.parametrize("group_tokens", [1, 500, 1 << 22])
def test_pieces_join_to_the_texts(spark, group_tokens):
    rows = [(i, t, "clash") for i, t in enumerate(made_up_texts())] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = packing.pack_texts(docs, tokenizer_file(), longest=256, group_tokens=group_tokens).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        texts[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert len(texts) == len(rows)
    for doc_id, text, _ in rows:
        own = sorted(texts[doc_id], key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.start for p in own] == [0, *ends[:-1]] and {p.doc_tokens for p in own} == {len(ids)} == {ends[-1]}
    for members in sequences.values():
        members.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in members]).tolist()
        assert [p.offset for p in members] == [0, *ends[:-1]]
        assert {p.sequence_tokens for p in members} == {ends[-1]}
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0  # needs no padding


def test_costs_are_balanced():
    sizes = np.random.default_rng(1).integers(1, 900, 4000)
    places = packing.pack(sizes, 4096, 1.0, 1 / 100)
    cost = np.bincount(places[:, 3], places[:, 2] + places[:, 2] ** 2 / 100)
    full = np.bincount(places[:, 3], places[:, 2]) == 4096
    assert places[:, 2].sum() == sizes.sum()
    in_order = np.searchsorted(np.cumsum(sizes), np.arange(4096, sizes.sum(), 4096))
    plain = [(s + s**2 / 100).sum() for s in np.split(sizes, in_order)[:-1]]
    assert cost[full].std() < np.std(plain) / 2
    assert len(places) < len(sizes) + full.sum()  # hardly more cuts than sequences


def test_other_tokenizers_are_refused_and_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_texts(docs, tokenizer_file()).count() == 0
    with pytest.raises(ValueError, match="white space"):
        packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))
