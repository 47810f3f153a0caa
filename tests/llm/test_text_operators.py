"""Text operators on small made-up rows, compared with plain Python versions."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reservia.llm import (
    contamination,
    language_model,
    mixing,
    pseudonyms,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    similar_texts,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, id string, digest string, size string"


def made_up_texts():
    """Random prose with exact and near copies, shared passages and odd rows."""
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in ("lo", "ma", "ti", "ru", "é") for b in ("", "n", "sta", "ver", "ß")]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    passage, texts = prose(40), []
    for i in range(60):
        text = prose(rnd.randint(1, 160))
        if i % 4 == 0:
            text = f"{text} {passage}\n{text[:50]}"
        texts.append(text)
    near = texts[7].split()
    texts += [texts[7], " ".join([*near, "extra"]), "", " \n\t ", None, "uno", "uno", texts[3].replace(" ", "\n")]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", "z") for i, t in enumerate(made_up_texts())]
    rows += [(None, "a text without an id", "s1", "x", "y", "z"), rows[5]]  # and a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def words_of(text):
    return (text or "").encode().split()


def without_repeats(texts, length):
    """Words, removed words and kept text of each text, by looking at every window."""
    out, seen = [], set()
    for text in texts:
        words, gone = words_of(text), set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if window in seen:
                gone.update(range(k, k + length))
            seen.add(window)
        out.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def test_repeated_windows_go(docs, none):
    got = by_id(repeats.drop_repeats(docs, 20))
    assert [tuple(got[i])[1:] for i in range(len(got) - 1)] == without_repeats(made_up_texts(), 20)
    assert any(row.n_removed for row in got.values())
    assert repeats.drop_repeats(none).count() == 0


@pytest.mark.parametrize("length", [1, 2, 7, 20])
def test_repeats_within_a_text_and_in_repeated_rows(spark, length):
    rnd = random.Random(8)
    texts = ["a " * 50, "a b " * 30 + "c", "x " + "a b c " * 9, "a " * 19, "a " * 20, "a " * 21, "", None]
    texts += [" ".join(rnd.choices("ab", k=rnd.randint(1, 90))) for _ in range(30)]
    rows = list(enumerate(texts)) * 3  # each row three times, in different partitions
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), length)
    expected = [(i, *row) for i, row in enumerate(without_repeats(texts, length)) for _ in range(3)]
    assert sorted(map(tuple, got.collect())) == expected


def test_overlapping_spans_are_joined_within_their_text():
    spans = [(1, 0, 5, 20), (1, 0, 0, 50), (1, 0, 50, 51), (1, 0, 60, 61), (1, 7, 0, 3), (2, 7, 1, 3), (1, 0, 30, 52)]
    joined = repeats._joined(np.array(spans, repeats._SPAN))
    assert joined.tolist() == [(1, 0, 0, 52), (1, 0, 60, 61), (1, 7, 0, 3), (2, 7, 1, 3)]


def test_a_line_in_many_texts_takes_no_other_words_along(spark):
    line = " ".join(f"w{k}" for k in range(19))
    rows = [(i, " ".join(f"{line} {n}" for n in range(2500 * i, 2500 * (i + 1)))) for i in range(24)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert repeats.drop_repeats(texts).agg(F.sum("n_removed")).first()[0] == 0


def test_similar_texts_share_a_class(docs, none):
    texts = made_up_texts()
    sets = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := words_of(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in range(3):
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(similar_texts.similar_texts(docs))
    assert [got[i].class_id for i in range(len(texts))] == group
    assert got[61].class_id == 7 and got[61].n_links == 1 and got[None].class_id is None
    assert similar_texts.similar_texts(none).count() == 0
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if i == g} | {None}


def test_crowd_of_near_copies_has_all_links(spark):
    texts = []
    for i in range(150):
        words = [f"w{k}" for k in range(200)]
        for edit in range(i % 6):  # pairs with up to four edits between them are similar
            words[(7 * i + 31 * edit) % 190 + 5] = f"x{i}-{edit}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(196)} for w in map(str.split, texts)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(similar_texts.similar_texts(table, recall=0.99999))
    different = dict(zip(texts, sets))
    for i, (text, ngrams) in enumerate(zip(texts, sets)):
        links = sum(t != text and len(ngrams & s) >= 0.8 * len(ngrams | s) for t, s in different.items())
        assert (found[i].n_links, found[i].class_id) == (links, 0 if links else i)


def test_crowd_blocks_find_what_one_block_finds(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(rnd.choice("abc") + str(k) if k in (i, 2 * i) else f"w{k}" for k in range(60)).encode()) for i in range(40)]
    texts = spark.createDataFrame([(i, t, [5, 9]) for i, t in rows], "key long, text binary, crowds array<long>")
    crowds = texts.select(F.explode("crowds").alias("node"), "key")
    for block_texts in (100, 7):
        found = similar_texts._crowd_links(crowds, texts, 0.8, 5, block_texts).groupBy("key").agg(F.sum("n_links").alias("n"))
        sets = {i: set(similar_texts.ngram_set(t, 5).tolist()) for i, t in rows}
        expected = {i: sum(i != j and len(s & t) >= 0.8 * len(s | t) for j, t in sets.items()) for i, s in sets.items()}
        assert {r.key: r.n for r in found.collect()} == {i: n for i, n in expected.items() if n}


def test_mix_comes_near_its_targets(docs, none):
    mix = mixing.mix_sources(docs, lambda n: (3, 1, 2)[n % 3], total_share=1.5, block_words=200, shard_words=500)
    rows = mix.collect()
    taken, targets, largest = Counter(), {}, Counter()
    sizes = dict(enumerate(len(words_of(t)) for t in made_up_texts())) | {None: 5}
    for r in rows:
        assert len(r.shards) <= 2 and r.size == sizes[r.doc_id]
        taken[r.source] += r.size * len(r.shards)
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source]
    assert mixing.mix_sources(none, lambda n: 1).count() == 0
    again = mixing.mix_sources(docs.repartition(2), lambda n: (3, 1, 2)[n % 3], 1.5, block_words=200, shard_words=500)
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))
    assert mixing.mixed_texts(docs, mix).schema == docs.schema


def test_pipeline_mixes_one_and_a_half_times_the_corpus(spark):
    rows = [(i, "one two three four", f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert abs(corpus_pipeline.mix(spark, docs, "").count() - 450) <= 3


def test_blocks_are_in_one_order_however_many_bands(spark):
    blocks = spark.range(500).select(
        (F.col("id") % 2).cast("int").alias("n"), F.col("id").alias("block"),
        F.lit(250).alias("blocks"), (F.col("id") % 7).alias("words"),
    )
    one, many = (
        sorted((r.n, r.nth, r.block, r.words, r.words_before, r.n_blocks) for r in mixing._in_order(blocks, 5, size).collect())
        for size in (1000, 20)
    )
    assert one == many
    for n in (0, 1):
        mine = [r for r in one if r[0] == n]
        assert [r[1] for r in mine] == list(range(250)) and {r[5] for r in mine} == {250}
        assert [r[4] for r in mine] == [sum(r[3] for r in mine[:k]) for k in range(250)]


def test_shares_stop_at_their_limit():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 150, 2) == [20, pytest.approx(130 / 3), pytest.approx(260 / 3)]


def test_token_counts_are_the_tokenizers(docs, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rnd = random.Random(1)
    odd = ["a", " ", "  ", "\n", "'s", "1", "é", "中", "<|endoftext|>", "!", "՘", "\x85", " ", "😀"]
    counts = token_counts.PieceCounts(tokenizer.to_str(), {}, 50)
    for _ in range(3000):
        text = "".join(rnd.choice(odd) for _ in range(rnd.randint(0, 9)))
        assert counts.of_text(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
    for row in docs.select("text", token_counts.token_count(docs, file).alias("n")).collect():
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
    assert none.select(token_counts.token_count(none, file)).count() == 0


def test_quality_rules(spark, docs, none):
    rnd = random.Random(2)
    prose = " ".join("".join(rnd.choices("etaoinshr", k=rnd.randint(2, 9))) for _ in range(400))
    noise = "\n".join(f"line {i} " + " ".join(["same words here"] * 30) for i in range(60))
    rows = spark.createDataFrame([(0, prose), (1, noise), (2, "a b c a b c\nx #\nx #\n\n"), (3, None)], "doc_id long, text string")
    got = {i: r.quality_rules for i, r in by_id(quality_rules.judge_quality(rows)).items()}
    assert got[0].kept and not got[1].kept and not got[3].kept
    assert (got[2].n_words, got[2].word_chars, got[2].n_symbols, got[2].n_dup_lines, got[2].n_repeat_words) == (10, 10, 2, 1, 6)
    assert quality_rules.keep_good_text(docs).schema == docs.schema
    assert quality_rules.keep_good_text(none).count() == 0


def test_quality_model_tells_labels_apart(spark):
    rnd = random.Random(4)
    good, bad = "the of and river stone walk house green".split(), "BUY!! CHEAP!! CLICK## WIN$$ NOW!! FREE%%".split()
    rows = [(i, " ".join(rnd.choices(good if i % 2 else bad, k=rnd.randint(20, 300))), i % 2) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(table.filter("doc_id % 5 > 0"), table.select("doc_id", "quality"))
    scored = table.select("doc_id", "quality", quality_model.quality_score(table, model).alias("s")).collect()
    held = [r for r in scored if r.doc_id % 5 == 0 and r.doc_id < 900]
    assert sum((r.s >= 0.5) == (r.quality == 1) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.s <= 1 for r in scored)


@pytest.mark.parametrize(("labels", "score"), [([1] * 30 + [0] * 10, 0.74), ([1] * 20, 0.98), ([], 0.5), ([0, 1] * 16, None)])
def test_quality_model_with_few_labels(spark, labels, score):
    table = spark.createDataFrame([(i, f"word {i}", q) for i, q in enumerate(labels)], "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(table, table.select("doc_id", "quality"))
    scores = model.score([b"", b"a text", b"x" * 5000])
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert score is None or scores == pytest.approx([score] * 3, abs=0.01)


def test_quality_is_learned_from_all_parts_of_long_texts(spark):
    rnd = random.Random(5)
    same = " ".join(rnd.choices("one two three four five".split(), k=6000))  # both labels begin alike
    ends = ["calm river stone walk", "CLICK!! WIN$$ NOW!!"]
    rows = [(i, same + " ".join(rnd.choices(ends[1 - i % 2].split(), k=9000)), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit_quality_model(table, table.select("doc_id", "quality"))
    good, bad = model.score([ends[0].encode() * 50, ends[1].encode() * 50])
    assert good > 0.5 > bad


def test_rows_that_share_ids_or_column_names(spark):
    words = [" ".join(f"{c}{k}" for k in range(40)) for c in "abc"]
    rows = [(1, words[0]), (2, words[0]), (2, words[1]), (3, words[2]), (3, words[2]), (4, ""), (None, words[0]), (None, words[0]), (5, None)]
    clashing = ["_id", "_found", "_later", "_at", "id", "digest", "row", "shards", "replaced"]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in clashing})
    items = spark.createDataFrame([("i", words[2])], "item_id string, text string")

    def left(df):
        assert df.columns == table.columns and df.filter(" or ".join(f"{c} <> 'x'" for c in clashing)).count() == 0
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    once = [row for i, row in enumerate(rows) if i not in (1, 4)]
    assert left(similar_texts.keep_one_of_each(table)) == sorted(once, key=str)
    assert left(contamination.drop_contaminated(table, items)) == sorted((r for r in rows if r[0] != 3), key=str)
    assert left(pseudonyms.pseudonymise(table, "key")) == sorted(rows, key=str)
    mixed = table.withColumn("source", F.lit("s"))
    places = mixing.mix_sources(mixed, lambda n: 1)
    assert mixing.mixed_texts(mixed, places).columns == mixed.columns


def test_greek_words_and_near_passages(spark):
    words = [f"w{k}" for k in range(13)]
    docs = spark.createDataFrame([(1, "x ΟΔΟΣ.Α y"), (2, " ".join(["a", *words[:6], "new", *words[6:]]))], "doc_id long, text string")
    items = spark.createDataFrame([("g", "ΟΔΟΣ"), ("n", " ".join(words))], "item_id string, text string")
    found = by_id(contamination.find_passages(docs, items, probes=13))
    assert found[1].n_hit == 1 and found[1].item_ids == ["g"] and found[1].near == []
    assert found[2].n_hit == 0 and {(n.start, *n["items"]) for n in found[2].near} <= {(1, "n"), (2, "n")} and found[2].near


def test_social_security_numbers_stay_valid(spark):
    # All numbers here are made up for the test.
    texts = [f"{100 + i}-{10 + i % 80}-{1000 + 7 * i}" for i in range(400)]
    card = "4111 1111 1111 1112"  # no valid check digit
    docs = spark.createDataFrame([*enumerate(texts), (999, card)], "doc_id long, text string")
    got = by_id(pseudonyms.pseudonymise(docs, "key", count_col="n"))
    others = [got[i].text for i in range(400)]
    assert all(re.fullmatch(pseudonyms.SOCIAL, text) for text in others) and len(set(others)) == 400
    assert (got[999].text, got[999].n) == (card, 0) and sum(got[i].n for i in range(400)) >= 399


def test_benchmark_passages(spark, docs, none):
    texts = made_up_texts()
    items = [("10", texts[4].upper()), ("9", " ".join(texts[8].split()[5:20])), ("2", "uno"), ("7", None), ("8", "absent words")]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(contamination.find_passages(docs, table))
    pattern = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[k : k + 13])].add(item)
    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(ids))
    assert contamination.drop_contaminated(docs, table).schema == docs.schema
    assert contamination.find_passages(none, table).count() == 0
    assert contamination.find_passages(docs, table.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_pseudonyms_keep_format_and_links(spark, docs, none):
    # All personal data here is made up for the test.
    card, other = "4111 1111 1111 1111", "4111111111111112"
    text = f"Pay {card}, not {other}; call +1 (319) 555-5132 or ann.b2@mail.example.org, 10.20.30.40, born 1980-02-29"
    rows = spark.createDataFrame([(1, text), (2, f"again {card}"), (3, None), (4, "nothing")], "doc_id long, text string")
    got = {i: r.text for i, r in by_id(pseudonyms.pseudonymise(rows, "key")).items()}
    for value in (card, "319) 555-5132", "ann.b2", "10.20.30.40", "1980-02-29"):
        assert value not in got[1]
    assert other in got[1] and got[3] is None and got[4] == "nothing"
    new = got[2].removeprefix("again ")
    assert new in got[1] and re.fullmatch(r"(\d{4} ){3}\d{4}", new)
    digits = [int(d) for d in reversed(new.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert by_id(pseudonyms.pseudonymise(rows, "other key"))[2].text != got[2]
    assert pseudonyms.pseudonymise(docs, "key").schema == docs.schema
    assert pseudonyms.pseudonymise(none, "key").count() == 0
    numbers = spark.range(256).select(pseudonyms.permute_number(F.col("id"), 16, "key").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(256))


def test_pseudonyms_of_dates_and_phones_in_every_notation(spark):
    # All personal data here is made up for the test.
    dates = ["1980-12-25", "25/12/1980", "12/25/1980", "25.12.1980"]
    phones = ["+14155552671", "+1 4155552671", "+1 (415) 555-2671", "+1.415.555.2671", "(415) 555-2671", "415-555-2671"]
    values = [*dates, *phones, "1.5.1980", "99.99.1980"]
    rows = spark.createDataFrame([(i, f"on {v}, so") for i, v in enumerate(values)], "doc_id long, text string")
    found = by_id(pseudonyms.pseudonymise(rows, "key"))
    new = [found[i].text.removeprefix("on ").removesuffix(", so") for i in range(len(values))]
    assert not set(new[:-1]) & set(values) and new[-1] == values[-1]
    year, month, day = new[0].split("-")
    assert new[1:4] == [f"{day}/{month}/{year}", f"{month}/{day}/{year}", f"{day}.{month}.{year}"]
    assert len({re.sub(r"\D", "", n)[-10:] for n in new[4:10]}) == 1
    assert [re.sub(r"\d", "0", n) for n in new[4:10]] == [re.sub(r"\d", "0", p) for p in phones]
    assert re.fullmatch(r"\d\d?\.\d\d?\.\d{4}", new[10])


def test_secrets_and_their_parts(spark, docs, none):
    # All credentials here are made up for the test.
    weak = "Zk3vQ9xLm2Tt7RbW5nYc8HdP"
    texts = [
        f'é password = "abcdefghijkl" AKIAABCDEFGHIJKLMN token: short 0123456789abcdef',
        f"user: annette\nurl https://db.example.org/x\n{weak}",
        f"only {weak} here",
        "token: secret = abcdefghijklmnop",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in by_id(secret_scan.scan_secrets(rows)).items()}
    assert got[0] == [("assign", 2, 26), ("access", 28, 46), ("hex", 60, 76)]
    assert [k for k, _, _ in got[1]] == ["identifier", "endpoint", "random"]
    assert got[2] == got[3] == got[4] == []
    assert secret_scan.scan_secrets(docs).count() == docs.count() and secret_scan.scan_secrets(none).count() == 0


def test_secrets_after_names_with_padding_and_of_any_length(spark):
    # All credentials here are made up for the test.
    weak = "Zk3vQ9xLm2Tt7RbW5nYc8HdP"
    texts = [
        f"aws_access_key_id=AKIAABCDEFGHIJKLMN\naws_secret_access_key={weak}/{weak}",
        f"user=annette\nkey {weak}==",
        f"{weak * 20}\nuser=annette",
        f"client_id={weak}",
        f"user=annette {weak}=1",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: [(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in by_id(secret_scan.scan_secrets(rows)).items()}
    assert got[0] == [("access", "AKIAABCDEFGHIJKLMN"), ("random", f"{weak}/{weak}")]
    assert got[1] == [("identifier", "user=annette"), ("random", f"{weak}==")]
    assert got[2] == [("random", weak * 20), ("identifier", "user=annette")]
    assert got[3] == got[4] == []


@pytest.mark.parametrize(("options", "least"), [({}, 1), ({"least": 2}, 2)])
def test_language_model_is_the_plain_one(docs, none, options, least):
    model = language_model.fit_language_model(docs, shard_bytes=2000, **options)
    texts = [r.text for r in docs.collect()]
    tokens = [[b" begin", *words_of((t or "").lower()), b" end"] for t in texts]
    single = Counter(w for t in tokens for w in t[1:])
    runs = Counter(r for t in tokens for r in [*zip(t, t[1:]), *zip(t, t[1:], t[2:])])
    heads = Counter()
    for run, n in runs.items():
        heads[run[:-1]] += n
    kept = {run: (n - 0.75) / heads[run[:-1]] for run, n in runs.items() if n >= least}
    left = Counter({head: 1.0 for head in heads})
    for run, share in kept.items():
        left[run[:-1]] -= share
    total = sum(single.values()) + len(single) + 1
    assert (model.tokens, model.words) == (sum(single.values()), len(single))
    scored = docs.select("text", language_model.text_scores(model, F.col("text")).alias("s")).collect()
    for row in scored:
        words = [b" begin", *words_of((row.text or "").lower()), b" end"]
        alone = [(single[w] + 1) / total for w in words[1:]]
        exact = 0
        for i, p in enumerate(alone):
            run = tuple(words[max(i - 1, 0) : i + 2])
            for part in (run[-2:], run)[: i + 1]:
                p = kept.get(part, 0) + left[part[:-1]] * p
            exact += math.log10(p)
        assert row.s.n_tokens == len(alone) and row.s.base_score == pytest.approx(sum(map(math.log10, alone)))
        assert row.s.score == pytest.approx(exact, abs=0.02 * len(alone))
    empty = language_model.fit_language_model(none)
    assert (empty.tokens, empty.words) == (0, 0)
    assert empty.score([b"a b"]).n_known[0] == 0


