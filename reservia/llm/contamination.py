"""Find passages of test items in training text with a positional inverted index.

Every window of consecutive words of an item is a phrase to look for. The index
stores, for a term, the texts and positions it occurs at; a position minus the
term's offset in the phrase is where the phrase would start. Each phrase is
looked up by its rarest terms in the corpus, whose short lists are intersected:
where the starts agree the phrase may stand word for word, where they differ by
a few words it is near. The other words are then compared in the text itself.
A phrase with a term that the corpus lacks is dropped at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservia.llm.patterns import let
from reservia.llm.text import without_rows
from reservia.session import materialize

#: What separates words: all of ASCII but letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    # Splitting is several times as fast as extracting all matches.
    return F.array_remove(F.split(text, SEPARATOR), "")


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, with A to Z in lower case; an empty array for NULL."""
    return F.coalesce(_split(F.translate(text, _UPPER, _LOWER)), F.array().cast("array<string>"))


def _folded(text: Column) -> Column:
    """``text`` in lower case, with one form of the letter sigma, whose other depends on what follows."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def folded_words_of(text: Column) -> Column:
    """As ``words_of``, with all letters in lower case, which is faster.

    Words that are equal in ``words_of`` are equal here too, so the index finds
    all phrases with these, and some more that the comparison then rejects.
    """
    return _split(_folded(text))


def phrases_of(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct window of the items once: ``phrase`` (words) and ``items`` (ids as text).

    An item with fewer words than a window is one phrase, one without words is none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    phrases = words.filter(F.size("w") > 0).select(
        "item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("phrase")
    )
    return phrases.groupBy("phrase").agg(F.collect_set("item").alias("items"))


def _postings(docs: DataFrame, terms: DataFrame, *keys: str) -> DataFrame:
    """Positions of the ``terms`` in ``docs``: the index, one row per occurrence."""
    return docs.select(*keys, F.posexplode("words").alias("position", "term")).join(terms, "term")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    probes: int = 2,
    slack: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, the text and what it shares with the items.

    ``n_words``; ``n_hit``, the words inside an occurrence of a window; ``found``,
    the occurrences as structs of start, length and item ids, in order;
    ``item_ids``, the distinct ids in them as sorted text; ``near``, as ``found``,
    the places where a window's ``probes`` rarest terms stand, up to ``slack``
    words off theirs, but not the whole window. NULL and empty texts have no
    words. Item ids that are NULL count as hits but have no name to list.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text")
    )
    words = texts.select("id", "digest", folded_words_of(F.col("text")).alias("words"))
    phrases = materialize(
        phrases_of(items, item_id_col, item_text_col, window).withColumn(
            "phrase_id", F.xxhash64("phrase")
        ),
        "test-phrases",
    )

    # How often the corpus has each term of the items.
    slots = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    slots = slots.withColumn("term", _folded(F.col("term")))
    vocabulary = materialize(slots.select("term").distinct(), "test-terms")
    counts = materialize(_postings(words, vocabulary).groupBy("term").count(), "test-term-counts")

    # The rarest terms of each phrase whose terms all occur.
    whole = Window.partitionBy("phrase_id")
    rarest = (
        slots.join(counts, "term", "left")
        .withColumn("absent", F.count_if(F.col("count").isNull()).over(whole))
        .withColumn("rank", F.row_number().over(whole.orderBy("count", "offset")))
        .withColumn("last_rank", F.least(F.count("*").over(whole), F.lit(probes)))
        .filter((F.col("absent") == 0) & (F.col("rank") <= probes))
        .select("term", "phrase_id", "offset", "rank", "last_rank")
    )
    rarest = materialize(rarest, "test-rarest-terms")
    rare_terms = materialize(rarest.select("term").distinct(), "test-rare-terms")
    index = materialize(_postings(words, rare_terms, "id", "digest"), "term-index")

    near = (
        Window.partitionBy("id", "digest", "phrase_id").orderBy("start").rangeBetween(-slack, slack)
    )
    candidates = (
        index.join(rarest, "term")
        .withColumn("start", F.col("position") - F.col("offset"))
        .withColumn("met", F.size(F.collect_set("rank").over(near)) == F.col("last_rank"))
        .filter((F.col("rank") == 1) & F.col("met"))
        .join(phrases, "phrase_id")
        .groupBy("id", "digest")
        .agg(F.collect_set(F.struct("start", "phrase", "items")).alias("candidates"))
        .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "candidates")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("digest").eqNullSafe(F.col("_digest"))
    joined = texts.join(candidates, same, "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("text").alias(text_col),
        F.size(F.coalesce(_split(F.col("text")), F.array().cast("array<string>"))).cast("long").alias("n_words"),
        F.when(
            F.col("candidates").isNotNull(),
            let(words_of(F.col("text")), lambda words: _compared(words, F.col("candidates"))),
        ).alias("compared"),
    ).select(id_col, text_col, "n_words", _places("exact").alias("found"), _places("near").alias("near")).select(
        id_col, text_col, "n_words",
        _covered("found").cast("long").alias("n_hit"),
        "found",
        F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda f: f["items"])))).alias("item_ids"),
        "near",
    )


def _compared(words: Column, candidates: Column) -> Column:
    """The places of the candidates, in two lists: where every word stands in the text, and the others."""

    def place(c: Column) -> Column:
        start = F.greatest(c.start, F.lit(0))
        exact = (c.start >= 0) & (F.slice(words, start + 1, F.size(c.phrase)) == c.phrase)
        return F.struct(start.alias("start"), F.size(c.phrase).alias("length"), c["items"].alias("items"), exact.alias("exact"))

    return F.array_sort(F.transform(candidates, place))


def _places(kind: str) -> Column:
    """The ``exact`` or the ``near`` places of the column ``compared``; none for NULL."""
    chosen = F.filter("compared", lambda c: c.exact if kind == "exact" else ~c.exact)
    plain = F.transform(chosen, lambda c: F.struct(c.start.alias("start"), c.length.alias("length"), c["items"].alias("items")))
    return F.coalesce(plain, F.array().cast("array<struct<start:int,length:int,items:array<string>>>"))


def _covered(found: str) -> Column:
    """Words inside at least one of the occurrences, which are sorted by start."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(state: Column, hit: Column) -> Column:
        end = F.greatest(state.end, hit.start + hit.length)
        return F.struct(
            end.alias("end"),
            (state.words + end - F.least(F.greatest(state.end, hit.start), end)).alias("words"),
        )

    return F.aggregate(found, none, add, lambda state: state.words)


def is_contaminated(n_hit: Column, n_words: Column, least_percent: int = 5) -> Column:
    """Whether test passages make up at least ``least_percent`` percent of a text's words."""
    return (n_hit > 0) & (100 * n_hit >= least_percent * n_words)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``items``, with their columns unchanged.

    Repeated rows go or stay together. NULL and empty texts stay.
    """
    found = find_passages(docs, items, id_col=id_col, text_col=text_col)
    bad = found.filter(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")
    )
    return without_rows(docs, bad, id_col, text_col)
