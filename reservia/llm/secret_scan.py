"""Find credentials in text, linking the parts of those that come in several.

Some secrets show by themselves: a value assigned to a name like password, an
access key with its fixed prefix, a long hexadecimal number. Others look like
any random string and only matter beside the identifier they belong to, and
perhaps the endpoint they open. Such weak candidates are joined with the
identifiers within a scope of characters around them, and reported only where
both parts occur together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservia.llm.patterns import gaps, matches
from reservia.session import materialize

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

ASSIGN = rf"((?i:password|passwd|secret|token|api_?key)){_ASSIGNED}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}+"
#: Names and keys of accounts, addresses of services, and random-looking strings.
IDENTIFIER = rf"(?<!\w)(?i:client_?id|user(?:name)?|login|account)(?!\w){_ASSIGNED}[A-Za-z0-9@._-]{{4,}}+"
ENDPOINT = r"""(?<!\w)(?:https?|ftp|jdbc:\w{1,20}|s3|amqp|redis)://[^\s"'<>]{4,}+"""
RANDOM = (
    r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
    r"[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=.-])"
)

#: Kinds of spans in the order in which those with one start are listed.
STRONG = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
WEAK = {"identifier": IDENTIFIER, "endpoint": ENDPOINT, "random": RANDOM}


def _value_is_long(kind: Column, match: Column) -> Column:
    """Whether a match of a strong kind is long enough to be a secret."""
    value = F.regexp_extract(match, ASSIGN, 2)
    return (
        F.when(kind == "assign", F.length(value) >= 12)
        .when(kind == "access", F.length(match) >= 18)
        .otherwise(F.lit(True))
    )


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Spans of all kinds in ``text``: ``id``, ``digest``, ``kind``, ``start`` and ``end``.

    Positions count characters from 0, ends are exclusive. A position is the
    length of all that the matches before it, and the gaps between them, take up.
    """
    kinds = STRONG | WEAK
    found = F.array(
        *[
            F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern"), matches(F.col("text"), p).alias("found"))
            for k, p in kinds.items()
        ]
    )
    hits = docs.select(
        "id", "digest", "text", F.monotonically_increasing_id().alias("row"),
        F.explode(F.filter(found, lambda k: F.size(k.found) > 0)).alias("hit"),
    )
    between = reduce(
        lambda rest, kind: F.when(F.col("hit.kind") == kind, gaps(F.col("text"), kinds[kind])).otherwise(rest),
        kinds, F.lit(None).cast("array<string>"),
    )
    lengths = F.transform(between, lambda gap: F.length(gap))
    pairs = F.arrays_zip(lengths.alias("gap"), F.col("hit.found").alias("match"))
    parts = hits.select(
        "id", "digest", "row", F.col("hit.kind").alias("kind"), F.posexplode(pairs).alias("nth", "part")
    ).filter(F.col("part.match").isNotNull())
    before = Window.partitionBy("row", "kind").orderBy("nth")
    length = F.length("part.match")
    end = F.sum(F.col("part.gap") + length).over(before)
    spans = parts.withColumn("end", end).withColumn("start", F.col("end") - length)
    return spans.filter(_value_is_long(F.col("kind"), F.col("part.match"))).select(
        "id", "digest", "kind", "start", "end"
    ).distinct()


def link_parts(spans: DataFrame, scope: int) -> DataFrame:
    """The weak candidates with a complementary part at most ``scope`` characters away.

    A random string needs an identifier, an identifier a random string, and an
    endpoint is reported beside a random string that has an identifier. A random
    string that is the value of an identifier is no secret to it. The join is on
    stretches of ``scope`` characters and their neighbours, so each candidate
    meets only what is near it.
    """
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)

    def near(left: DataFrame, right: DataFrame, apart: bool = True) -> DataFrame:
        """Spans of ``left`` with one of ``right`` within the scope, and outside of them if ``apart``."""
        reach = left.withColumn("at", F.explode(F.sequence(first - 1, last + 1)))
        others = right.select(
            F.col("id").alias("_id"), F.col("digest").alias("_digest"),
            F.explode(F.sequence(first, last)).alias("_at"),
            F.col("start").alias("_start"), F.col("end").alias("_end"),
        )
        away = F.greatest(F.col("_start") - F.col("end"), F.col("start") - F.col("_end"))
        same = (
            F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
            & (F.col("at") == F.col("_at")) & (away <= scope) & (away >= 0 if apart else F.lit(True))
        )
        return reach.join(others, same, "left_semi").drop("at").distinct()

    random = spans.filter("kind = 'random'")
    secrets = near(random, spans.filter("kind in ('identifier', 'access')"))
    identifiers = near(spans.filter("kind = 'identifier'"), random)
    return secrets.union(identifiers).union(near(spans.filter("kind = 'endpoint'"), secrets, apart=False))


def scan_secrets(
    docs: DataFrame, scope: int = 300, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, the secrets found in the whole text.

    A span is a struct of ``start``, ``rank`` (of its kind), ``kind`` and
    ``end``; they are sorted in that order. NULL and empty texts have none.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text")
    )
    spans = materialize(candidate_spans(texts), "secret-spans")
    reported = spans.filter(F.col("kind").isin(*STRONG)).union(link_parts(spans, scope))
    rank = F.array_position(F.array(*map(F.lit, STRONG | WEAK)), F.col("kind")).cast("int")
    listed = reported.groupBy("id", "digest").agg(
        F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")
    )
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_digest") == F.col("digest"))
    rows = texts.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return rows.join(listed, same, "left").select(
        F.col("_id").alias(id_col), F.coalesce("spans", none).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
