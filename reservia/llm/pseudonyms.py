"""Replace personal data with pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IP addresses, dates and
mail addresses are found by pattern and, where they carry a check, validated.
Each is replaced by a keyed permutation of the values of its format: a Feistel
network, whose rounds shift one half of the value by a keyed hash of the other.
Equal values therefore get equal pseudonyms in every text, different values
different ones, and only the holder of the key can undo it. Lengths, separators
and check digits stay valid, so the text around is untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.llm.patterns import gaps, let, matches

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
DATE = (
    r"(?<![\w/.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d"
    r"|[0-3]?\d(?:/[0-3]?\d/|\.[0-3]?\d\.)(?:19|20)\d\d)(?![\w/-])"
)
CARD = r"(?<![\w+.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\w)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
PHONE = (
    r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?\d{7,12}|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])"
    r"\d{3,4}[ .-]?\d{3,4})(?![\w-])"
)
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, CARD, SOCIAL, PHONE])

_ROUNDS = 8  #: even, so that both halves end where they began
_RETRIES = 20  #: leave one number in 10**20 invalid
_FIRST_DAY = "1900-01-01"
#: Notations of dates, whatever separates their parts; the first that fits a date is taken.
_DATE_FORMATS = ["yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy", "d-M-yyyy", "M-d-yyyy"]


def _keyed_number(key: str, step: Column, value: Column) -> Column:
    """A number below 2**52 that nobody can tell without the key."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), step, value), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def permute_number(value: Column, half: int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``half * half - 1``."""
    start = F.struct(
        F.floor(value / half).cast("long").alias("a"), (value % half).cast("long").alias("b")
    )

    def step(pair: Column, i: Column) -> Column:
        shifted = (pair.a + _keyed_number(key, i, pair.b)) % half
        return F.struct(pair.b.alias("a"), shifted.alias("b"))

    steps = F.sequence(F.lit(1), F.lit(_ROUNDS))
    return F.aggregate(steps, start, step, lambda pair: pair.a * half + pair.b)


def _shift_characters(text: Column, digest: Column) -> Column:
    """Shift each ASCII digit among the digits and each letter among those of its case."""

    def shift(i: Column) -> Column:
        code = F.ascii(F.substr(text, i, F.lit(1)))
        by = F.conv(F.substr(digest, (i - 1) % 30 * 2 + 1, F.lit(4)), 16, 10).cast("int")

        def among(first: str, n: int) -> Column:
            return F.char(F.lit(ord(first)) + (code - ord(first) + by) % n)

        return (
            F.when(code.between(48, 57), among("0", 10))
            .when(code.between(97, 122), among("a", 26))
            .when(code.between(65, 90), among("A", 26))
            .otherwise(F.substr(text, i, F.lit(1)))
        )

    shifted = F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), shift), "")
    return F.when(F.length(text) > 0, shifted).otherwise("")


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts with digits, letters and other characters in these places."""
    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b")
    )

    def step(pair: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i, pair.b), 256)
        return F.struct(
            pair.b.alias("a"), let(digest, lambda d: _shift_characters(pair.a, d)).alias("b")
        )

    steps = F.sequence(F.lit(1), F.lit(_ROUNDS))
    return F.aggregate(steps, start, step, lambda pair: F.concat(pair.a, pair.b))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string: a card number's is a multiple of 10."""

    def worth(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (1 + i % 2)
        return n - F.when(n > 9, 9).otherwise(0)

    each = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(each, F.lit(0), lambda total, n: total + n)


def _refill(pattern: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``pattern``, from left to right."""

    def place(i: Column) -> Column:
        here = F.substr(pattern, i, F.lit(1))
        before = F.length(F.regexp_replace(F.substr(pattern, F.lit(1), i), r"\D", ""))
        return F.when(here.rlike(r"^[0-9]$"), F.substr(digits, before, F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(pattern)), place), "")


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the check digit, which follows from them; leave invalid numbers."""

    def replace(digits: Column) -> Column:
        body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
        valid = let(body, lambda b: F.concat(
            b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")
        ))
        return F.when(_check_sum(digits) % 10 == 0, _refill(value, valid)).otherwise(value)

    return let(F.regexp_replace(value, r"\D", ""), replace)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    return let(permute_number(number, 1 << 16, f"{key}|address"), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, bits) % 256).cast("string") for bits in (24, 16, 8, 0)]
    ))


def _date(value: Column, key: str) -> Column:
    """A date from 1900 to 2079 becomes another one; others, and invalid ones, stay.

    Where both the day and the month could come first, the day does.
    """
    dashed = F.translate(value, "/.", "--")
    days = [F.try_to_date(dashed, f) for f in _DATE_FORMATS]
    n = F.datediff(F.coalesce(*days), F.lit(_FIRST_DAY).cast("date")).cast("long")
    other = let(permute_number(n, 1 << 8, f"{key}|date"), lambda m: F.date_add(
        F.lit(_FIRST_DAY).cast("date"), m.cast("int")
    ))
    text = let(other, lambda date: F.coalesce(*[
        F.when(day.isNotNull(), F.date_format(date, f)) for day, f in zip(days, _DATE_FORMATS, strict=True)
    ]))
    separator = F.substring(F.regexp_replace(value, r"\d", ""), 1, 1)
    return F.when(n.between(0, (1 << 16) - 1), F.replace(text, F.lit("-"), separator)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Permute the last nine digits, or all but the first if there are fewer.

    So numbers written differently stay linked, be it with or without the country code.
    """

    def replace(digits: Column) -> Column:
        kept = F.greatest(F.length(digits) - 9, F.lit(1))
        return F.concat(
            F.substr(digits, F.lit(1), kept), permute_text(F.substr(digits, kept + 1), f"{key}|phone")
        )

    other = let(F.regexp_replace(value, r"\D", ""), replace)
    return let(other, lambda d: _refill(value, d))


def _social(value: Column, key: str) -> Column:
    """Permute the digits, again where the result is no valid number, which is about every tenth time."""

    def permuted(text: Column) -> Column:
        return permute_text(text, f"{key}|social")

    steps = F.sequence(F.lit(1), F.lit(_RETRIES))
    return F.aggregate(
        steps, permuted(value), lambda text, _: F.when(text.rlike(f"^{SOCIAL}$"), text).otherwise(permuted(text))
    )


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(f"^(?:{ADDRESS})$"), "address")
        .when(value.rlike(f"^(?:{DATE})$"), "date")
        .when(value.rlike(f"^(?:{CARD})$"), "card")
        .when(value.rlike(f"^(?:{SOCIAL})$"), "social")
        .otherwise("phone")
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``."""
    return let(_kind(value), lambda kind: (
        F.when(kind == "email", permute_text(F.lower(value), f"{key}|email"))
        .when(kind == "address", _address(value, key))
        .when(kind == "date", _date(value, key))
        .when(kind == "card", _card(value, key))
        .when(kind == "social", _social(value, key))
        .otherwise(_phone(value, key))
    ))


def pseudonymise(
    docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None
) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns stay.

    ``count_col`` names a column to add with the number of values replaced; card
    numbers without a valid check digit and impossible dates stay and don't
    count. NULL and empty texts stay as they are, as do texts without personal data.
    """
    text = F.col(f"`{text_col}`")

    def replaced(found: Column) -> Column:
        others = F.transform(found, lambda value: pseudonym(value, key))
        return let(others, lambda other: F.struct(
            F.array_join(F.zip_with(
                gaps(text, PERSONAL), other, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))
            ), "").alias("text"),
            F.size(F.filter(F.zip_with(found, other, lambda a, b: a != b), lambda differs: differs)).alias("n"),
        ))

    name = "replaced"
    while name in docs.columns:
        name += "_"
    changed = docs.withColumn(name, let(matches(text, PERSONAL), lambda found: F.when(F.size(found) > 0, replaced(found))))
    changed = changed.withColumn(text_col, F.coalesce(f"{name}.text", text))
    if count_col:
        changed = changed.withColumn(count_col, F.coalesce(f"{name}.n", F.lit(0)).cast("long"))
    return changed.drop(name)
