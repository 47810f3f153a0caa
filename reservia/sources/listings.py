"""Competitor listings extracted from scraped result pages.

Each page row holds the HTML of one results page. Every
``<article class="hotel-card">`` block becomes one listing row; other blocks
(promotions) are ignored. Extraction is done with Spark's regular-expression
functions over the ``html`` column, so pages are processed in parallel where
they are stored and no page ever leaves its task.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.functions.money import parse_price_text
from reservia.sources.tables import require_columns

# Patterns of the listing markup: one card block, and inside it the name,
# score and price elements.
CARD_PATTERN = r'(?s)<article\s+class="hotel-card"\s*>(.*?)</article>'
NAME_PATTERN = r'(?s)<h3\s+class="card-name"\s*>(.*?)</h3>'
SCORE_PATTERN = r'(?s)class="card-score"\s*>(.*?)</'
PRICE_PATTERN = r'(?s)<div\s+class="card-price"\s*>(.*?)</div>'

ENTITY_PATTERN = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,30});"


def element_text(fragment: Column) -> Column:
    """Text of an HTML fragment: inner tags removed, entities decoded."""
    return decode_entities(F.regexp_replace(fragment, r"<[^>]*>", ""))


def decode_entities(text: Column) -> Column:
    """Replace named, decimal and hexadecimal character references by their characters.

    Each is decoded once, so ``&amp;lt;`` gives ``&lt;``. Unknown names stay as
    they are, and a non-breaking space becomes a plain one.
    """
    names = {**name2codepoint, "apos": ord("'"), "nbsp": ord(" ")}
    known = F.map_from_arrays(F.lit(list(names)), F.lit([f"{code:08X}" for code in names.values()]))

    def character(reference: Column) -> Column:
        name = F.regexp_extract(reference, "^&#?[xX]?(.*);$", 1)
        code = (
            F.when(reference.rlike("^&#[xX]"), name)
            .when(reference.startswith("&#"), F.conv(name, 10, 16))
            .otherwise(F.try_element_at(known, F.regexp_extract(reference, "^&(.*);$", 1)))
        )
        number = F.conv(code, 16, 10).cast("long")
        valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
        return F.when(valid, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")).otherwise(reference)

    decoded = F.transform(F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), F.lit(0)), character)
    pieces = F.zip_with(
        F.split(text, ENTITY_PATTERN, -1), decoded,
        lambda before, char: F.concat(before, F.coalesce(char, F.lit(""))),
    )
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, r"\r?\n"), lambda line: ~line.rlike(r"(?U)^\s*$"))


def _trimmed(text: Column) -> Column:
    """``text`` without white space of any kind around it."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def first_non_blank_line(text: Column) -> Column:
    """First line that is not blank, trimmed; NULL if every line is blank."""
    return _trimmed(F.get(_non_blank_lines(text), 0))


def last_non_blank_line(text: Column) -> Column:
    """Last line that is not blank, trimmed; NULL if every line is blank."""
    lines = _non_blank_lines(text)
    return _trimmed(F.get(lines, F.size(lines) - 1))


def extract_listings(pages: DataFrame) -> DataFrame:
    """Pages -> one listing per hotel card.

    Columns: page_id, position (1-based card order in its page), nombre_hotel,
    rating, precio_noche decimal(12,2), fecha_escrapeo, ciudad.
    """
    require_columns(pages, ["page_id", "html", "fecha_escrapeo", "ciudad"], "listing pages")
    cards = pages.select(
        "page_id",
        "fecha_escrapeo",
        "ciudad",
        F.posexplode(F.regexp_extract_all("html", F.lit(CARD_PATTERN), 1)).alias("pos0", "card"),
    )
    name_html = F.regexp_extract("card", NAME_PATTERN, 1)
    score_text = _trimmed(element_text(F.regexp_extract("card", SCORE_PATTERN, 1)))
    price_html = F.regexp_extract("card", PRICE_PATTERN, 1)
    return cards.select(
        "page_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        first_non_blank_line(element_text(name_html)).alias("nombre_hotel"),
        F.trim(F.split_part(score_text, F.lit("/"), F.lit(1))).try_cast("double").alias("rating"),
        parse_price_text(last_non_blank_line(element_text(price_html))).alias("precio_noche"),
        "fecha_escrapeo",
        "ciudad",
    )
