"""Column expressions shared by the operators. All are built-in Spark functions."""

from reservia.functions.dates import (
    day_code,
    event_timestamp,
    strict_date,
    dmy_date,
)
from reservia.functions.money import (
    money,
    money_sum,
    parse_price_text,
    pct_of_counts,
    pct_of_money,
    round_half_away,
)
from reservia.functions.text import (
    capitalize,
    first_word,
    initial,
    is_blank,
    name_key,
    own_or_competitor_label,
)

__all__ = [
    "capitalize",
    "day_code",
    "dmy_date",
    "event_timestamp",
    "first_word",
    "initial",
    "is_blank",
    "money",
    "money_sum",
    "name_key",
    "own_or_competitor_label",
    "parse_price_text",
    "pct_of_counts",
    "pct_of_money",
    "round_half_away",
    "strict_date",
]
