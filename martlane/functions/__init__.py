"""Column expressions: mart keys, phrase matching and JSON field checks."""

from martlane.functions.keys import (
    entity_month_key,
    file_month_start,
    month_key,
    month_start,
    pair_key,
    sale_month,
    sale_year,
    store_number,
)
from martlane.functions.text import COMPANY_PHRASE, contains_folded, contains_phrase, escape_like, fold_text

__all__ = [
    "COMPANY_PHRASE",
    "contains_folded",
    "contains_phrase",
    "entity_month_key",
    "escape_like",
    "file_month_start",
    "fold_text",
    "month_key",
    "month_start",
    "pair_key",
    "sale_month",
    "sale_year",
    "store_number",
]
