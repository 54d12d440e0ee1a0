"""Column functions: built-in Spark expressions only, so they stay in codegen."""

from tallyhouse.functions.text import COUNTRY_ALIASES, fold_text, normalize_country, strip_space
from tallyhouse.functions.values import (
    conform, gross_revenue, to_utc, utc_date, with_load_time, with_source,
)

__all__ = [
    "COUNTRY_ALIASES",
    "conform",
    "fold_text",
    "gross_revenue",
    "normalize_country",
    "strip_space",
    "to_utc",
    "utc_date",
    "with_load_time",
    "with_source",
]
