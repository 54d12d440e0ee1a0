"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: every
# Unicode White_Space character plus the four information separators
# U+001C..U+001F. Spark's trim() removes only ASCII spaces.
_OUTER_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Country spellings folded to one name, keyed by the stripped lower-case text.
COUNTRY_ALIASES = {
    "de": "GERMANY",
    "germany": "GERMANY",
    "in": "INDIA",
    "india": "INDIA",
    "france": "FRANCE",
}


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_SPACE, "")


def fold_text(col: Column | str) -> Column:
    """Stripped and lower-cased text; NULL stays NULL."""
    return F.lower(strip_space(col))


def normalize_country(col: Column | str) -> Column:
    """Free-text country to its warehouse name.

    NULL gives ``UNKNOWN``; a known alias gives its name; anything else is the
    stripped text upper-cased (blank gives an empty string).
    """
    raw = F.col(col) if isinstance(col, str) else col
    key = fold_text(raw)
    aliases = F.create_map(*[F.lit(x) for pair in COUNTRY_ALIASES.items() for x in pair])
    return (
        F.when(raw.isNull(), F.lit("UNKNOWN"))
        .otherwise(F.coalesce(F.try_element_at(aliases, key), F.upper(key)))
    )
