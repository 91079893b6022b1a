"""Text predicates and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(col: Column | str) -> Column:
    """True when the text holds at least one non-whitespace character.

    Unicode white space counts as blank (``(?U)`` makes ``\\S`` Unicode
    aware); a null text is blank.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def norm_token(col: Column | str) -> Column:
    """Trimmed, lower-cased value (for action / reason / priority domains)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def title_words(col: Column | str) -> Column:
    """``network_issue`` -> ``Network Issue``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.regexp_replace(c, "_", " "))
