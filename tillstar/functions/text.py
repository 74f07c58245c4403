"""Text normalisation used to group spellings of one name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for name keys: Unicode white space, not only ASCII.
_WS = r"[\s\p{Z}\u0085]+"


def trim_spaces(text: Column) -> Column:
    """Remove surrounding white space of any kind, not only blanks."""
    return F.regexp_replace(text, rf"^{_WS}|{_WS}$", "")


def squash_spaces(text: Column | str) -> Column:
    """Trim surrounding white space and make each inner run a single space."""
    text = F.col(text) if isinstance(text, str) else text
    squashed = F.regexp_replace(text, _WS, " ")
    return F.regexp_replace(squashed, r"^ | $", "")


def upper_key(text: Column | str) -> Column:
    """Grouping key ignoring case and spacing; accents stay significant."""
    return F.upper(squash_spaces(text))


def lower_key(text: Column | str) -> Column:
    """Lower-case variant of :func:`upper_key`."""
    return F.lower(squash_spaces(text))
