"""Text clean-up for indications, terms, countries and brands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.util import as_col

# Every character Python's str.isspace() accepts: ASCII white space, the
# information separators, NEL and the Unicode space separators (no-break
# spaces included).
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def unknown_to_null(c, marker: str = "UNK") -> Column:
    """Null a text that contains ``marker`` (case-sensitive), else keep it.

    With the default marker this nulls ``UNK``, ``UNKNOWN INDICATION`` and
    also ``TRUNK PAIN``, while ``unknown`` stays.
    """
    c = as_col(c)
    return F.when(~c.contains(marker), c)


def strip_whitespace(c) -> Column:
    """Trim leading and trailing white space of any kind, no-break spaces included."""
    c = as_col(c)
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normal_term(c) -> Column:
    """Normal form of a free-text term: trimmed, inner white space collapsed, lower case."""
    c = as_col(c)
    collapsed = F.regexp_replace(strip_whitespace(c), rf"{WHITESPACE_CLASS}+", " ")
    return F.lower(collapsed)


def normal_code(c) -> Column:
    """Trimmed, upper-cased code (country, brand); null when null or empty."""
    code = F.upper(strip_whitespace(as_col(c)))
    return F.when(code != "", code)
