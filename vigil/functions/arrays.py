"""List-valued fields: first element and length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.util import as_col


def first_element(c) -> Column:
    """Element 0 of a list as stored; null for a null or empty list, never an error."""
    return F.get(as_col(c), 0)


def list_length(c) -> Column:
    """Number of entries of a list, repeats and null entries included; null for a null list."""
    c = as_col(c)
    return F.when(c.isNotNull(), F.size(c)).cast("int")
