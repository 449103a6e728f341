"""Keys of child rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.util import as_col


def child_key(parent_id, index) -> Column:
    """``<parent id>-<index>``; null when either part is null (unlike ``concat_ws``)."""
    return F.concat(as_col(parent_id), F.lit("-"), as_col(index).cast("string"))
