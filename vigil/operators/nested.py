"""Unnesting and reshaping of nested reports.

Everything here is a narrow transformation (no shuffle) except
``rebalance_exploded``, whose whole purpose is one.
"""

from __future__ import annotations

from collections import Counter
from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def explode_reports(documents: DataFrame, results_col: str = "results", keep: Iterable[str] = ()) -> DataFrame:
    """One row per element of each document's ``results`` list.

    ``keep`` names document columns carried onto every element (a file id,
    say); every other top-level field of the document is discarded. The
    element's 0-based list position is kept as ``position`` and its fields
    become top-level columns. A null or empty list gives no row.
    """
    keep = list(keep)
    exploded = documents.select(*keep, F.posexplode(results_col).alias("position", "_element"))
    return exploded.select(*keep, "position", "_element.*")


def promote_struct(df: DataFrame, struct_col: str, skip_fields: Iterable[str] = ()) -> DataFrame:
    """Replace ``struct_col`` by its fields as top-level columns.

    Top-level columns keep their order; the struct's fields follow, minus
    ``skip_fields``. Deeper structs stay structs. A null struct gives null
    fields.
    """
    skip = set(skip_fields)
    struct_type = df.schema[struct_col].dataType
    others = [F.col(f"`{c}`") for c in df.columns if c != struct_col]
    lifted = [F.col(struct_col).getField(f.name).alias(f.name) for f in struct_type.fields if f.name not in skip]
    return df.select(*others, *lifted)


def project_entity(df: DataFrame, drop: Iterable[str] = ("patient",)) -> DataFrame:
    """Keep one entity's branch by dropping the others (a no-op for absent names)."""
    return df.drop(*drop)


def drop_optional(df: DataFrame, name: str = "drugrecurrence") -> DataFrame:
    """Drop an optional column when present; rows pass unchanged otherwise."""
    return df.drop(name) if name in df.columns else df


def _leaf_builders(dtype: DataType, path: tuple) -> list:
    """Depth-first leaves of ``dtype`` as (path, builder) pairs.

    A builder maps the Column holding ``dtype`` to the leaf Column. Lists of
    structs are not exploded: each leaf below them becomes a list of its own
    (one list level per list on the path), so flattening never adds rows.
    """
    if isinstance(dtype, StructType):
        leaves = []
        for f in dtype.fields:
            for sub_path, build in _leaf_builders(f.dataType, path + (f.name,)):
                leaves.append((sub_path, _field_then(f.name, build)))
        return leaves
    if isinstance(dtype, ArrayType) and _holds_struct(dtype.elementType):
        return [(p, _transform_then(build)) for p, build in _leaf_builders(dtype.elementType, path)]
    return [(path, lambda c: c)]


def _field_then(name: str, build: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda c: build(c.getField(name))


def _transform_then(build: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda c: F.transform(c, build)


def _holds_struct(dtype: DataType) -> bool:
    while isinstance(dtype, ArrayType):
        dtype = dtype.elementType
    return isinstance(dtype, StructType)


def leaf_columns(schema: StructType, exclude_paths: Iterable[str] = ()) -> list:
    """Columns selecting every leaf of ``schema``, depth first, named by last segment.

    ``exclude_paths`` are dotted paths whose subtrees are left out (for example
    ``patient.drug``). Leaves whose last segment would collide are named by
    their whole path joined with underscores instead.
    """
    excluded = {tuple(p.split(".")) for p in exclude_paths}
    leaves = []
    for f in schema.fields:
        for path, build in _leaf_builders(f.dataType, (f.name,)):
            if any(path[: len(e)] == e for e in excluded):
                continue
            leaves.append((path, build(F.col(f"`{f.name}`"))))
    names = Counter(path[-1] for path, _ in leaves)
    return [col.alias(path[-1] if names[path[-1]] == 1 else "_".join(path)) for path, col in leaves]


def flatten_nested(df: DataFrame, exclude_paths: Iterable[str] = ()) -> DataFrame:
    """Select every leaf of ``df`` as a top-level column, depth first, without adding rows."""
    return df.select(*leaf_columns(df.schema, exclude_paths))


def explode_children(
    reports: DataFrame,
    list_path: str,
    keep: Iterable[str] = ("safetyreportid",),
    element: str = "element",
) -> DataFrame:
    """One row per element of a nested list, carrying ``keep`` and the 0-based ``position``.

    A null parent, or a null or empty list, gives no row; repeated report rows
    repeat their elements.
    """
    keep = [F.col(f"`{k}`") for k in keep]
    return reports.select(*keep, F.posexplode(list_path).alias("position", element))


def rebalance_exploded(df: DataFrame, key: str = "safetyreportid", num_partitions: int | None = None) -> DataFrame:
    """Spread rows evenly by ``key`` after a fan-out explode; contents are unchanged.

    Uses Spark's rebalance hint: rows are hash-partitioned by the report id,
    and adaptive execution splits partitions made large by a hot id and merges
    small ones, so one hot report cannot leave a single task with most rows.
    """
    args = ([num_partitions] if num_partitions else []) + [key]
    return df.hint("rebalance", *args)
