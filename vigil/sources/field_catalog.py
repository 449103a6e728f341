"""Every field that raw documents hold, compared with the fields that a load keeps."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_COUNTS = "path string, json_type string, occurrences long, reports long"


def json_fields(text: str | None) -> Counter:
    """``{(path, JSON type): values}`` of all fields in a JSON object; nothing for other values.

    Names are joined by dots, and ``[]`` stands for any element of a list. A name given twice counts twice.
    """
    if not text or text[0] != "{":
        return Counter()
    # Objects become tuples of pairs; numbers need no value, however long they are.
    number = lambda _: 0
    try:
        report = json.loads(text, object_pairs_hook=tuple, parse_int=number, parse_float=number, parse_constant=number)
    except ValueError:
        return Counter()
    found, left = Counter(), [(name, value) for name, value in report]
    while left:
        path, value = left.pop()
        if isinstance(value, tuple):
            kind = "object"
            left += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            kind = "list"
            left += [(f"{path}[]", inner) for inner in value]
        else:
            kind = "null" if value is None else {str: "text", bool: "boolean"}.get(type(value), "number")
        found[path, kind] += 1
    return found


def schema_fields(schema: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """``(path, JSON type)`` of every field of a table's schema."""
    if isinstance(schema, StructType):
        for field in schema.fields:
            inner = f"{path}.{field.name}" if path else field.name
            yield inner, {StructType: "object", ArrayType: "list"}.get(type(field.dataType), "text")
            yield from schema_fields(field.dataType, inner)
    elif isinstance(schema, ArrayType):
        yield f"{path}[]", {StructType: "object", ArrayType: "list"}.get(type(schema.elementType), "text")
        yield from schema_fields(schema.elementType, f"{path}[]")


def field_catalog(elements: DataFrame, schema: StructType) -> DataFrame:
    """``(path, json_type, occurrences, reports, in_schema)`` over raw ``elements(element)``.

    ``in_schema`` tells whether ``schema``, whose plain fields hold text, has a field of that type there; null fits any field.
    Each task adds up its counts, so only one row per field leaves it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, reports = Counter(), Counter()
        for batch in batches:
            for text in batch["element"]:
                found = json_fields(text.as_py())
                values.update(found)
                reports.update(found.keys())
        rows = [(path, kind, n, reports[path, kind]) for (path, kind), n in values.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "json_type", "occurrences", "reports"), row, strict=True)) for row in rows], pa.schema([("path", pa.string()), ("json_type", pa.string()), ("occurrences", pa.int64()), ("reports", pa.int64())]))

    counts = elements.select("element").hint("rebalance").mapInArrow(count, _COUNTS)
    summed = counts.groupBy("path", "json_type").agg(F.sum("occurrences").alias("occurrences"), F.sum("reports").alias("reports"))
    stored = elements.sparkSession.createDataFrame(list(schema_fields(schema)), "path string, _stored string")
    fits = F.col("_stored").isNotNull() & ((F.col("json_type") == "null") | (F.col("json_type") == F.col("_stored")))
    return summed.join(stored, on="path", how="left").select("path", "json_type", "occurrences", "reports", F.coalesce(fits, F.lit(False)).alias("in_schema"))
