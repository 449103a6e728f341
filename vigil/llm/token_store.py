"""A store of token ids with constant-time access to any document by its key.

Documents are written in ascending key order. The store is a Parquet folder with one row per shard, and a
shard holds up to ``SHARD_IDS`` ids (or one longer document): the raw ids as little-endian unsigned 16-bit
numbers (32-bit for larger vocabularies), the keys, and a minimal perfect hash index. The index maps a key
to a slot; the slot holds a fingerprint of the key and the place and length of its ids in the payload. A
key that is not in the shard fails the fingerprint, and then the stored key settles it.

Shards also record their first and last key. Parquet keeps the range of these columns, so a lookup of some
keys reads only the shards that can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.perfect_hash import build_levels, find_slots, mix
from vigil.llm.text_batches import record, slices
from vigil.llm.token_encoder import shared_encoder

SHARD_IDS = 1 << 21
END_ID = 2
_SHARD = (
    "task int, number int, ids_before long, n_ids long, first_key long, last_key long, null_keys int, keys binary, ends binary, "
    "levels array<binary>, fingerprints binary, rows binary, repeats binary, id_bytes int, payload binary"
)
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
_FOUND = "doc_id long, _task int, start long, n_tokens long, ids binary"
_ROWS_AT_ONCE = 1000


def _fingerprints(codes: np.ndarray) -> np.ndarray:
    return (mix(codes, 1 << 20) >> np.uint64(48)).astype("<u2")


def _shard(task: int, number: int, before: int, keys: list[int | None], ids: list[bytes], id_bytes: int) -> pa.RecordBatch:
    """One shard's row. The index holds each distinct key with its first document and their number."""
    null_keys = sum(k is None for k in keys)
    present, ends = np.array(keys[null_keys:], "<i8"), np.cumsum([len(x) // 4 for x in ids])
    distinct, first, repeats = np.unique(present, return_index=True, return_counts=True)
    codes = distinct.astype(np.uint64)
    levels = build_levels(codes)
    order = np.argsort(find_slots(levels, codes))
    payload = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}")
    bounds = [int(distinct[0]), int(distinct[-1])] if len(distinct) else [None, None]
    row = [task, number, before, int(ends[-1]), *bounds, null_keys, present.tobytes(), ends.astype("<i8").tobytes(), levels]
    row += [_fingerprints(codes)[order].tobytes(), (first[order] + null_keys).astype("<u4").tobytes(), repeats[order].astype("<u4").tobytes()]
    row += [id_bytes, payload.tobytes()]
    kinds = [_ARROW[field.split()[1]] for field in _SHARD.split(", ")]
    return record(_SHARD, *(pa.array([v], kind) for v, kind in zip(row, kinds, strict=True)))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs``, end it with ``end_id`` and write the store to the new ``folder``.

    Keys are whole numbers. Null keys come first and repeated keys keep all their documents, in no
    set order among themselves. Null and empty texts hold the end id alone. An empty table
    gives a store without shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = shared_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        keys, ids, held, before, number = [], [], 0, 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                for key, found in zip(part["id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    size = len(found) // 4 + 1
                    if keys and held + size > SHARD_IDS:
                        yield _shard(task, number, before, keys, ids, encoder.id_bytes)
                        keys, ids, before, held, number = [], [], before + held, 0, number + 1
                    keys.append(key)
                    ids.append(found + end)
                    held += size
        if keys:
            yield _shard(task, number, before, keys, ids, encoder.id_bytes)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    narrow.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(shards, _SHARD).write.parquet(folder)


def _rows_of(shard: dict, asked: np.ndarray) -> np.ndarray:
    """Rows of the documents that the shard holds under the distinct keys ``asked``."""
    keys, codes = np.frombuffer(shard["keys"], "<i8"), asked.astype(np.uint64)
    slots = find_slots(shard["levels"], codes)
    hit = slots >= 0
    hit[hit] = np.frombuffer(shard["fingerprints"], "<u2")[slots[hit]] == _fingerprints(codes[hit])
    first, repeats = (np.frombuffer(shard[name], "<u4")[slots[hit]].astype(np.int64) for name in ("rows", "repeats"))
    same = keys[first - shard["null_keys"]] == asked[hit]
    first, repeats = first[same], repeats[same]
    return np.repeat(first - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())


def read_tokens(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of the store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers and include the end id. With ``keys``, only shards
    whose key range holds one of them are read, and keys that are not in the store give no row;
    without, every document is looked up, those with a null key too.
    """
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            present, nulls = np.frombuffer(shard["keys"], "<i8"), shard["null_keys"]
            rows = _rows_of(shard, np.unique(present) if wanted is None else wanted)
            if wanted is None:
                rows = np.concatenate([np.arange(nulls), rows])
            ends = np.frombuffer(shard["ends"], "<i8")
            begins = np.concatenate([[0], ends[:-1]])
            payload = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
            named = np.concatenate([np.zeros(nulls, np.int64), present])
            for at in range(0, len(rows), _ROWS_AT_ONCE):
                some = rows[at : at + _ROWS_AT_ONCE]
                ids = [payload[a:b].astype("<u4").tobytes() for a, b in zip(begins[some], ends[some], strict=True)]
                task = pa.array(np.full(len(some), shard["task"], np.int32))
                yield record(_FOUND, pa.array(named[some], mask=some < nulls), task, begins[some] + shard["ids_before"], ends[some] - begins[some], ids)

    shards = spark.read.parquet(folder)
    sizes = shards.groupBy("task").agg(F.sum("n_ids").alias("n")).orderBy("task").collect()
    starts = [(row.task, before) for row, before in zip(sizes, accumulate((row.n for row in sizes), initial=0), strict=False)]
    if wanted is not None:
        shards = shards.where(F.lit(False) if not len(wanted) else (F.col("last_key") >= int(wanted[0])) & (F.col("first_key") <= int(wanted[-1])))
    found = shards.drop("n_ids", "number", "first_key", "last_key").mapInArrow(read, _FOUND)
    before = spark.createDataFrame(starts, "_task int, _before long")
    # One row for each task that wrote the store, so it always fits every executor.
    return found.join(F.broadcast(before), on="_task").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")
