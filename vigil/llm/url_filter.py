"""Judge urls by lists of allowed and blocked hosts and paths.

A rule names a host and the beginning of a path. It fits urls of that host and of its subdomains. Lists
may hold many millions of rules, so they are neither joined nor loaded: each rule's text is hashed to 64
bits by xxHash, and the sorted digests lie in a file next to the texts. Every worker maps that file into
memory. The texts that could be a url's rule are looked up all at once by binary search, and a hit counts only
when the stored text is equal too, so digests that collide do no harm.

Host names of rules are stored as well. Most urls belong to no listed host and are settled by that lookup.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_BYTES = 256 << 20
LISTED_HOST, ALLOW, BLOCK = 1, 2, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class DigestArray:
    """Texts with marks, found by their sorted 64-bit digests in a memory-mapped file."""

    def __init__(self, path: str, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest):
        self.digest, size = digest, int(np.fromfile(path, "<i8", 1)[0])
        self.digests, self.ends = (np.memmap(path, kind, "r", 8 + 8 * size * k, size) for k, kind in enumerate(("<u8", "<i8")))
        self.marks = np.memmap(path, "u1", "r", 8 + 16 * size, size)
        self.texts = np.memmap(path, "u1", "r", 8 + 17 * size)

    @staticmethod
    def write(path: str, texts: list[bytes], marks: np.ndarray, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> None:
        """Write distinct, non-empty ``texts``, one at least, with a mark from 0 to 255 each."""
        digests = np.fromiter(map(digest, texts), "<u8", len(texts))
        order = np.argsort(digests, kind="stable")
        texts = [texts[k] for k in order]
        with open(path, "wb") as file:
            for part in (np.array([len(texts)], "<i8"), digests[order], np.cumsum([len(t) for t in texts], dtype="<i8"), marks[order].astype("u1")):
                file.write(part.tobytes())
            file.writelines(texts)

    def text(self, place: int) -> bytes:
        return self.texts[self.ends[place - 1] if place else 0 : self.ends[place]].tobytes()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The mark of each text; 0 for texts that are not stored."""
        asked = np.fromiter(map(self.digest, texts), np.uint64, len(texts))
        places, marks = np.searchsorted(self.digests, asked), np.zeros(len(texts), np.uint8)
        unsettled = np.arange(len(texts))
        while len(unsettled := unsettled[places[unsettled] < len(self.digests)]):
            unsettled = unsettled[self.digests[places[unsettled]] == asked[unsettled]]
            same = np.fromiter((self.text(places[k]) == texts[k] for k in unsettled), bool, len(unsettled))
            marks[unsettled[same]] = self.marks[places[unsettled[same]]]
            unsettled = unsettled[~same]
            places[unsettled] += 1
        return marks


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null url or one without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    begin = F.instr(url, "://")
    return F.when(begin > 0, url.substr(begin + 3, F.length(url))).otherwise("")


def host_and_parents(host: bytes) -> list[bytes]:
    """The host and the domains it lies in: ``a.b.c``, ``b.c``, ``c``."""
    names, dot = [host], host.find(b".")
    while 0 <= dot < len(host) - 1:
        names.append(host[dot + 1 :])
        dot = host.find(b".", dot + 1)
    return names


def longest_rules(lists: list[DigestArray], path_sizes: list[int], hosts: list[bytes], paths: list[bytes]) -> list[tuple[bytes, int] | None]:
    """The longest rule that fits each host and path, with its mark; of equally long ones that of the longer host."""

    def marks_of(texts: list[bytes]) -> np.ndarray:
        return np.bitwise_or.reduce([found.find(texts) for found in lists])

    names = [(row, name) for row, host in enumerate(hosts) for name in host_and_parents(host) if name]
    listed = marks_of([name for _, name in names]) & LISTED_HOST
    places = [names[k] for k in np.flatnonzero(listed)]
    fitting = [(row, name, n) for row, name in places for n in path_sizes if n <= len(paths[row])]
    texts = [name + paths[row][:n] for row, name, n in fitting]
    marks = marks_of(texts)
    best: list = [None] * len(hosts)
    for k in np.flatnonzero(marks & (ALLOW | BLOCK)):
        row, name, _ = fitting[k]
        rank = (len(texts[k]), len(name))
        if best[row] is None or rank > best[row][0]:
            best[row] = (rank, texts[k], int(marks[k]))
    return [found and found[1:] for found in best]


def _ship_lists(rules: DataFrame, file_bytes: int) -> tuple[list[str], list[int]]:
    """Write the digest arrays, send them to all workers, and return their names and the sizes of the rules' paths."""
    spark = rules.sparkSession
    path = F.coalesce("path", F.lit(""))
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), path.alias("path"), F.col("verdict") == "block")
    rules = rules.toDF("host", "path", "blocks").where((F.col("host") != "") & F.col("blocks").isNotNull() & ((F.col("path") == "") | F.col("path").startswith("/")))
    texts = rules.select(F.concat("host", "path").alias("text"), F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("mark"))
    texts = texts.unionByName(rules.select(F.col("host").alias("text"), F.lit(LISTED_HOST).alias("mark")))
    texts = texts.groupBy("text").agg(F.bit_or("mark").alias("mark"))
    path_sizes = sorted(row.size for row in rules.select(F.octet_length("path").alias("size")).distinct().collect())
    total = texts.agg(F.sum(F.octet_length("text") + 17)).first()[0] or 0
    parts, names = -(-total // file_bytes), []
    for part in range(parts):
        some = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select(F.col("text").cast("binary"), "mark").toArrow()
        if some.num_rows:
            folder = Path(SparkFiles.getRootDirectory()) / f"lists-{uuid.uuid4().hex}"
            folder.mkdir()
            names.append(f"url-rules-{uuid.uuid4().hex}")
            DigestArray.write(str(folder / names[-1]), some["text"].to_pylist(), np.asarray(some["mark"]))
            spark.sparkContext.addFile(str(folder / names[-1]))
    return names, path_sizes


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", unlisted: str = "allow", file_bytes: int = FILE_BYTES) -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``, which replace any of these names.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``block``, or anything else for allow). A rule fits
    urls of its host and all subdomains whose path begins with the rule's; a null path counts as empty. The
    longest fitting rule gives ``rule`` (host and path in one) and ``verdict``. A rule that both allows and blocks
    blocks. Rules with a null or empty host, a null verdict, or a path that does not begin with ``/`` fit nothing.
    Urls without a rule have a null ``rule`` and the verdict ``unlisted``. Null urls and those
    without ``://`` have an empty host and path. Repeated rows stay; an empty table gives an empty result.

    Lists reach the workers in files of at most ``file_bytes`` and a little more, one after the other. Workers
    map the files, so a long list takes up their disks, not their memory. Only host and path leave the JVM.
    """
    names, path_sizes = _ship_lists(rules, file_bytes)

    @F.arrow_udf("rule string, mark int")
    def find_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lists = [DigestArray(SparkFiles.get(name)) for name in names]
        for hosts, paths in batches:
            found = longest_rules(lists, path_sizes, hosts.to_pylist(), paths.to_pylist()) if lists else [None] * len(hosts)
            rule = pa.array([f and f[0].decode() for f in found], pa.string())
            yield pa.StructArray.from_arrays([rule, pa.array([f and f[1] for f in found], pa.int32())], ["rule", "mark"])

    url = F.col(f"`{url_col}`")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = F.struct(url_host(url).alias("host"), url_path(url).alias("path"))
    found = find_rules(judged["host"].cast("binary"), judged["path"].cast("binary"))
    verdict = F.when(found["mark"].isNull(), unlisted).when(found["mark"].bitwiseAND(BLOCK) > 0, "block").otherwise("allow")
    return pages.select(*kept, judged["host"].alias("host"), judged["path"].alias("path"), found["rule"].alias("rule"), verdict.alias("verdict"))
