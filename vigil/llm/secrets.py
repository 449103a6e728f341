"""Secrets in texts: a wide search for key-like strings, then a random forest that removes false findings.

The search takes every value assigned to a password or token, every string in a published key format, and every long
run of letters, digits and key punctuation that holds a digit. Most such strings in real text are harmless: card and
phone numbers, checksums, identifiers. The forest tells them apart by length, mix and change of characters, how much of
the string is made of the document's own words and letter pairs, the path, and the words beside it. It learns from
labelled findings of the same kind.

``label_known`` labels the findings that need no judgement: published key formats and values assigned to
a password or token are secrets, plain numbers and named checksums are not.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text_batches import slices
from vigil.sources.store import run_folder, stored

TREES, DEPTH = 24, 6
WORD_GROUPS, PATH_GROUPS = 16, 8
MASK = "[secret]"

_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_\-]{12,}={0,2}")
_DIGIT = re.compile(rb"[0-9]")
_LETTERS = re.compile(rb"[A-Za-z]{3,}")

#: Published formats of access keys and tokens.
KEY_FORMATS = (
    r"^(AKIA|ASIA)[0-9A-Z]{16}$", r"^gh[pousr]_[A-Za-z0-9]{36}$", r"^xox[abprs]-[A-Za-z0-9-]{10,}$", r"^AIza[0-9A-Za-z_-]{35}$",
    r"^[sr]k_(live|test)_[0-9A-Za-z]{16,}$", r"^glpat-[0-9A-Za-z_-]{20}$",
)
_NAMES = r"(passw(or)?d|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credentials?)"
SECRET_NAMES = rf"(?i){_NAMES}\W*$"
HARMLESS_NAMES = r"(?i)(sha\d*|md5|checksum|commit|revision|uuid|isbn|version|digest|etag)\W*$"
#: Assigned values that are program text or stand for nothing: calls, look-ups, placeholders and empty values.
NO_VALUE = r"(?i)^([a-z_][\w.]*[(\[].*|\$?[{(<%].*|none|null|nil|true|false|undefined)$"

_KEY = re.compile(rb"(?<![A-Za-z0-9])(?:" + "|".join(f.strip("^$") for f in KEY_FORMATS).encode() + rb")(?![A-Za-z0-9])")
#: A value in quotes ends with them, any other one at white space, a quote, a tag or the next field of a URL.
_ASSIGNED = re.compile(
    rf"""(?i:{_NAMES})["'\]]*(?:[ \t]*(?:={{1,3}}>?|:=?)[ \t]*|>)"""
    r"""(?:"(?P<double>(?:\\.|[^"\\\n])+)"|'(?P<single>(?:\\.|[^'\\\n])+)'|(?P<bare>(?:(?!&\w+=)[^\s"'<])+))""".encode()
)


def string_features(found: bytes, text: bytes, before: list[bytes], after: list[bytes], path: bytes) -> list[float]:
    """Numbers that describe one finding and its surroundings."""
    kinds = np.array([0 if 48 <= b <= 57 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 for b in found])
    shares = np.bincount(kinds, minlength=4) / len(found)
    counts = np.bincount(np.frombuffer(found, np.uint8))
    counts = counts[counts > 0] / len(found)
    rest = text.replace(found, b" ").lower()
    words, pairs = set(_LETTERS.findall(rest)), set(zip(rest, rest[1:], strict=False))
    own = found.lower()
    covered = sum(len(w) for w in _LETTERS.findall(own) if w in words) / len(own)
    familiar = sum(p in pairs for p in zip(own, own[1:], strict=False)) / max(1, len(own) - 1)
    groups = np.zeros(2 * WORD_GROUPS + PATH_GROUPS)
    for k, beside in enumerate((before[-1:], after[:1])):
        groups[k * WORD_GROUPS + zlib.crc32(b"".join(beside).lower().strip(b"\"':=.,;")) % WORD_GROUPS] = 1
    groups[2 * WORD_GROUPS + zlib.crc32(path) % PATH_GROUPS] = 1
    assigned = float(bool(before) and before[-1].rstrip(b"\"'")[-1:] in (b"=", b":"))
    return [len(found), *shares, np.sum(kinds[1:] != kinds[:-1]) / max(1, len(found) - 1), -float(counts @ np.log2(counts)), covered, familiar, assigned, *groups]


def key_like(text: bytes) -> list[tuple[int, int]]:
    """Begin and end of every string that may be a secret, in order; none overlaps another."""
    spans, rest = [], bytearray(text)
    for pattern in (_ASSIGNED, _KEY, _CANDIDATE):
        for match in list(pattern.finditer(bytes(rest) if spans else text)):
            begin, end = match.span(match.lastgroup or 0)
            if match.lastgroup == "bare":
                end = begin + len(text[begin:end].rstrip(b",;.)]}"))
            if begin < end and (pattern is not _CANDIDATE or _DIGIT.search(match[0])):
                spans.append((begin, end))
                rest[begin:end] = b" " * (end - begin)
    return sorted(spans)


def findings_in(text: bytes | None, path: bytes | None) -> list[dict]:
    """All key-like strings of one text with their start (in characters), the text before, and features."""
    rows = []
    for begin, end in key_like(text or b""):
        found, before, after = text[begin:end], text[max(0, begin - 60) : begin], text[end : end + 60]
        rows.append({
            "start": len(text[:begin].decode()), "secret": found.decode(), "before": before.decode(errors="ignore"),
            "features": string_features(found, text, before.split(), after.split(), path or b""),
        })
    return rows


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``(doc_id, start, secret, before, features)`` for every key-like string of every text."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, found array<struct<start:int,secret:string,before:string,features:array<double>>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("secret", pa.string()), ("before", pa.string()), ("features", pa.list_(pa.float64()))]))

    def search(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = [findings_in(t, p) for t, p in zip(part["text"].to_pylist(), part["path"].to_pylist(), strict=True)]
            some = np.flatnonzero([len(f) for f in found])
            yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(some)), pa.array([found[k] for k in some], kind)], ["doc_id", "found"])

    path = F.col(path_col) if path_col else F.lit("")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), path.cast("string").cast("binary").alias("path"))
    return narrow.mapInArrow(search, schema).select("doc_id", F.inline("found"))


def label_known() -> Column:
    """1 for certain secrets, 0 for certainly harmless strings, null for all that need judgement."""
    formats = F.lit(False)
    for pattern in KEY_FORMATS:
        formats = formats | F.col("secret").rlike(pattern)
    named = F.col("before").rlike(SECRET_NAMES)
    harmless = (F.col("secret").rlike(r"^[0-9+/_=-]+$") & ~named) | F.col("before").rlike(HARMLESS_NAMES) | F.col("secret").rlike(NO_VALUE)
    return F.when(formats, 1).when(harmless, 0).when(named & F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Za-z]"), 1)


def judge_findings(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """``candidates`` with ``probability`` of being a secret, learnt from ``labelled (features, label)``.

    With labels of one kind only there is nothing to tell apart, and every finding gets that label.
    """
    kinds = [row.label for row in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return candidates.withColumn("probability", F.lit(float(kinds[0] if kinds else 1)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, labelCol="label", featuresCol="vector")
    model = forest.fit(labelled.select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("vector")))
    scored = model.transform(candidates.withColumn("vector", array_to_vector("features")))
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("probability"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """``(doc_id, start, secret, probability, is_secret)`` for every key-like string of every text.

    ``labelled`` holds checked findings as ``(features, label)``; without it the findings that
    ``label_known`` is sure of are used. Null and empty texts have no findings; repeated rows give repeated findings.
    """
    found = stored(find_candidates(docs, id_col, text_col, path_col).withColumn("label", label_known()), run_folder(docs.sparkSession, "secrets"))
    judged = judge_findings(found, found.where(F.col("label").isNotNull()) if labelled is None else labelled)
    return judged.select("doc_id", "start", "secret", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret of ``findings`` replaced by ``MASK``; all rows and columns stay.

    A secret is masked wherever it stands in its document. Short ones are left alone inside longer words, and
    short plain words are masked only where they are assigned, because they may also be part of ordinary text.
    Null and empty texts and rows with a null id stay as they are. Rows that share an id are masked alike.
    """
    per_document = findings.where("is_secret").groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set("secret"), lambda a, b: F.length(b) - F.length(a)).alias("_secrets"))
    joined, text, found = docs.join(per_document, docs[id_col] == per_document["_id"], "left"), docs[text_col], per_document["_secrets"]

    def pattern(secret: Column) -> Column:
        quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        assigned = F.concat(F.lit("(?<=[=:>][ \t]{0,99}[\"']?)"), quoted, F.lit(r"(?![\p{L}0-9])"))
        apart = F.concat(F.lit("(?<![A-Za-z0-9](?=[A-Za-z0-9]))"), quoted, F.lit("(?!(?<=[A-Za-z0-9])[A-Za-z0-9])"))
        return F.when(F.length(secret) >= 12, quoted).when(secret.rlike(r"^\p{L}+$"), assigned).otherwise(apart)

    masked = F.when(found.isNull(), text).otherwise(F.regexp_replace(text, F.array_join(F.transform(found, pattern), "|"), F.lit(MASK)))
    return joined.select(*(masked.alias(c) if c == text_col else docs[f"`{c}`"] for c in docs.columns))
