"""vigil: Spark-native processing of nested adverse-event case reports.

The package turns nested case reports (one row per report, each carrying a
patient struct with drug and reaction lists) into flat, keyed patient, drug
and reaction tables, flags reports whose drug details contradict themselves,
stores the tables in Parquet or through JDBC, in full, per batch or as a
stream, and profiles every column against the death outcome.

Layout:

* ``vigil.functions``  column expressions (dates, lists, text, numbers, keys)
* ``vigil.operators``  DataFrame -> DataFrame building blocks
* ``vigil.sources``    readers and writers (Parquet tables, JSON documents, JDBC)
* ``vigil.plans``      composite jobs: the case tables, loads and one job per query
* ``vigil.streaming``  Structured Streaming ingest and incremental views

Every operator takes and returns DataFrames or Columns, never creates a
session and never collects rows to the driver.
"""

from vigil.config import CaseConfig, DEFAULT_CONFIG

__all__ = ["CaseConfig", "DEFAULT_CONFIG"]
