import os

import pytest
from pyspark.sql import functions as F

DATA_DIR = os.environ["TEST_DATA_DIR"]

#: Documents made up for the tests: null, empty, repeated and very long texts, null and repeated ids.
ODD_ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "one two"), (5, "one two"), (None, "a null id"), (None, None),
    (6, "same words again " * 40), (7, "word " * 30_000), (8, "é" * 3000 + " 　 x\n\n y"), (9, "Tail  of   spaces  "),
]


@pytest.fixture()
def odd_docs(spark):
    """The odd rows with further columns whose names clash with those that operators add."""
    rows = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    return rows.select("*", *(F.lit("x").alias(n) for n in ("source", "shard", "slot", "score", "start", "id", "length", "f")))
