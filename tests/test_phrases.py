"""Word sequences across line ends against a plain reading of the files."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from lexicount.plans import tables


def test_collocations_match_reference_sql(spark, data_dir):
    lines = f"{data_dir}/sf0.001/text_lines.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{lines}')")
    want = {row[:3]: row[3] for row in con.execute(tables.reference_sql("collocations")).fetchall()}
    got = {tuple(row)[:3]: row["score"] for row in tables.collocations(spark, f"{data_dir}/sf0.001").collect()}
    assert want and got == pytest.approx(want, abs=2e-6)
