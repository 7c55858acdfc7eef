"""CSV reading: the line parser, the file reader, landing raw copies, and the golden feed."""

from __future__ import annotations

import os
import tempfile

import pytest
from feedwash.operators.audit import csv_shape_audit

# Made-up feed rows for the test: duplicates that appear only after cleaning,
# unparseable amounts, bad dates, blank and junk-only keys, non-ASCII text,
# and short and long rows.
GOLDEN = """STORE_ID,STORE_LOCATION,PRODUCT_CATEGORY,PRODUCT_ID,MRP,CP,DISCOUNT,SP,Date
AB1001,Lake Town(,Garden,00410001K,$40,$26.5,$2,$38,2022-05-09
AB1001,Lake Town(,Garden,00410001K,$40,$26.5,$2,$38,2022-05-09
 AB1001 ,Lake - Town +,Garden ,00410001^,$40.00,$26.50,$2.0,$38,2022-05-09
AB1001,"Lake Town\"\"\",Toys,00410002,"$1,250.75",$800,$0.75,$1250,2022-05-09
AB1002,Port Elm,Toys,00410003,,$9,$1,$14,2022-05-10
AB1002,#!,,00410004,n/a,$1.2.3,-,$,2022-02-30
AB1002,São Tomé,Home & Bath,00-41x0005,$10,$6,-$1,$11,10/05/2022
AB1002,Port Elm,Toys,,$20,$12,$1,$19,2022-05-10
AB1002,Port Elm,Toys,none,$20,$12,$1,$19,2022-05-10
  ,Port Elm,Toys,00410006,$20,$12,$1,$19,2022-05-10
AB1003,Hill End,Books,00410007,$8
AB1003,Hill End,Books,00410008,$8,$5,$0,$8,2022-05-11,surplus
"""

GOLDEN_CLEAN = [
    ("AB1001", "Lake Town", "Garden", "00410001", 40.0, 26.5, 2.0, 38.0, "2022-05-09"),
    ("AB1001", "Lake Town", "Toys", "00410002", 1250.75, 800.0, 0.75, 1250.0, "2022-05-09"),
    ("AB1002", "Port Elm", "Toys", "00410003", None, 9.0, 1.0, 14.0, "2022-05-10"),
    ("AB1002", None, None, "00410004", None, None, None, None, None),
    ("AB1002", "So Tom", "Home & Bath", "00410005", 10.0, 6.0, -1.0, 11.0, None),
    ("AB1003", "Hill End", "Books", "00410007", 8.0, None, None, None, None),
    ("AB1003", "Hill End", "Books", "00410008", 8.0, 5.0, 0.0, 8.0, "2022-05-11"),
]


def _clean_rows(df):
    return sorted(
        (tuple(str(v) if k == "date" and v is not None else v for k, v in r.asDict().items()) for r in df.collect()),
        key=lambda r: tuple("" if v is None else str(v) for v in r),
    )


def _lines_df(spark, text: str, name: str = "f.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n")) if i + 1 < len(text.split("\n")) or line]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_shape_audit(spark):
    # A made-up file: BOM header, CRLF endings, a short, a blank, a blank-looking and a long line.
    text = "\ufeffSTORE_ID,STORE_LOCATION,PRODUCT_CATEGORY,PRODUCT_ID,MRP,CP,DISCOUNT,SP,Date\r\na,b\r\n\r\n   \r\n1,2,3,4,5,6,7,8,9,10\r\n1,2,3,4,5,6,7,8,9\r"
    out = csv_shape_audit(_lines_df(spark, text)).collect()[0].asDict()
    assert out == {
        "source_file": "f.csv",
        "records": 3,
        "short_records": 1,
        "long_records": 1,
        "blank_lines": 1,
        "crlf": True,
        "header_ok": True,
    }
