"""Plain-Python reading of delivered CSV lines, used to check the Spark jobs.

It follows the same rules with the standard ``csv`` module, one file at a time.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from decimal import Decimal

COLUMNS = ["customer_id", "date", "quantity", "price", "product_id", "product_category", "country"]
INTEGERS = ["customer_id", "quantity", "product_id"]
MISSING = {"", "NA", "null"}


def _fields(text: str) -> list[str]:
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True, strict=False))


def _is_int(v: str) -> bool:
    v = v.strip()
    return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -(2**63) <= int(v) < 2**63


def _is_price(v: str) -> bool:
    v = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})", v):
        return False
    return abs(Decimal(v)) < Decimal(10) ** 16


def parse_files(rows):
    """rows: iterable of (file_name, line_no, line). Yields one dict per data line."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    for f, lines in files.items():
        lines.sort()
        header = None
        for n, line in lines:
            text = re.sub("\r+$", "", line)
            if n == 1:
                header = _fields(text.lstrip("﻿")) if text.lstrip("﻿") != "" else [""]
                continue
            if text == "":
                continue
            fields = _fields(text)
            values = {}
            for c in COLUMNS:
                v = None
                if c in header:
                    i = header.index(c)
                    if i < len(fields):
                        v = fields[i]
                values[c] = None if v is None or v in MISSING else v
            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            else:
                for c in INTEGERS:
                    if values[c] is not None and not _is_int(values[c]):
                        reason = c
                        break
                if reason is None and values["price"] is not None and not _is_price(values["price"]):
                    reason = "price"
            yield {"file_name": f, "line_no": n, "line": line, "values": values,
                   "malformed": len(fields) != len(header), "reason": reason}
