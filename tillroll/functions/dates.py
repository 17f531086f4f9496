"""Purchase date parsing.

Purchase dates arrive as text, usually ``yyyyMMdd`` and sometimes ISO
``yyyy-MM-dd``.  Anything else (empty, ``NA``, ``0``, other layouts, extra
characters or spaces, impossible days such as ``20210230``) is not a date.
Parsing never fails a job: unusable text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts: eight digits (yyyyMMdd), or ISO yyyy-MM-dd; the whole
# text must match.
DATE_SHAPE_PATTERN = "^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\\z"


def parse_purchase_date(text: Column | str) -> Column:
    """Date read as ``yyyyMMdd``, else ``yyyy-MM-dd``; null when neither fits.

    The text's shape is checked once; the compact form is then spelled as ISO
    and Spark's string-to-date cast does the calendar check (``20210230`` is
    null), which is cheaper per row than a pattern-based date formatter.
    """
    s = F.col(text) if isinstance(text, str) else text
    iso = F.when(
        F.length(s) == 8,
        F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)),
    ).otherwise(s)
    return F.when(s.rlike(DATE_SHAPE_PATTERN), iso.try_cast("date"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``, as a 64-bit integer."""
    return F.datediff(later, earlier).cast("bigint")
