"""Matching differently spelled texts to a list of known labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spelling_key(text: str) -> str:
    """``text`` without letter case, accents, outer white space and doubled inner white space."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return " ".join("".join(c for c in folded if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(T.StringType())
def spelling_keys(texts: pd.Series) -> pd.Series:
    return texts.map(spelling_key, na_action="ignore")


def with_known_labels(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by the label it spells; other texts stay as written.

    Of several labels that match, the smallest counts.  Keys are computed once
    per distinct spelling, and no hint forces a broadcast: Spark decides by the
    measured size of the spellings.
    """
    known = labels.select(spelling_keys("label").alias("_key"), "label").groupBy("_key").agg(F.min("label").alias("_label"))
    spellings = rows.select(F.col(column).alias("_text")).filter("_text IS NOT NULL").distinct()
    matched = spellings.withColumn("_key", spelling_keys("_text")).join(known, "_key").select("_text", "_label")
    joined = rows.join(matched, F.col(column) == F.col("_text"), "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*rows.columns)
