"""Recency / frequency / monetary features and 60-day labels per customer.

Definitions (all dates are parsed purchase dates of *usable* lines, those with
a customer id and a parseable date):

* ``max_date``  latest usable date
* ``cutoff``    ``max_date`` minus the horizon (60 days by default)
* history rows  ``date <= cutoff``; future rows ``cutoff < date <= cutoff + horizon``
* ``anchor``    latest history date over all customers (may precede the cutoff)
* ``recency``   customer's last history date minus the anchor, in days (<= 0)
* ``frequency`` number of history lines, repeats included
* ``price_sum`` / ``price_mean``  exact decimal sum of history prices (missing
  price counts 0), and that sum over ``frequency``
* ``spend_60_day`` / ``spend_60_flag``  future price total, and 1 when the
  customer has any future line (even at price 0)

Plan shape, chosen for very large inputs:

1. The lines are read once, into totals per customer and day (``daily_totals``);
   jobs that need both the horizon and the features store these and start from them.
2. The horizon dates come from the *distinct purchase days*: a partial
   aggregate per task, then one small global aggregate whose size is bounded
   by the calendar, not by the data.  Only three dates reach the driver.
3. Everything per customer is ONE grouped aggregate with conditional
   aggregates.  Partial (map-side) aggregation collapses a hot customer to one
   row per task before the shuffle, so a reseller holding a third of all lines
   does not skew the job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between, parse_purchase_date

DEFAULT_HORIZON_DAYS = 60

TRAINING_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "price_sum",
    "price_mean",
    "spend_60_day",
    "spend_60_flag",
]
FEATURE_COLUMNS = ["recency", "frequency", "price_sum", "price_mean"]


def with_purchase_date(lines: DataFrame, date_col: str = "date") -> DataFrame:
    """All lines, plus ``purchase_date`` parsed from the date text."""
    return lines.withColumn("purchase_date", parse_purchase_date(date_col))


def usable_lines(lines: DataFrame, date_col: str = "date") -> DataFrame:
    """Lines with a customer id and a parseable date, plus ``purchase_date``."""
    return with_purchase_date(lines, date_col).where(
        F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
    )


def purchase_days(lines: DataFrame) -> DataFrame:
    """The ``purchase_date`` of each date text of usable lines, enough to resolve a horizon.

    Lines repeat few date texts, so each text is parsed once instead of every line.
    Write the days before using them: Spark merges a further ``distinct`` or filter
    into this one and then parses every line after all.  Texts that are no date give a null.
    """
    texts = lines.where(F.col("customer_id").isNotNull()).select("date").distinct()
    return with_purchase_date(texts).select("purchase_date")


def horizon_dates_frame(
    usable: DataFrame,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    cutoff: dt.date | None = None,
) -> DataFrame:
    """One row: ``max_date``, ``cutoff`` and ``anchor`` (nulls when no rows).

    The distinct purchase days are gathered into one array (bounded by the
    calendar), from which all three dates follow.  With ``cutoff`` given, it
    is used as is and ``anchor`` is the latest date on or before it.
    """
    days = usable.select("purchase_date").distinct()
    collected = days.agg(F.collect_list("purchase_date").alias("days"))
    max_date = F.array_max("days")
    cut = F.lit(cutoff).cast("date") if cutoff is not None else F.date_sub(max_date, horizon_days)
    return collected.select(
        max_date.alias("max_date"),
        cut.alias("cutoff"),
        F.array_max(F.filter("days", lambda d: d <= cut)).alias("anchor"),
    )


@dataclass(frozen=True)
class Horizon:
    """The dates that split history from the labelling window."""

    max_date: dt.date | None
    cutoff: dt.date | None
    anchor: dt.date | None
    horizon_days: int

    @property
    def window_end(self) -> dt.date | None:
        if self.cutoff is None:
            return None
        return self.cutoff + dt.timedelta(days=self.horizon_days)


def resolve_horizon(
    usable: DataFrame,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    cutoff: dt.date | None = None,
) -> Horizon:
    """Compute the horizon dates; three scalars come back to the driver."""
    row = horizon_dates_frame(usable, horizon_days, cutoff).first()
    return Horizon(row["max_date"], row["cutoff"], row["anchor"], horizon_days)


def _date_lit(d: dt.date | None) -> Column:
    return F.lit(d).cast("date")


def is_history(h: Horizon) -> Column:
    return F.col("purchase_date") <= _date_lit(h.cutoff)


def is_future(h: Horizon) -> Column:
    d = F.col("purchase_date")
    return (d > _date_lit(h.cutoff)) & (d <= _date_lit(h.window_end))


def history_rows(usable: DataFrame, h: Horizon) -> DataFrame:
    """Usable lines dated on or before the cutoff."""
    return usable.where(is_history(h))


def future_rows(usable: DataFrame, h: Horizon) -> DataFrame:
    """Usable lines inside the labelling window after the cutoff."""
    return usable.where(is_future(h))


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)"))


def daily_totals(usable: DataFrame, *keys: str) -> DataFrame:
    """Usable lines reduced to ``customer_id, purchase_date, lines, amount``, per value of ``keys``.

    Horizon dates, features and labels all follow from these rows, for any cutoff.
    """
    return usable.groupBy(*keys, "customer_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_money(F.col("price"))).alias("amount")
    )


def customer_aggregates(
    usable: DataFrame,
    h: Horizon,
    weight: str | None = None,
    amount: str | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One conditional aggregate per customer over history and window rows.

    Returns ``customer_id, last_history, frequency, history_sum, future_sum,
    future_lines`` for every customer with a usable line in either part.
    Each row counts as one line with its price, or, when ``weight`` and
    ``amount`` are given, as ``weight`` lines totalling ``amount``.  ``extra``
    names further per-customer aggregates computed in the same pass; they
    see every usable line, not only history.
    """
    hist = is_history(h)
    fut = is_future(h)
    lines = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    money = _money(F.col("price") if amount is None else F.col(amount))
    extra = extra or {}
    in_window = F.col("purchase_date") <= _date_lit(h.window_end)
    source = usable if extra else usable.where(in_window)
    return source.groupBy("customer_id").agg(
        F.max(F.when(hist, F.col("purchase_date"))).alias("last_history"),
        F.coalesce(F.sum(F.when(hist, lines)), F.lit(0)).alias("frequency"),
        F.sum(F.when(hist, money)).alias("history_sum"),
        F.sum(F.when(fut, money)).alias("future_sum"),
        F.coalesce(F.sum(F.when(fut, lines)), F.lit(0)).alias("future_lines"),
        *[agg.alias(name) for name, agg in extra.items()],
    )


def training_table(
    usable: DataFrame,
    h: Horizon,
    weight: str | None = None,
    amount: str | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Features and labels, one row per customer with history.

    ``extra`` aggregates (such as the first-purchase country) are computed in
    the same grouped pass and appended after the labels.
    """
    return training_rows(customer_aggregates(usable, h, weight, amount, extra), h, list(extra or {}))


def training_rows(aggregates: DataFrame, h: Horizon, extra: list[str]) -> DataFrame:
    """Features and labels from the result of ``customer_aggregates``."""
    return aggregates.where(F.col("frequency") > 0).select(
        F.col("customer_id"),
        days_between("last_history", _date_lit(h.anchor)).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("history_sum").cast("double").alias("price_sum"),
        (F.col("history_sum").cast("double") / F.col("frequency")).alias("price_mean"),
        F.coalesce(F.col("future_sum"), F.lit(0)).cast("double").alias("spend_60_day"),
        (F.col("future_lines") > 0).cast("int").alias("spend_60_flag"),
        *extra,
    )


def rfm_features(usable: DataFrame, h: Horizon) -> DataFrame:
    """The four features without labels, one row per customer with history."""
    return training_table(usable, h).select("customer_id", *FEATURE_COLUMNS)


def future_targets(usable: DataFrame, h: Horizon) -> DataFrame:
    """Spend and flag for every customer with a line in the labelling window."""
    price = _money(F.col("price"))
    return (
        future_rows(usable, h)
        .groupBy("customer_id")
        .agg(F.sum(price).alias("spend"))
        .select(
            "customer_id",
            F.col("spend").cast("double").alias("spend_60_day"),
            F.lit(1).cast("int").alias("spend_60_flag"),
        )
    )


def full_history_features(usable: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Features over all usable lines, no cutoff: the input for a real forecast.

    The anchor is the latest usable date, from the lines' ``purchase_days`` if given;
    recency, frequency and monetary values use every line of the customer.
    """
    price = _money(F.col("price"))
    per_customer = usable.groupBy("customer_id").agg(
        F.max("purchase_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(price).alias("total"),
    )
    anchor = resolve_horizon(usable if days is None else days).max_date
    return per_customer.select(
        "customer_id",
        days_between("last_date", _date_lit(anchor)).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("total").cast("double").alias("price_sum"),
        (F.col("total").cast("double") / F.col("frequency")).alias("price_mean"),
    )
