"""Customer-level descriptions: first purchase, reporting country, counts, sketches.

All of these are grouped aggregates that Spark computes partially on each
task before shuffling, so a customer or country holding a large share of the
lines contributes one row per task to the shuffle, not all of its lines.
The reporting country first deals out the lines by customer and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_VALUE_COLUMNS = ["quantity", "price", "product_id", "product_category", "country"]


def first_known(column: str, order: tuple[str, ...] = ("_c0",)) -> Column:
    """First non-null value of ``column`` in (purchase_date, *order) order.

    The minimum of the struct (date, line position, value) taken over rows
    where the value is present; ties on date and position resolve to the
    smaller value.  ``order`` names the line-position columns: the saved row
    index of an export, or file name and line number of delivered files.
    """
    c = F.col(column)
    keyed = F.struct(
        F.col("purchase_date").alias("d"),
        *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
        c.alias("v"),
    )
    return F.min(F.when(c.isNotNull(), keyed)).getField("v").alias(column)


def first_purchase(usable: DataFrame) -> DataFrame:
    """Per customer: first purchase date and first known value of each field."""
    return usable.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_date"),
        *[first_known(c) for c in FIRST_VALUE_COLUMNS],
    )


def first_country(usable: DataFrame, order: tuple[str, ...] = ("_c0",)) -> DataFrame:
    """Per customer with a usable line: the country of the first purchase.

    The few columns needed are dealt out by customer and day before anything is
    grouped.  Customers return on many days, so grouping the lines where they are read
    would hold nearly all of a task's lines in memory, however many it reads.  A
    customer with very many lines is spread over tasks by day.
    """
    dealt = usable.select("customer_id", "purchase_date", *order, "country").repartition("customer_id", "purchase_date")
    return dealt.groupBy("customer_id").agg(first_known("country", order))


def enrich_lines(lines: DataFrame, usable: DataFrame) -> DataFrame:
    """Every line plus ``customer_country``, its customer's first country.

    A left join on customer id against one row per customer, so the line
    count never changes.  Adaptive execution broadcasts the customer side when
    it is measured small and splits the hot customer's partition otherwise.
    """
    countries = first_country(usable).withColumnRenamed("country", "customer_country")
    return lines.join(countries, on="customer_id", how="left").select(
        *lines.columns, "customer_country"
    )


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Distinct non-null customer ids; a missing id is not customer 0."""
    return lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def country_counts(usable: DataFrame) -> DataFrame:
    """Customers per first-purchase country, largest first."""
    return (
        first_country(usable)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("country").asc_nulls_last())
    )


def category_counts(lines: DataFrame) -> DataFrame:
    """Lines per product category, largest first; null is its own group."""
    return (
        lines.groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("product_category").asc_nulls_last())
    )


def approx_customers_per_country(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per country as entered on the lines.

    HyperLogLog++ sketches merge across tasks in fixed memory per group; with
    a relative standard deviation of 1 % the estimates stay within a few percent.
    """
    return lines.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("bigint").alias("customers")
    )


SPEND_QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99]


def spend_quantiles(
    training: DataFrame,
    column: str = "price_sum",
    probabilities: list[float] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of a per-customer value (rank error 1/accuracy)."""
    qs = probabilities or SPEND_QUANTILES
    values = training.agg(
        F.percentile_approx(column, [float(q) for q in qs], accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("x"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.x").cast("double").alias(column)
    )


# Quintile edges for RFM scores: a score of 1 (lowest fifth) to 5 (highest).
RFM_SCORE_EDGES = [0.2, 0.4, 0.6, 0.8]


def rfm_scores(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by quintile, and the RFM cell.

    The twelve quintile edges come from one approximate-percentile aggregate
    (rank error 1/accuracy) and reach the driver as numbers; every customer is
    then scored by comparisons in one projection.  Higher is better on all
    three: more recent, more frequent, more spend.
    """
    columns = {"r_score": "recency", "f_score": "frequency", "m_score": "price_sum"}
    edges = features.agg(
        *[F.percentile_approx(c, RFM_SCORE_EDGES, accuracy).alias(c) for c in columns.values()]
    ).first()
    scores = []
    for score, column in columns.items():
        bounds = edges[column] or []
        value = F.col(column)
        points = [(value > F.lit(b)).cast("int") for b in bounds]
        total = F.lit(1)
        for p in points:
            total = total + p
        scores.append(total.cast("int").alias(score))
    scored = features.select("customer_id", "recency", "frequency", "price_sum", *scores)
    return scored.withColumn(
        "rfm_cell", F.concat(*[F.col(s).cast("string") for s in columns])
    )
