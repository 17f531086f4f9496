"""Jobs over purchase lines: cleaning, keys, labels, splits and customer summaries.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants state the same results over the raw tables for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import cleaning, customers, keys, splits
from tillroll.operators import features as feat
from tillroll.plans.features import CLV_TRAINING_TABLE_SQL
from tillroll.session import run_folder
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.tables import label_weights, purchase_lines

PARSED_LINES_SQL = """
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         END AS purchase_date
  FROM original_data),
usable AS (SELECT * FROM parsed WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL)
"""

FILL_MISSING_SQL = """
SELECT _c0, coalesce(customer_id, 0) AS customer_id, coalesce(date, '0') AS date,
       coalesce(quantity, 0) AS quantity, coalesce(price, 0.00::DECIMAL(18,2)) AS price,
       coalesce(product_id, 0) AS product_id, coalesce(product_category, '0') AS product_category,
       coalesce(country, '0') AS country
FROM original_data
"""

DROP_INDEX_COLUMN_SQL = """
SELECT customer_id, date, quantity, price, product_id, product_category, country FROM original_data
"""

# Rows that 32-bit integers or 255-character text cannot hold, first failing column.
CONFORM_NARROW_TYPES_SQL = """
SELECT *, CASE
    WHEN _c0 NOT BETWEEN -2147483648 AND 2147483647 THEN '_c0'
    WHEN customer_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'customer_id'
    WHEN length(date) > 255 THEN 'date'
    WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity'
    WHEN product_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'product_id'
    WHEN length(product_category) > 255 THEN 'product_category'
    WHEN length(country) > 255 THEN 'country'
  END AS reason
FROM original_data
WHERE coalesce(_c0 NOT BETWEEN -2147483648 AND 2147483647, false)
   OR coalesce(customer_id NOT BETWEEN -2147483648 AND 2147483647, false)
   OR coalesce(length(date) > 255, false)
   OR coalesce(quantity NOT BETWEEN -2147483648 AND 2147483647, false)
   OR coalesce(product_id NOT BETWEEN -2147483648 AND 2147483647, false)
   OR coalesce(length(product_category) > 255, false)
   OR coalesce(length(country) > 255, false)
"""

NORMALIZED_WEIGHTS_SQL = """
SELECT domain, label, weight, weight / sum(weight) OVER (PARTITION BY domain) AS share
FROM label_weights
"""

PRODUCT_ID_FANOUT_CHECK_SQL = """
SELECT product_id, sum(n)::BIGINT AS lines, count(*)::BIGINT AS distinct_lines,
       (sum(n) * sum(n))::BIGINT AS joined_rows
FROM (SELECT _c0, customer_id, date, quantity, price, product_id, product_category, country, count(*) AS n
      FROM original_data WHERE product_id IS NOT NULL GROUP BY ALL)
GROUP BY product_id HAVING sum(n) >= 2
"""

SALES_SPLIT_SQL = """
SELECT customer_id, coalesce(country, '0') AS country, coalesce(date, '0') AS date, product_id
FROM original_data
"""

PRODUCTS_SPLIT_SQL = """
SELECT product_id, coalesce(quantity, 0) AS quantity, coalesce(price, 0.00::DECIMAL(18,2)) AS price,
       coalesce(product_category, '0') AS category
FROM original_data
"""

# The extract: sales joined back to products on product id, every matching pair.
PURCHASE_HISTORY_SQL = """
WITH sales AS (SELECT customer_id, coalesce(country, '0') AS country, coalesce(date, '0') AS date, product_id
               FROM original_data),
products AS (SELECT product_id, coalesce(quantity, 0) AS quantity,
                    coalesce(price, 0.00::DECIMAL(18,2)) AS price, coalesce(product_category, '0') AS category
             FROM original_data)
SELECT s.customer_id, s.date, p.quantity, p.price
FROM sales s JOIN products p ON s.product_id = p.product_id
ORDER BY s.customer_id NULLS FIRST, s.date NULLS FIRST
"""

ATTACH_PRODUCTS_SQL = f"""
SELECT s.customer_id, s.country, s.date, s.product_id, p.quantity, p.price, p.category
FROM ({SALES_SPLIT_SQL}) s LEFT JOIN ({PRODUCTS_SPLIT_SQL}) p USING (product_id)
"""

DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM original_data WHERE customer_id IS NOT NULL
"""

FIRST_PURCHASE_SQL = (
    PARSED_LINES_SQL
    + """
SELECT customer_id, min(purchase_date) AS first_date,
  (min({'d': purchase_date, 'i': _c0, 'v': quantity}) FILTER (WHERE quantity IS NOT NULL)).v AS quantity,
  (min({'d': purchase_date, 'i': _c0, 'v': price}) FILTER (WHERE price IS NOT NULL)).v AS price,
  (min({'d': purchase_date, 'i': _c0, 'v': product_id}) FILTER (WHERE product_id IS NOT NULL)).v AS product_id,
  (min({'d': purchase_date, 'i': _c0, 'v': product_category}) FILTER (WHERE product_category IS NOT NULL)).v
      AS product_category,
  (min({'d': purchase_date, 'i': _c0, 'v': country}) FILTER (WHERE country IS NOT NULL)).v AS country
FROM usable GROUP BY customer_id
"""
)

FIRST_COUNTRY_SQL = (
    PARSED_LINES_SQL
    + """
, first_country AS (
  SELECT customer_id,
         (min({'d': purchase_date, 'i': _c0, 'v': country}) FILTER (WHERE country IS NOT NULL)).v AS country
  FROM usable GROUP BY customer_id)
"""
)

ENRICH_LINES_SQL = (
    FIRST_COUNTRY_SQL
    + """
SELECT o._c0, o.customer_id, o.date, o.quantity, o.price, o.product_id, o.product_category, o.country,
       f.country AS customer_country
FROM original_data o LEFT JOIN first_country f ON o.customer_id = f.customer_id
"""
)

COUNTRY_COUNTS_SQL = (
    FIRST_COUNTRY_SQL
    + """
SELECT country, count(*) AS customers FROM first_country GROUP BY country
ORDER BY customers DESC, country ASC NULLS LAST
"""
)

SCORED_POPULATION_SQL = (
    "SELECT t.*, f.country FROM ("
    + CLV_TRAINING_TABLE_SQL
    + ") t LEFT JOIN ("
    + PARSED_LINES_SQL
    + """
SELECT customer_id,
       (min({'d': purchase_date, 'i': _c0, 'v': country}) FILTER (WHERE country IS NOT NULL)).v AS country
FROM usable GROUP BY customer_id) f USING (customer_id)
"""
)

CATEGORY_COUNTS_SQL = """
SELECT product_category, count(*) AS lines FROM original_data GROUP BY product_category
ORDER BY lines DESC, product_category ASC NULLS LAST
"""


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.usable_lines(purchase_lines(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with every missing value replaced by zero of its type."""
    return cleaning.fill_missing(purchase_lines(spark, data_dir))


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines without the saved row-index column."""
    return cleaning.drop_index_column(purchase_lines(spark, data_dir))


def conform_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that 32-bit integer and 255-character text columns would reject."""
    return cleaning.narrow_type_rejects(purchase_lines(spark, data_dir))


def raw_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table's required columns and types; fail when one is unusable."""
    schema = purchase_lines(spark, data_dir).schema
    report = cleaning.raw_schema_report(spark, schema)
    cleaning.require_raw_schema(schema)
    return report


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line with a repeatable 64-bit ``line_key``."""
    return keys.with_line_key(purchase_lines(spark, data_dir))


def assign_country(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One country label per customer, drawn by weight from seed and customer id."""
    labels = keys.load_labels(label_weights(spark, data_dir), "country")
    customers_df = customers.distinct_customers(purchase_lines(spark, data_dir))
    return keys.assign_labels(customers_df, "customer_id", labels, seed, "assigned_country")


def assign_category(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One product category per line, drawn by weight from seed and line key."""
    labels = keys.load_labels(label_weights(spark, data_dir), "product_category")
    keyed = keys.with_line_key(purchase_lines(spark, data_dir))
    return keys.assign_labels(keyed, "line_key", labels, seed, "assigned_category")


def normalized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label weights scaled to sum to one within each domain."""
    return keys.normalized_weights(label_weights(spark, data_dir))


def product_id_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids on several lines and the rows each adds to the extract join."""
    return splits.product_id_fanout(purchase_lines(spark, data_dir))


SALES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("product_id", T.LongType()),
    ]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("category", T.StringType()),
    ]
)


def write_split(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write one split as a CSV folder (header, no index) and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


def sales_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table, written as CSV ``sales`` and read back."""
    sales = splits.sales_table(purchase_lines(spark, data_dir))
    return write_split(sales, f"{run_folder(spark, 'split')}/sales", SALES_SCHEMA)


def products_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table, written as CSV ``products`` and read back."""
    products = splits.products_table(purchase_lines(spark, data_dir))
    return write_split(products, f"{run_folder(spark, 'split')}/products", PRODUCTS_SCHEMA)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales joined back to products: the purchase-history extract."""
    lines = purchase_lines(spark, data_dir)
    return splits.purchase_history(splits.sales_table(lines), splits.products_table(lines))


def attach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with quantity, price and category of its product rows, if any."""
    lines = purchase_lines(spark, data_dir)
    return splits.attach_products(splits.sales_table(lines), splits.products_table(lines))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null customer ids of the purchase lines."""
    return customers.distinct_customers(purchase_lines(spark, data_dir))


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchase date and first known value of every field."""
    return customers.first_purchase(_usable(spark, data_dir))


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line plus its customer's first-purchase country."""
    lines = purchase_lines(spark, data_dir)
    return customers.enrich_lines(lines, feat.usable_lines(lines))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per first-purchase country, largest first."""
    return customers.country_counts(_usable(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product category, largest first."""
    return customers.category_counts(purchase_lines(spark, data_dir))


def approx_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per country as entered on the lines."""
    return customers.approx_customers_per_country(purchase_lines(spark, data_dir))


def customer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles (and the 99th percentile) of customers' history spend."""
    usable = _usable(spark, data_dir)
    training = feat.training_table(usable, feat.resolve_horizon(usable))
    return customers.spend_quantiles(training)


def scored_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with each customer's first-purchase country."""
    usable = _usable(spark, data_dir)
    h = feat.resolve_horizon(usable)
    return feat.training_table(usable, h).join(customers.first_country(usable), "customer_id", "left")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores of recency, frequency and spend per customer, and the RFM cell."""
    usable = _usable(spark, data_dir)
    return customers.rfm_scores(feat.rfm_features(usable, feat.resolve_horizon(usable)))
