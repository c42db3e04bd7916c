"""Data profiling and exploratory analysis of the unvalidated order sheet."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.bands import SPEND_TIERS
from orderlens.operators import (
    cleaning,
    exploration,
    order_values,
    profiling,
    validation,
)
from orderlens.queries import sql
from orderlens.schema import ORDER_FIELDS
from orderlens.sources.tables import read_sheet


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows, sorted by all columns."""
    return profiling.preview(read_sheet(spark, data_dir))


PREVIEW_SQL = "SELECT * FROM order_sheet ORDER BY ALL NULLS LAST LIMIT 5"


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each numeric and date column."""
    return profiling.summary_statistics(read_sheet(spark, data_dir))


SUMMARY_STATISTICS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS count, avg(x) AS mean,
           {"NULL::DOUBLE" if name == "order_date" else "stddev_samp(x)"} AS std, min(x) AS min,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM (SELECT {"epoch_us(order_date) / 864e8" if name == "order_date" else name}::DOUBLE AS x FROM order_sheet)
    """
    for name in ("order_id", "customer_id", "order_date", "order_value", "delivered")
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows, total rows and total columns."""
    return profiling.duplicate_count(read_sheet(spark, data_dir))


DUPLICATE_COUNT_SQL = """
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_sheet)) AS duplicate_rows,
           count(*) AS total_rows, 7 AS total_columns
    FROM order_sheet
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column."""
    return profiling.null_counts(read_sheet(spark, data_dir))


_SHEET_TYPES = (
    "bigint",
    "bigint",
    "timestamp_ntz",
    "string",
    "decimal(10,2)",
    "string",
    "smallint",
)
NULL_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) - count({name}) AS null_count,
           count(*) AS total_rows, 7 AS total_columns
    FROM order_sheet
    """ for name, data_type in zip(ORDER_FIELDS, _SHEET_TYPES, strict=True))


def constraint_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each of the twelve order constraints. If ``strict``, raise on any violation."""
    return validation.constraint_violations(read_sheet(spark, data_dir), strict)


CONSTRAINT_VIOLATIONS_SQL = f"""
    UNPIVOT (
        SELECT count(order_id) - count(DISTINCT order_id) AS order_id_unique,
               {", ".join(f"count(*) - count({name}) AS {name}_not_null" for name in ORDER_FIELDS)},
               count(*) FILTER (order_value < 0) AS order_value_not_negative,
               count(*) FILTER (delivered NOT IN (0, 1)) AS delivered_0_or_1,
               count(*) FILTER (length(product_category) > 100) AS product_category_length,
               count(*) FILTER (length(payment_method) > 50) AS payment_method_length
        FROM order_sheet
    ) ON COLUMNS(*) INTO NAME rule VALUE violations
"""


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs, distinguishing exact duplicates from conflicting records."""
    return profiling.find_duplicate_keys(read_sheet(spark, data_dir), "order_id")


REPEATED_ORDER_IDS_SQL = f"""
    SELECT order_id, count(*) AS row_count, count(DISTINCT ({sql.FIELDS})) AS distinct_versions,
           concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in ORDER_FIELDS)})
               AS differing_columns
    FROM order_sheet WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and payment methods that match a more frequent spelling after normalization."""
    return cleaning.find_name_variants(read_sheet(spark, data_dir))


NAME_VARIANTS_SQL = """
    SELECT column_name, name, count(*) AS order_count, first(name) OVER alike AS usual_name
    FROM (UNPIVOT order_sheet ON product_category, payment_method INTO NAME column_name VALUE name)
    GROUP BY column_name, name
    WINDOW alike AS (PARTITION BY column_name, lower(nfc_normalize(trim(name, ' '))) ORDER BY count(*) DESC, name)
    QUALIFY name <> usual_name
"""


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid rows and deduplicate by order ID, adding each order's count of distinct valid versions."""
    return cleaning.clean_orders(read_sheet(spark, data_dir))


CLEAN_ORDERS_SQL = f"""
    SELECT {sql.FIELDS}, count(*) OVER (PARTITION BY order_id) AS versions
    FROM (SELECT * REPLACE (order_date::DATE AS order_date) FROM order_sheet WHERE {sql.IS_VALID})
    GROUP BY {sql.FIELDS}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, {sql.FIELDS}) = 1
"""


def _group_by_sql(key: str, agg_exprs: str) -> str:
    return f"SELECT {key}, {agg_exprs} FROM order_sheet WHERE {key} IS NOT NULL GROUP BY {key}"


_DELIVERY_COLUMNS = f"""
    coalesce(sum(delivered), 0)::BIGINT AS delivered_count, count(delivered) AS total,
    {sql.percent("sum(delivered)", "count(delivered)", 10, 2)} AS delivery_rate_pct
"""
_UNROUNDED_MEAN = "(sum(order_value) * 100)::BIGINT / (count(order_value) * 100)"
_VALUE_COLUMNS = f"""
    {sql.REVENUE} AS total_revenue, {_UNROUNDED_MEAN} AS avg_order_value, count(order_value) AS order_count
"""


def delivery_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery rate by category, highest first."""
    return exploration.delivery_by(read_sheet(spark, data_dir), "product_category")


DELIVERY_BY_CATEGORY_SQL = _group_by_sql("product_category", _DELIVERY_COLUMNS)


def delivery_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery rate by payment method, highest first."""
    return exploration.delivery_by(read_sheet(spark, data_dir), "payment_method")


DELIVERY_BY_PAYMENT_SQL = _group_by_sql("payment_method", _DELIVERY_COLUMNS)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, average order value and order count by category, highest revenue first."""
    return exploration.revenue_by(read_sheet(spark, data_dir), "product_category")


REVENUE_BY_CATEGORY_SQL = _group_by_sql("product_category", _VALUE_COLUMNS)


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, average order value and order count by payment method, highest revenue first."""
    return exploration.revenue_by(read_sheet(spark, data_dir), "payment_method")


REVENUE_BY_PAYMENT_SQL = _group_by_sql("payment_method", _VALUE_COLUMNS)


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's order count and share of all rows."""
    return exploration.payment_distribution(read_sheet(spark, data_dir))


PAYMENT_DISTRIBUTION_SQL = _group_by_sql(
    "payment_method",
    f"count(*) AS order_count, {sql.percent('count(*)', '(SELECT count(*) FROM order_sheet)', 5, 2)} AS share_pct",
)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's order count and share, with the number of distinct categories."""
    return exploration.category_distribution(read_sheet(spark, data_dir))


CATEGORY_DISTRIBUTION_SQL = _group_by_sql(
    "product_category",
    f"""
    count(*) AS order_count,
    {sql.percent("count(*)", "(SELECT count(product_category) FROM order_sheet)")} AS share_pct,
    (SELECT count(DISTINCT product_category) FROM order_sheet) AS total_categories
    """,
)


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of delivered and undelivered orders."""
    return exploration.delivery_status(read_sheet(spark, data_dir))


DELIVERY_STATUS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{status}' AS status, {count} AS order_count, {sql.percent(count, "count(delivered)", 5, 2)} AS share_pct
    FROM order_sheet
    """
    for status, count in [
        ("Delivered", sql.DELIVERIES),
        ("Not Delivered", sql.FAILURES),
    ]
)


def revenue_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, average order value and order count by delivery status."""
    return exploration.revenue_by_delivery(read_sheet(spark, data_dir))


REVENUE_BY_DELIVERY_SQL = f"""
    SELECT if(delivered = 1, 'Delivered', 'Not Delivered') AS status, {_VALUE_COLUMNS}
    FROM order_sheet WHERE delivered IN (0, 1) GROUP BY delivered
"""


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, order volume and average order value."""
    return exploration.daily_series(read_sheet(spark, data_dir))


DAILY_SERIES_SQL = f"""
    SELECT order_date::DATE AS order_date, {sql.REVENUE} AS daily_revenue, count(order_value) AS order_count,
           {_UNROUNDED_MEAN} AS avg_order_value, count(*) AS order_volume
    FROM order_sheet WHERE order_date IS NOT NULL GROUP BY ALL
"""


def daily_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, max and min daily revenue over days with orders."""
    return exploration.daily_revenue_stats(read_sheet(spark, data_dir))


DAILY_REVENUE_STATS_SQL = f"""
    SELECT count(*) AS days_with_orders, {sql.quotient("sum(daily_revenue)", "count(*)", 20, 2)} AS avg_daily_revenue,
           max(daily_revenue) AS max_daily_revenue, min(daily_revenue) AS min_daily_revenue
    FROM ({DAILY_SERIES_SQL})
"""


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates and the number of whole days between them."""
    return exploration.date_coverage(read_sheet(spark, data_dir))


DATE_COVERAGE_SQL = """
    SELECT min(order_date) AS first_date, max(order_date) AS last_date,
           ((epoch_us(last_date) - epoch_us(first_date)) // 86400000000)::INTEGER AS days_covered
    FROM order_sheet
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order count, average order value, distinct customers and deliveries."""
    return exploration.monthly_summary(read_sheet(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
    SELECT {sql.YEAR_MONTH} AS year_month, {sql.REVENUE} AS total_revenue, count(order_value) AS order_count,
           {sql.MEAN_VALUE} AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
           coalesce(sum(delivered), 0)::BIGINT AS delivered_count
    FROM order_sheet WHERE order_date IS NOT NULL GROUP BY ALL
"""


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct customers, total orders and average orders per customer."""
    return exploration.customer_overview(read_sheet(spark, data_dir))


CUSTOMER_OVERVIEW_SQL = f"""
    SELECT *, {sql.quotient("total_orders", "unique_customers", 20, 2)} AS avg_orders_per_customer
    FROM (SELECT count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders FROM order_sheet)
"""


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total spend and average order value per customer."""
    return exploration.customer_spending(read_sheet(spark, data_dir))


CUSTOMER_SPENDING_SQL = _group_by_sql(
    "customer_id",
    f"count(order_value) AS order_count, {sql.REVENUE} AS total_spent, {sql.MEAN_VALUE} AS avg_order_value",
)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by total spend."""
    return exploration.top_customers(read_sheet(spark, data_dir))


TOP_CUSTOMERS_SQL = (
    f"{CUSTOMER_SPENDING_SQL} ORDER BY total_spent DESC, customer_id LIMIT 5"
)


def customer_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and max customer lifetime value."""
    return exploration.customer_value_stats(read_sheet(spark, data_dir))


def _median(value: str, digits: int) -> str:
    return sql.quotient(
        sql.scaled_percentile(f"list_sort(list({value}))", Fraction(1, 2)),
        "2",
        digits,
        2,
    )


CUSTOMER_VALUE_STATS_SQL = f"""
    SELECT {sql.quotient("sum(total_spent)", "count(*)", 20, 2)} AS avg_ltv, {_median("total_spent", 20)} AS median_ltv,
           max(total_spent) AS max_ltv
    FROM ({CUSTOMER_SPENDING_SQL})
"""


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a high, mid or low spend tier."""
    return exploration.spend_tiers(read_sheet(spark, data_dir))


SPEND_TIERS_SQL = f"""
    WITH spending AS ({CUSTOMER_SPENDING_SQL})
    SELECT customer_id, total_spent, tier FROM {sql.assign_bands("spending", "total_spent", SPEND_TIERS, "tier")}
"""


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, median, min, max and standard deviation of order value."""
    return order_values.revenue_stats(read_sheet(spark, data_dir))


REVENUE_STATS_SQL = f"""
    SELECT {sql.REVENUE} AS total_revenue, {sql.MEAN_VALUE} AS avg_order_value,
           {_median("order_value", 10)} AS median_order_value,
           min(order_value) AS min_order_value, max(order_value) AS max_order_value,
           (round(stddev_samp(order_value * 100))::BIGINT * 0.01)::DECIMAL(20, 2) AS std_order_value
    FROM order_sheet WHERE order_value IS NOT NULL
"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order values with 50 equal-width bins."""
    return order_values.value_histogram(read_sheet(spark, data_dir))


VALUE_HISTOGRAM_SQL = """
    WITH extent AS (
        SELECT if(min(order_value) = max(order_value), 0.5, 0) AS margin, min(order_value) - margin AS low,
               (max(order_value) + margin - low) * 0.02 AS width
        FROM order_sheet HAVING count(order_value) > 0
    ), bins AS (
        SELECT bin::INTEGER AS bin, (low + width * bin)::DECIMAL(14, 4) AS lower_edge,
               (lower_edge + width)::DECIMAL(14, 4) AS upper_edge
        FROM (SELECT low, width, unnest(range(50)) AS bin FROM extent)
    )
    SELECT bins.*, count(order_value) AS frequency
    FROM bins LEFT JOIN order_sheet ON order_value >= lower_edge AND (order_value < upper_edge OR bin = 49)
    GROUP BY ALL
"""


def value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of order value per category: quartiles, whiskers and outlier count."""
    return order_values.value_box_stats(read_sheet(spark, data_dir))


_FENCED_ROWS = f"""(
    WITH valued AS (SELECT * FROM order_sheet WHERE order_value IS NOT NULL), boxes AS (
        SELECT product_category, {sql.scaled_percentile("sorted", Fraction(1, 4))} * 0.25 AS q1,
               {sql.scaled_percentile("sorted", Fraction(1, 2))} * 0.5 AS middle,
               {sql.scaled_percentile("sorted", Fraction(3, 4))} * 0.25 AS q3
        FROM (SELECT product_category, list_sort(list(order_value)) AS sorted FROM valued GROUP BY ALL)
    )
    SELECT *, order_value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM valued JOIN boxes USING (product_category)
)"""
VALUE_BOX_STATS_SQL = f"""
    SELECT product_category, q1::DECIMAL(14, 4) AS q1, middle::DECIMAL(14, 4) AS median, q3::DECIMAL(14, 4) AS q3,
           least(min(order_value) FILTER (is_inside), min(q1))::DECIMAL(14, 4) AS whisker_low,
           greatest(max(order_value) FILTER (is_inside), min(q3))::DECIMAL(14, 4) AS whisker_high,
           count(*) FILTER (NOT is_inside) AS outlier_count
    FROM {_FENCED_ROWS} GROUP BY ALL
"""


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose value is outside their category's Tukey fences (1.5 * IQR beyond the quartiles)."""
    return order_values.value_outliers(read_sheet(spark, data_dir))


VALUE_OUTLIERS_SQL = f"SELECT product_category, order_id, order_value FROM {_FENCED_ROWS} WHERE NOT is_inside"
