"""Report jobs over the published sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.operators import forecast, level_shifts, profiling, repair, reports
from tillsift.plans.prepared import menu
from tillsift.session import work_root
from tillsift.sources.sinks import publish_table, stage_copy, unique_suffix
from tillsift.sources.tables import published_sales


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_sales(spark, data_dir)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = {"quantity": "null_quantity", "price_per_unit": "null_price", "total_spent": "null_total", "transaction_date": "null_date"}
    return profiling.null_counts(_sales(spark, data_dir), cols)


def placeholder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.placeholder_count(_sales(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_range(_sales(spark, data_dir))


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.total_mismatches(_sales(spark, data_dir))


def recode_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsift.operators.cleaning import recode_values

    return recode_values(_sales(spark, data_dir), ["item", "payment_method", "location"])


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.drop_missing(_sales(spark, data_dir), ["item", "quantity", "price_per_unit", "total_spent"], "all")


def impute_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.impute_statistic(_sales(spark, data_dir), {"quantity": "int", "price_per_unit": "cents"}, by="item")


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_quantiles(_sales(spark, data_dir))


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grand_totals(_sales(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_count(_sales(spark, data_dir))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_order_value(_sales(spark, data_dir))


def avg_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_unit_price(_sales(spark, data_dir))


def revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_item(_sales(spark, data_dir))


def units_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_by_item(_sales(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_day(_sales(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_month(_sales(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_period(_sales(spark, data_dir), "weekday")


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_period(_sales(spark, data_dir), "month")


def order_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_size_counts(_sales(spark, data_dir))


def share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.share_of_revenue(_sales(spark, data_dir), "location")


def share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.share_of_revenue(_sales(spark, data_dir), "payment_method")


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(_sales(spark, data_dir), menu(spark, data_dir))


def above_average_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.above_average(_sales(spark, data_dir), 3)


def top_items_per_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_items_per_group(_sales(spark, data_dir), "payment_method", 3)


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k(_sales(spark, data_dir), 5)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_cube(_sales(spark, data_dir), menu(spark, data_dir))


def sales_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_trend(_sales(spark, data_dir), "day")


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_trend(_sales(spark, data_dir), "month")


def item_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_peak_period(_sales(spark, data_dir), "month")


def item_peak_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_peak_period(_sales(spark, data_dir), "weekday")


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_quarter(_sales(spark, data_dir))


def sales_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_season(_sales(spark, data_dir))


def most_used_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_used(_sales(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with unusual revenue for their weekday."""
    return reports.daily_anomalies(published_sales(spark, data_dir))


def item_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each item's daily units moved to a lasting new level."""
    return level_shifts.item_level_shifts(_sales(spark, data_dir))


def item_basket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each item's revenue splits over location and payment method."""
    return reports.item_basket_mix(published_sales(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dashboard's cube and trend tables; each replaces its old version only when complete."""
    sales = _sales(spark, data_dir)
    root = work_root(spark, data_dir)
    publish_table(reports.sales_trend(sales, "day"), root, "dashboard_trend_daily")
    publish_table(reports.sales_trend(sales, "month"), root, "dashboard_trend_monthly")
    return publish_table(reports.dashboard_cube(sales, menu(spark, data_dir)), root, "dashboard_cube")


def forecast_item_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each item to stock for the four weeks after the latest sale.

    The errors of the same method over the latest four weeks are published
    as ``forecast_errors``.
    """
    root = work_root(spark, data_dir)
    days = stage_copy(forecast.daily_units(published_sales(spark, data_dir)), f"{root}/staging/daily_units-{unique_suffix()}")
    first, last = days.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if last is None:
        return spark.createDataFrame([], "item string, transaction_date date, units double")
    publish_table(forecast.held_out_errors(days, first, last), root, "forecast_errors")
    return forecast.forecast_units(days, first, last)


def predict_missing_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the item of rows whose item is the placeholder, from a model trained on known rows."""
    from tillsift.operators.prediction import predict_missing_item as predict

    return predict(_sales(spark, data_dir))


# DuckDB statements of what the report jobs return, over views named after the tables.
SQL = {
    "null_counts": """
        SELECT count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
               count(*) FILTER (WHERE price_per_unit IS NULL) AS null_price,
               count(*) FILTER (WHERE total_spent IS NULL) AS null_total,
               count(*) FILTER (WHERE transaction_date IS NULL) AS null_date
        FROM sales_published""",
    "placeholder_count": """
        SELECT count(*) AS rows FROM sales_published
        WHERE item = 'Unknown' OR payment_method = 'Unknown' OR transaction_date IS NULL""",
    "date_range": """
        SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date FROM sales_published""",
    "total_mismatches": """
        SELECT transaction_id, item, quantity, price_per_unit, total_spent,
               CAST(quantity * price_per_unit AS DECIMAL(20,2)) AS expected,
               CAST(total_spent - quantity * price_per_unit AS DECIMAL(20,2)) AS difference
        FROM sales_published
        WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND total_spent IS NOT NULL
          AND total_spent <> quantity * price_per_unit""",
    "recode_placeholders": """
        SELECT transaction_id, nullif(item, 'Unknown') AS item, quantity, price_per_unit, total_spent,
               nullif(payment_method, 'Unknown') AS payment_method, nullif(location, 'Unknown') AS location,
               transaction_date
        FROM sales_published""",
    "drop_missing": """
        SELECT * FROM sales_published
        WHERE NOT ((item IS NULL OR item = 'Unknown') AND quantity IS NULL
                   AND price_per_unit IS NULL AND total_spent IS NULL)""",
    "impute_statistic": """
        WITH q AS (SELECT item, median(quantity) AS mq, median(price_per_unit) AS mp FROM sales_published GROUP BY item),
             a AS (SELECT median(quantity) AS aq, median(price_per_unit) AS ap FROM sales_published)
        SELECT s.transaction_id, s.item,
               coalesce(s.quantity, CAST(round(coalesce(q.mq, a.aq)) AS INTEGER)) AS quantity,
               coalesce(s.price_per_unit, CAST(round(coalesce(q.mp, a.ap), 2) AS DECIMAL(10,2))) AS price_per_unit,
               s.total_spent, s.payment_method, s.location, s.transaction_date
        FROM sales_published s LEFT JOIN q USING (item), a""",
    "grand_totals": """
        SELECT CAST(sum(quantity) AS BIGINT) AS units_all, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue_all,
               CAST(sum(quantity) FILTER (WHERE item <> 'Unknown') AS BIGINT) AS units_known,
               CAST(sum(total_spent) FILTER (WHERE item <> 'Unknown') AS DECIMAL(20,2)) AS revenue_known
        FROM sales_published""",
    "order_count": """
        SELECT count(DISTINCT transaction_id) AS orders FROM sales_published WHERE item <> 'Unknown'""",
    "avg_order_value": """
        SELECT CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue, count(DISTINCT transaction_id) AS orders,
               CAST(sum(total_spent) AS DOUBLE) / nullif(count(DISTINCT transaction_id), 0) AS avg_order_value
        FROM sales_published WHERE item <> 'Unknown'""",
    "avg_unit_price": """
        SELECT CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(total_spent) AS DOUBLE) / nullif(CAST(sum(quantity) AS DOUBLE), 0) AS avg_unit_price
        FROM sales_published WHERE item <> 'Unknown'""",
    "revenue_by_item": """
        WITH r AS (SELECT item, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published GROUP BY item)
        SELECT item, revenue,
               CASE WHEN revenue IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) END AS rank
        FROM r""",
    "units_by_item": """
        WITH r AS (SELECT item, CAST(sum(quantity) AS BIGINT) AS units FROM sales_published
                   WHERE item <> 'Unknown' GROUP BY item)
        SELECT item, units,
               CASE WHEN units IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY units DESC NULLS LAST) AS INTEGER) END AS rank
        FROM r""",
    "revenue_by_day": """
        WITH r AS (SELECT transaction_date, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published
                   WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
        SELECT transaction_date, revenue,
               CASE WHEN revenue IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) END AS rank
        FROM r""",
    "revenue_by_month": """
        WITH r AS (SELECT monthname(transaction_date) AS month, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue
                   FROM sales_published WHERE transaction_date IS NOT NULL GROUP BY 1)
        SELECT month, revenue,
               CASE WHEN revenue IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) END AS rank
        FROM r""",
    "orders_by_weekday": """
        WITH r AS (SELECT dayname(transaction_date) AS weekday, count(DISTINCT transaction_id) AS orders
                   FROM sales_published WHERE item <> 'Unknown' AND transaction_date IS NOT NULL GROUP BY 1)
        SELECT weekday, orders, CAST(dense_rank() OVER (ORDER BY orders DESC) AS INTEGER) AS rank FROM r""",
    "orders_by_month": """
        WITH r AS (SELECT monthname(transaction_date) AS month, count(DISTINCT transaction_id) AS orders
                   FROM sales_published WHERE item <> 'Unknown' AND transaction_date IS NOT NULL GROUP BY 1)
        SELECT month, orders, CAST(dense_rank() OVER (ORDER BY orders DESC) AS INTEGER) AS rank FROM r""",
    "order_size_counts": """
        SELECT item, CASE WHEN quantity = 1 THEN 'Single' WHEN quantity IN (2, 3) THEN 'Small' ELSE 'Large' END AS order_size,
               count(*) AS orders
        FROM sales_published WHERE item <> 'Unknown' AND quantity BETWEEN 1 AND 5 GROUP BY 1, 2""",
    "share_by_location": """
        WITH r AS (SELECT location, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published
                   WHERE item <> 'Unknown' AND location <> 'Unknown' GROUP BY location)
        SELECT location, revenue,
               CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_pct
        FROM r""",
    "share_by_payment": """
        WITH r AS (SELECT payment_method, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published
                   WHERE item <> 'Unknown' AND payment_method <> 'Unknown' GROUP BY payment_method)
        SELECT payment_method, revenue,
               CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_pct
        FROM r""",
    "category_revenue": """
        WITH r AS (SELECT m.category, CAST(sum(s.total_spent) AS DECIMAL(20,2)) AS revenue
                   FROM sales_published s LEFT JOIN menu_prices m ON s.item = m.item
                   WHERE s.item <> 'Unknown' GROUP BY m.category)
        SELECT category, revenue, CAST(sum(revenue) OVER () AS DECIMAL(20,2)) AS overall_total FROM r""",
    "above_average_items": """
        WITH r AS (SELECT item, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published GROUP BY item),
             a AS (SELECT *, avg(revenue) OVER () AS mean FROM r)
        SELECT item, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, item) AS INTEGER) AS rank
        FROM a WHERE revenue > mean ORDER BY revenue DESC, item LIMIT 3""",
    "top_items_per_payment": """
        WITH r AS (SELECT payment_method, item, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published
                   WHERE item <> 'Unknown' AND payment_method <> 'Unknown' GROUP BY 1, 2 HAVING sum(total_spent) IS NOT NULL),
             k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY payment_method ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
        SELECT * FROM k WHERE rank <= 3""",
    "top_items_by_revenue": """
        WITH r AS (SELECT item, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue FROM sales_published
                   WHERE item <> 'Unknown' GROUP BY item),
             k AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, item) AS INTEGER) AS rank FROM r)
        SELECT * FROM k WHERE rank <= 5""",
    "dashboard_cube": """
        WITH s AS (SELECT s.*, CASE WHEN m.category IS NOT NULL THEN m.category
                                    WHEN s.item = 'Unknown' THEN 'Unknown' ELSE 'Other' END AS category
                   FROM sales_published s LEFT JOIN menu_prices m ON s.item = m.item)
        SELECT CASE WHEN grouping(category) = 1 THEN '(all)' ELSE category END AS category,
               CASE WHEN grouping(location) = 1 THEN '(all)' ELSE location END AS location,
               CASE WHEN grouping(payment_method) = 1 THEN '(all)' ELSE payment_method END AS payment_method,
               CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue, count(DISTINCT transaction_id) AS orders,
               CAST(sum(total_spent) AS DOUBLE) / nullif(count(DISTINCT transaction_id), 0) AS avg_order_value
        FROM s GROUP BY CUBE (category, location, payment_method)""",
    "sales_trend_daily": """
        SELECT transaction_date, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue,
               count(DISTINCT transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
        FROM sales_published WHERE transaction_date IS NOT NULL GROUP BY 1""",
    "sales_trend_monthly": """
        SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
               CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue,
               count(DISTINCT transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
        FROM sales_published WHERE transaction_date IS NOT NULL GROUP BY 1""",
    "item_peak_month": """
        WITH u AS (SELECT item, monthname(transaction_date) AS month, CAST(sum(quantity) AS BIGINT) AS units
                   FROM sales_published WHERE item <> 'Unknown' AND transaction_date IS NOT NULL GROUP BY 1, 2)
        SELECT item, month, units FROM u WHERE units = (SELECT max(units) FROM u v WHERE v.item = u.item)""",
    "item_peak_weekday": """
        WITH u AS (SELECT item, dayname(transaction_date) AS weekday, CAST(sum(quantity) AS BIGINT) AS units
                   FROM sales_published WHERE item <> 'Unknown' AND transaction_date IS NOT NULL GROUP BY 1, 2)
        SELECT item, weekday, units FROM u WHERE units = (SELECT max(units) FROM u v WHERE v.item = u.item)""",
    "sales_by_quarter": """
        SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
               CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
               count(DISTINCT transaction_id) AS orders
        FROM sales_published WHERE transaction_date IS NOT NULL GROUP BY 1, 2""",
    "sales_by_season": """
        SELECT CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter' WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
                    WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
               CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
               count(DISTINCT transaction_id) AS orders
        FROM sales_published WHERE transaction_date IS NOT NULL GROUP BY 1""",
    "most_used_labels": """
        WITH p AS (SELECT 'payment_method' AS "column", payment_method AS value, count(*) AS rows FROM sales_published
                   WHERE payment_method <> 'Unknown' GROUP BY 2
                   UNION ALL
                   SELECT 'location', location, count(*) FROM sales_published WHERE location <> 'Unknown' GROUP BY 2),
             k AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS r FROM p)
        SELECT "column", value, rows FROM k WHERE r = 1""",
}
SQL["dashboard_refresh"] = SQL["dashboard_cube"]
