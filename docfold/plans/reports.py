"""Reports over the warehouse tables: daily and monthly summaries, rankings, cohorts.

All reports share one model of an order: per distinct order id, its day is the date
in the first ten characters of its smallest order_date and its customer is its
smallest order_customer_id. Each item row is a line of the order its order id names
(lines of unknown orders are ignored), and revenue is the sum of line subtotals as
doubles. Lines are pre-aggregated per order id before they meet the orders, so the
join moves one row per order instead of one per line.

Per-customer ordered computations (previous order, running spend) must survive one
customer owning a large share of all orders. They are computed in two levels: within
(customer, hour) buckets, and across the bucket summaries of a customer, whose count
is bounded by the calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.functions.columns import month_of, order_day, order_timestamp
from docfold.operators.ranking import share_scores, top_k
from docfold.runtime import cut_lineage
from docfold.sources import tables as tbl

# Order statuses with their own pivot column, in column order.
STATUSES = ("COMPLETE", "CLOSED", "PENDING", "PROCESSING", "SHIPPED", "ON_HOLD",
            "CANCELED", "RETURNED", "AWAITING_PAYMENT")


def order_model(orders: DataFrame) -> DataFrame:
    """One row per distinct order id: order_id, customer_id, first date string, day."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min("order_customer_id").alias("customer_id"),
                 F.min("order_date").alias("first_date"))
            .select("order_id", "customer_id", "first_date",
                    order_day(F.col("first_date")).alias("day")))


def order_lines(items: DataFrame) -> DataFrame:
    """Per order id: line count, revenue and units, aggregated map-side first."""
    return (items.where(F.col("order_item_order_id").isNotNull())
            .groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.col("order_item_subtotal").cast("double")).alias("revenue")))


def order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their line count and revenue (0 when they have no lines)."""
    o = order_model(orders)
    lines = order_lines(items)
    return (o.join(lines, "order_id", "left")
            .select("order_id", "customer_id", "first_date", "day",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def known_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows whose order exists, with the order's day and customer."""
    o = order_model(orders).select("order_id", "customer_id", "day")
    return items.join(o, items["order_item_order_id"] == o["order_id"], "inner")


def daily_order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order day: orders, lines, distinct customers and revenue."""
    f = order_facts(orders, items)
    return f.groupBy(F.col("day").alias("order_day")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.countDistinct("customer_id").alias("n_customers"), F.sum("revenue").alias("revenue"))


def monthly_revenue_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """An order counts under each distinct status among its rows."""
    f = order_facts(orders, items).select(
        "order_id", month_of(F.col("day").cast("string")).alias("month"), "revenue")
    statuses = orders.where(F.col("order_id").isNotNull()).select("order_id", "order_status").distinct()
    return (statuses.join(f, "order_id").groupBy("month", "order_status")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("revenue")))


def top_customers_by_revenue(orders: DataFrame, items: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by revenue (rounded to cents), ties by customer id."""
    f = order_facts(orders, items)
    per = f.groupBy("customer_id").agg(F.round(F.sum("revenue"), 2).alias("revenue"),
                                       F.count(F.lit(1)).alias("n_orders"))
    return top_k(per, [F.col("revenue").desc(), F.col("customer_id").asc_nulls_first()], top,
                 ["customer_id", "revenue", "n_orders"])


def top_products_by_units(orders: DataFrame, items: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` products by units sold, with distinct orders and revenue."""
    lines = known_lines(orders, items)
    per = lines.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum("order_item_quantity").cast("bigint").alias("units"),
        F.countDistinct("order_item_order_id").alias("n_orders"),
        F.round(F.sum(F.col("order_item_subtotal").cast("double")), 2).alias("revenue"))
    return top_k(per, [F.col("units").desc(), F.col("product_id").asc_nulls_first()], top,
                 ["product_id", "units", "n_orders", "revenue"])


def customer_order_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per warehouse customer: orders, lines, revenue, first and last order day."""
    f = order_facts(orders, items)
    per = f.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("revenue").alias("revenue"), F.min("day").alias("first_order_day"),
        F.max("day").alias("last_order_day"))
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return ids.join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "first_order_day", "last_order_day")


def customer_rfm_segments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per ordering customer: last order day, orders and revenue (rounded to cents), each scored
    from 1 to 5 by the share of customers that have no more of it."""
    per = order_facts(orders, items).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("day").alias("last_order_day"), F.count(F.lit(1)).alias("n_orders"),
        F.round(F.sum("revenue"), 2).alias("revenue"))
    # Both the scores and the result need the customers; the join behind them runs once.
    per = cut_lineage(per.withColumn("__day", F.unix_date("last_order_day")))
    return share_scores(per, {"recency": "__day", "frequency": "n_orders", "monetary": "revenue"}).drop("__day")


def revenue_rollup_by_state_city(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and orders per (state, city), per state, and in total."""
    place = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"),
                                                 F.min("customer_city").alias("customer_city"))
    f = order_facts(orders, items).join(place, "customer_id", "left")
    g = f.rollup("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "city").when(F.col("__g") == 1, "state").otherwise("total")
    return g.select(level.alias("level"), "customer_state", "customer_city",
                    F.col("n_orders").cast("bigint"), "revenue")


def basket_size_histogram(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders counted by their number of lines (0 for orders without lines)."""
    f = order_facts(orders, items)
    return f.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_orders"))


def _month_index(day_col):
    return F.year(day_col) * 12 + F.month(day_col)


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by first-order month; active members per later month offset."""
    o = order_model(orders).where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    active = o.select("customer_id", _month_index(F.col("day")).alias("m")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    joined = active.join(cohort, "customer_id")
    sizes = cohort.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = joined.groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("n_active"))
    out = counts.join(sizes, "c")
    year = F.floor((F.col("c") - 1) / 12).cast("int")
    month = ((F.col("c") - 1) % 12 + 1).cast("int")
    cohort_month = F.format_string("%04d-%02d", year, month)
    return out.select(cohort_month.alias("cohort_month"), F.col("month_offset").cast("int"),
                      F.col("n_active").cast("bigint"), F.col("cohort_size").cast("bigint"))


def _timed_orders(orders: DataFrame) -> DataFrame:
    """Orders with their timestamp and an hour bucket that splits a customer's history."""
    o = order_model(orders)
    ts = order_timestamp(F.col("first_date"))
    return o.select("customer_id", "order_id", ts.alias("order_ts"),
                    F.date_trunc("hour", ts).alias("__bucket"))


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Each order's previous order by the same customer and the days since it.

    Bucketed by (customer, hour): the previous order within a bucket comes from a
    window over that bucket; the first order of a bucket takes the last order of
    the customer's closest earlier bucket, found in a window over bucket summaries.
    """
    o = _timed_orders(orders)
    w = Window.partitionBy("customer_id", "__bucket").orderBy("order_ts", "order_id")
    inner = o.select("*", F.lag("order_id").over(w).alias("__pid"), F.lag("order_ts").over(w).alias("__pts"))
    last = o.groupBy("customer_id", "__bucket").agg(
        F.max(F.struct("order_ts", "order_id")).alias("__last"))
    wb = Window.partitionBy("customer_id").orderBy("__bucket")
    carry = last.select("customer_id", "__bucket", F.lag("__last").over(wb).alias("__prev"))
    j = inner.join(carry, ["customer_id", "__bucket"], "left")
    prev_id = F.coalesce("__pid", F.col("__prev.order_id"))
    prev_ts = F.when(F.col("__pid").isNotNull(), F.col("__pts")).otherwise(F.col("__prev.order_ts"))
    gap = (F.unix_micros("order_ts") - F.unix_micros(prev_ts)) / F.lit(86400.0 * 1e6)
    return j.select("customer_id", "order_id", "order_ts", prev_id.alias("prev_order_id"),
                    F.when(prev_id.isNotNull(), gap).alias("gap_days"))


def running_customer_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's revenue and the customer's cumulative revenue through it.

    Two-level prefix sum: a running sum within each (customer, hour) bucket plus the
    total of the customer's earlier buckets.
    """
    o = _timed_orders(orders).join(order_lines(items).select("order_id", "revenue"), "order_id", "left") \
        .withColumn("order_revenue", F.coalesce("revenue", F.lit(0.0)))
    w = (Window.partitionBy("customer_id", "__bucket").orderBy("order_ts", "order_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = o.select("customer_id", "order_id", "order_ts", "__bucket", "order_revenue",
                     F.sum("order_revenue").over(w).alias("__run"))
    totals = o.groupBy("customer_id", "__bucket").agg(F.sum("order_revenue").alias("__t"))
    wb = (Window.partitionBy("customer_id").orderBy("__bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select("customer_id", "__bucket",
                          F.coalesce(F.sum("__t").over(wb), F.lit(0.0)).alias("__before"))
    # Orders without a readable date have a NULL bucket, which sorts first.
    carry = carry.select(F.col("customer_id").alias("__c"), F.col("__bucket").alias("__b"), "__before")
    j = inner.join(carry, F.col("customer_id").eqNullSafe(F.col("__c")) & F.col("__bucket").eqNullSafe(F.col("__b")), "left")
    return j.select("customer_id", "order_id", "order_ts", "order_revenue",
                    (F.col("__before") + F.col("__run")).alias("cumulative_revenue"))


def status_by_month_pivot(orders: DataFrame) -> DataFrame:
    """Orders per month and status, one column per known status plus the rest."""
    o = order_model(orders).select("order_id", month_of(F.col("first_date")).alias("month"))
    pairs = orders.where(F.col("order_id").isNotNull()).select("order_id", "order_status").distinct()
    j = pairs.join(o, "order_id")
    known = F.col("order_status").isin(*STATUSES)
    aggs = [F.count(F.when(F.col("order_status") == s, 1)).cast("bigint").alias(f"n_{s.lower()}")
            for s in STATUSES]
    aggs.append(F.countDistinct(F.when(~F.coalesce(known, F.lit(False)), F.col("order_id")))
                .cast("bigint").alias("n_other"))
    return j.groupBy("month").agg(*aggs)


def product_monthly_price_range(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product and month: lines, lowest, highest and mean unit price."""
    lines = known_lines(orders, items).withColumn("month", month_of(F.col("day").cast("string")))
    price = F.col("order_item_product_price")
    return lines.groupBy(F.col("order_item_product_id").alias("product_id"), "month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min(price).cast("float").alias("min_price"),
        F.max(price).cast("float").alias("max_price"), F.avg(price.cast("double")).alias("avg_price"))


def product_pair_counts(orders: DataFrame, items: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` product pairs bought together in the most orders.

    Every pair within an order is counted; counts are summed before they shuffle.
    """
    lines = known_lines(orders, items)
    # Checkpointed to the shared folder, the baskets are computed once for both sides.
    basket = cut_lineage(lines.select(F.col("order_item_order_id").alias("oid"),
                                      F.col("order_item_product_id").alias("pid"))
                         .where(F.col("pid").isNotNull()).distinct())
    pairs = _pairs(basket)
    order = [F.col("n_orders").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    return top_k(pairs, order, top, ["product_a", "product_b", "n_orders"])


def _pairs(basket: DataFrame) -> DataFrame:
    a = basket.select("oid", F.col("pid").alias("product_a"))
    b = basket.select(F.col("oid").alias("oid_b"), F.col("pid").alias("product_b"))
    j = a.join(b, (a["oid"] == b["oid_b"]) & (a["product_a"] < b["product_b"]))
    return j.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))


def order_value_percentiles(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month (rank error 1/accuracy)."""
    f = order_facts(orders, items).withColumn("month", month_of(F.col("day").cast("string")))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return f.groupBy("month").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q")).select(
        "month", "n_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month ('YYYY-MM' of each row)."""
    return orders.groupBy(month_of(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("order_customer_id", rsd).cast("bigint").alias("n_customers_est"))


def frequent_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts are exact: a grouped count pre-aggregates on every partition, so only
    one partial count per product and partition crosses the shuffle. The total
    line count enters as a scalar subquery.
    """
    counts = items.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("est_lines"))
    total = items.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_lines") >= total * F.lit(share)).select(
        "product_id", F.col("est_lines").cast("bigint"))


def _wh(spark, tables_dir):
    return tbl.read_warehouse_snapshot(spark, tables_dir)


def run_daily_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, customers and revenue per order day."""
    w = _wh(spark, tables_dir)
    return daily_order_summary(w["orders"], w["order_items"])


def run_monthly_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per month and status."""
    w = _wh(spark, tables_dir)
    return monthly_revenue_by_status(w["orders"], w["order_items"])


def run_top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the highest revenue."""
    w = _wh(spark, tables_dir)
    return top_customers_by_revenue(w["orders"], w["order_items"])


def run_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred products with the most units sold."""
    w = _wh(spark, tables_dir)
    return top_products_by_units(w["orders"], w["order_items"])


def run_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history summary per warehouse customer."""
    w = _wh(spark, tables_dir)
    return customer_order_summary(w["customers"], w["orders"], w["order_items"])


def run_customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every warehouse customer with an order."""
    w = _wh(spark, tables_dir)
    return customer_rfm_segments(w["orders"], w["order_items"])


def run_revenue_rollup_by_state_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rolled up from city to state to a grand total."""
    w = _wh(spark, tables_dir)
    return revenue_rollup_by_state_city(w["customers"], w["orders"], w["order_items"])


def run_basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders counted by their number of lines."""
    w = _wh(spark, tables_dir)
    return basket_size_histogram(w["orders"], w["order_items"])


def run_monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by first-order month, active per later month."""
    return monthly_cohort_retention(_wh(spark, tables_dir)["orders"])


def run_days_between_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's previous order by the same customer and the gap in days."""
    return days_between_orders(_wh(spark, tables_dir)["orders"])


def run_running_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's revenue and the customer's cumulative revenue."""
    w = _wh(spark, tables_dir)
    return running_customer_spend(w["orders"], w["order_items"])


def run_status_by_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts per month, one column per status."""
    return status_by_month_pivot(_wh(spark, tables_dir)["orders"])


def run_product_monthly_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's unit price range per month."""
    w = _wh(spark, tables_dir)
    return product_monthly_price_range(w["orders"], w["order_items"])


def run_product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred product pairs bought together in the most orders."""
    w = _wh(spark, tables_dir)
    return product_pair_counts(w["orders"], w["order_items"])


def run_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order value percentiles per month."""
    w = _wh(spark, tables_dir)
    return order_value_percentiles(w["orders"], w["order_items"])


def run_approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return approx_distinct_customers_by_month(_wh(spark, tables_dir)["orders"])


def run_frequent_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    return frequent_products(_wh(spark, tables_dir)["order_items"])


# DuckDB statements of what the reports above return, over the tables as views.

ORDER_MODEL_CTE_SQL = """
WITH om AS (SELECT order_id, min(order_customer_id) AS customer_id, min(order_date) AS first_date,
                   TRY_CAST(substr(min(order_date), 1, 10) AS DATE) AS day
            FROM wh_orders WHERE order_id IS NOT NULL GROUP BY order_id),
ol AS (SELECT order_item_order_id AS order_id, count(*) AS n_lines,
              sum(CAST(order_item_subtotal AS DOUBLE)) AS revenue
       FROM wh_order_items WHERE order_item_order_id IS NOT NULL GROUP BY order_item_order_id),
f AS (SELECT om.*, coalesce(ol.n_lines, 0) AS n_lines, coalesce(ol.revenue, 0.0) AS revenue
      FROM om LEFT JOIN ol USING (order_id)),
l AS (SELECT i.*, om.customer_id, om.day FROM wh_order_items i JOIN om ON i.order_item_order_id = om.order_id)
"""

DAILY_ORDER_SUMMARY_SQL = ORDER_MODEL_CTE_SQL + """
SELECT day AS order_day, count(*)::BIGINT AS n_orders, sum(n_lines)::BIGINT AS n_lines,
       count(DISTINCT customer_id)::BIGINT AS n_customers, sum(revenue) AS revenue
FROM f GROUP BY day
"""

MONTHLY_REVENUE_BY_STATUS_SQL = ORDER_MODEL_CTE_SQL + """,
s AS (SELECT DISTINCT order_id, order_status FROM wh_orders WHERE order_id IS NOT NULL)
SELECT substr(CAST(f.day AS VARCHAR), 1, 7) AS month, s.order_status, count(*)::BIGINT AS n_orders,
       sum(f.revenue) AS revenue
FROM s JOIN f USING (order_id) GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = ORDER_MODEL_CTE_SQL + """,
p AS (SELECT customer_id, round(sum(revenue), 2) AS revenue, count(*)::BIGINT AS n_orders
      FROM f GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id ASC NULLS FIRST)::INTEGER AS rank,
       customer_id, revenue, n_orders
FROM p ORDER BY rank LIMIT 100
"""

TOP_PRODUCTS_BY_UNITS_SQL = ORDER_MODEL_CTE_SQL + """,
p AS (SELECT order_item_product_id AS product_id, sum(order_item_quantity)::BIGINT AS units,
             count(DISTINCT order_item_order_id)::BIGINT AS n_orders,
             round(sum(CAST(order_item_subtotal AS DOUBLE)), 2) AS revenue
      FROM l GROUP BY order_item_product_id)
SELECT row_number() OVER (ORDER BY units DESC, product_id ASC NULLS FIRST)::INTEGER AS rank,
       product_id, units, n_orders, revenue
FROM p ORDER BY rank LIMIT 100
"""

CUSTOMER_RFM_SEGMENTS_SQL = ORDER_MODEL_CTE_SQL + """,
p AS (SELECT customer_id, max(day) AS last_order_day, count(*)::BIGINT AS n_orders, round(sum(revenue), 2) AS revenue
      FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT *, count(*) OVER () AS n, count(*) OVER (ORDER BY last_order_day NULLS FIRST) AS r,
             count(*) OVER (ORDER BY n_orders) AS q, count(*) OVER (ORDER BY revenue) AS m FROM p)
SELECT customer_id, last_order_day, n_orders, revenue, ((5 * r + n - 1) // n)::INTEGER AS recency,
       ((5 * q + n - 1) // n)::INTEGER AS frequency, ((5 * m + n - 1) // n)::INTEGER AS monetary
FROM n
"""

CUSTOMER_ORDER_SUMMARY_SQL = ORDER_MODEL_CTE_SQL + """,
pc AS (SELECT customer_id, count(*) AS n_orders, sum(n_lines) AS n_lines, sum(revenue) AS revenue,
              min(day) AS first_order_day, max(day) AS last_order_day
       FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, coalesce(pc.n_orders, 0)::BIGINT AS n_orders,
       coalesce(pc.n_lines, 0)::BIGINT AS n_lines, coalesce(pc.revenue, 0.0) AS revenue,
       pc.first_order_day, pc.last_order_day
FROM (SELECT DISTINCT customer_id FROM wh_customers WHERE customer_id IS NOT NULL) c
LEFT JOIN pc USING (customer_id)
"""

REVENUE_ROLLUP_BY_STATE_CITY_SQL = ORDER_MODEL_CTE_SQL + """,
pl AS (SELECT customer_id, min(customer_state) AS customer_state, min(customer_city) AS customer_city
       FROM wh_customers GROUP BY customer_id),
g AS (SELECT f.*, pl.customer_state, pl.customer_city FROM f LEFT JOIN pl USING (customer_id))
SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            ELSE 'total' END AS level,
       customer_state, customer_city, count(*)::BIGINT AS n_orders, sum(revenue) AS revenue
FROM g GROUP BY ROLLUP (customer_state, customer_city)
"""

BASKET_SIZE_HISTOGRAM_SQL = ORDER_MODEL_CTE_SQL + """
SELECT n_lines::BIGINT AS n_lines, count(*)::BIGINT AS n_orders FROM f GROUP BY n_lines
"""

MONTHLY_COHORT_RETENTION_SQL = ORDER_MODEL_CTE_SQL + """,
act AS (SELECT DISTINCT customer_id, year(day) * 12 + month(day) AS m FROM om
        WHERE customer_id IS NOT NULL AND day IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cm FROM act GROUP BY customer_id),
sz AS (SELECT cm, count(*) AS cohort_size FROM coh GROUP BY cm)
SELECT printf('%04d-%02d', (coh.cm - 1) // 12, (coh.cm - 1) % 12 + 1) AS cohort_month,
       (act.m - coh.cm)::INTEGER AS month_offset, count(*)::BIGINT AS n_active,
       any_value(sz.cohort_size)::BIGINT AS cohort_size
FROM act JOIN coh USING (customer_id) JOIN sz ON sz.cm = coh.cm
GROUP BY coh.cm, act.m - coh.cm
"""

_TIMED_ORDERS_CTE_SQL = """
WITH t AS (SELECT order_id, min(order_customer_id) AS customer_id,
                  coalesce(try_strptime(min(order_date), '%Y-%m-%d %H:%M:%S'),
                           try_strptime(min(order_date), '%Y-%m-%d')) AS order_ts
           FROM wh_orders WHERE order_id IS NOT NULL GROUP BY order_id)
"""

DAYS_BETWEEN_ORDERS_SQL = _TIMED_ORDERS_CTE_SQL + """
SELECT customer_id, order_id, order_ts,
       lag(order_id) OVER w AS prev_order_id,
       (epoch_us(order_ts) - epoch_us(lag(order_ts) OVER w)) / 86400000000.0 AS gap_days
FROM t
WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts ASC NULLS FIRST, order_id ASC)
"""

RUNNING_CUSTOMER_SPEND_SQL = _TIMED_ORDERS_CTE_SQL + """,
ol AS (SELECT order_item_order_id AS order_id, sum(CAST(order_item_subtotal AS DOUBLE)) AS revenue
       FROM wh_order_items WHERE order_item_order_id IS NOT NULL GROUP BY order_item_order_id),
r AS (SELECT t.*, coalesce(ol.revenue, 0.0) AS order_revenue FROM t LEFT JOIN ol USING (order_id))
SELECT customer_id, order_id, order_ts, order_revenue,
       sum(order_revenue) OVER (PARTITION BY customer_id ORDER BY order_ts ASC NULLS FIRST, order_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM r
"""

STATUS_BY_MONTH_PIVOT_SQL = """
WITH om AS (SELECT order_id, substr(min(order_date), 1, 7) AS month FROM wh_orders
            WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT DISTINCT order_id, order_status FROM wh_orders WHERE order_id IS NOT NULL),
j AS (SELECT * FROM s JOIN om USING (order_id))
SELECT month,
       count(*) FILTER (WHERE order_status = 'COMPLETE')::BIGINT AS n_complete,
       count(*) FILTER (WHERE order_status = 'CLOSED')::BIGINT AS n_closed,
       count(*) FILTER (WHERE order_status = 'PENDING')::BIGINT AS n_pending,
       count(*) FILTER (WHERE order_status = 'PROCESSING')::BIGINT AS n_processing,
       count(*) FILTER (WHERE order_status = 'SHIPPED')::BIGINT AS n_shipped,
       count(*) FILTER (WHERE order_status = 'ON_HOLD')::BIGINT AS n_on_hold,
       count(*) FILTER (WHERE order_status = 'CANCELED')::BIGINT AS n_canceled,
       count(*) FILTER (WHERE order_status = 'RETURNED')::BIGINT AS n_returned,
       count(*) FILTER (WHERE order_status = 'AWAITING_PAYMENT')::BIGINT AS n_awaiting_payment,
       count(DISTINCT order_id) FILTER (WHERE order_status IS NULL OR order_status NOT IN
           ('COMPLETE', 'CLOSED', 'PENDING', 'PROCESSING', 'SHIPPED', 'ON_HOLD', 'CANCELED',
            'RETURNED', 'AWAITING_PAYMENT'))::BIGINT AS n_other
FROM j GROUP BY month
"""

PRODUCT_MONTHLY_PRICE_RANGE_SQL = ORDER_MODEL_CTE_SQL + """
SELECT order_item_product_id AS product_id, substr(CAST(day AS VARCHAR), 1, 7) AS month,
       count(*)::BIGINT AS n_lines, min(order_item_product_price) AS min_price,
       max(order_item_product_price) AS max_price,
       avg(CAST(order_item_product_price AS DOUBLE)) AS avg_price
FROM l GROUP BY 1, 2
"""

PRODUCT_PAIR_COUNTS_SQL = ORDER_MODEL_CTE_SQL + """,
b AS (SELECT DISTINCT order_item_order_id AS oid, order_item_product_id AS pid FROM l
      WHERE order_item_product_id IS NOT NULL),
p AS (SELECT x.pid AS product_a, y.pid AS product_b, count(*) AS n_orders
      FROM b x JOIN b y ON x.oid = y.oid AND x.pid < y.pid GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY n_orders DESC, product_a, product_b)::INTEGER AS rank,
       product_a, product_b, n_orders::BIGINT AS n_orders
FROM p ORDER BY rank LIMIT 100
"""
