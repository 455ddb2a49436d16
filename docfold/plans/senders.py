"""Batches from several retailers: what arrived, what changed, and every customer's history.

A batch is a full snapshot of its sender's customers. A sender's batches follow each other by
``sent_at``, then ``batch_id``. Ids are each sender's own, so they only mean something together
with the sender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import model
from docfold.sources import tables as tbl

CUSTOMER_COLUMNS = model.WAREHOUSE_SCHEMAS["customers"].fieldNames()


def reconcile_transfers(batches: DataFrame, docs: DataFrame) -> DataFrame:
    """Per batch: documents announced and received, and whether they agree.

    Repeated documents count each time. A batch that was never announced is reported too.
    """
    received = docs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received"))
    announced, arrived = F.col("n_documents"), F.coalesce("received", F.lit(0))
    status = (F.when(announced.isNull(), "unannounced").when(arrived == announced, "complete")
              .when(arrived < announced, "short").otherwise("excess"))
    return batches.join(received, "batch_id", "full").select(
        "batch_id", "sender_id", announced.alias("n_announced"), arrived.alias("n_received"), status.alias("status"))


def customer_version_history(batches: DataFrame, docs: DataFrame) -> DataFrame:
    """Every version of a customer row with the time span in which it was current.

    A version lasts over successive batches of its sender; one that disappears and returns
    has a row for each span. ``valid_to`` is NULL while the version is current.
    """
    in_order = Window.partitionBy("sender_id").orderBy("sent_at", "batch_id")
    sequence = batches.select("batch_id", "sender_id", "sent_at", F.row_number().over(in_order).alias("place"),
                              F.lead("sent_at").over(in_order).alias("next_sent_at"))
    seen = docs.select("batch_id", *CUSTOMER_COLUMNS).distinct().join(sequence, "batch_id")
    version = ["sender_id", *CUSTOMER_COLUMNS]
    # Within a span the place in the sender's sequence rises in step with the row number.
    span = F.col("place") - F.row_number().over(Window.partitionBy(*version).orderBy("place"))
    return seen.withColumn("span", span).groupBy(*version, "span").agg(
        F.min("sent_at").alias("valid_from"),
        F.max(F.struct("place", "next_sent_at"))["next_sent_at"].alias("valid_to"),
        F.count(F.lit(1)).alias("n_batches")).drop("span")


def _positive_zero(struct: Column, fields: list[str]) -> Column:
    """The struct with -0.0 as 0.0 in ``fields``, as the two are equal numbers."""
    for name in fields:
        struct = struct.withField(name, struct[name] + F.lit(0.0))
    return struct


def document_fingerprint(docs: DataFrame) -> Column:
    """A 256-bit hash of a document, whatever the order of its orders and their items."""
    items = docs.schema["orders"].dataType.elementType["order_items"].dataType.elementType
    numbers = [f.name for f in items.fields if isinstance(f.dataType, T.DoubleType)]
    orders = F.array_sort(F.transform("orders", lambda order: order.withField(
        "order_items", F.array_sort(F.transform(order["order_items"], lambda item: _positive_zero(item, numbers))))))
    return F.sha2(F.to_json(F.struct(*CUSTOMER_COLUMNS, orders.alias("orders")), {"ignoreNullFields": "false"}), 256)


def changed_documents(batches: DataFrame, docs: DataFrame) -> DataFrame:
    """Customers whose documents differ between their sender's two latest batches.

    ``change`` is new, removed or changed. A customer's documents in a batch are a set, so
    repeated ones don't matter. A sender's first batch is compared with an empty one.
    """
    latest = Window.partitionBy("sender_id").orderBy(F.col("sent_at").desc(), F.col("batch_id").desc())
    pair = batches.select("batch_id", "sender_id", F.row_number().over(latest).alias("age")).where("age <= 2")
    sent = docs.join(pair, "batch_id").select("sender_id", "customer_id", "age", document_fingerprint(docs).alias("document"))
    each = sent.groupBy("sender_id", "customer_id", "document").agg(
        F.bool_or(F.col("age") == 1).alias("now"), F.bool_or(F.col("age") == 2).alias("before"))
    change = F.when(~F.col("before"), "new").when(~F.col("now"), "removed").otherwise("changed")
    return (each.groupBy("sender_id", "customer_id")
            .agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
                 F.bool_or(F.col("now") != F.col("before")).alias("differs"))
            .where("differs").select("sender_id", "customer_id", change.alias("change")))


#: Seconds of a time bucket in which orders meet versions: 30 days.
BUCKET = 30 * 24 * 3600


def _utc_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, a date alone as midnight, anything else as NULL."""
    whole = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.try_to_timestamp(F.concat(whole, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def orders_with_customer_version(batches: DataFrame, docs: DataFrame) -> DataFrame:
    """Each order of the senders' documents with the customer row that was current at its time.

    An order that no version fits has a row with NULLs. Versions are entered in every time bucket
    that they touch, and an order looks in its own, so neither a customer with very many versions
    nor one with very many orders makes all of one meet all of the other.
    """
    placed = docs.join(batches.select("batch_id", "sender_id"), "batch_id")
    fields = F.arrays_zip(F.col("orders.order_id").alias("order_id"), F.col("orders.order_date").alias("order_date"))
    orders = placed.select("sender_id", "customer_id", F.explode(fields).alias("o")).select(
        "sender_id", "customer_id", "o.order_id", "o.order_date").where("order_id IS NOT NULL").distinct()
    time = _utc_time(F.col("order_date"))
    bucket = lambda t: F.floor(F.unix_timestamp(t) / BUCKET)
    timed = orders.withColumn("time", time).withColumn("bucket", bucket(F.col("time")))
    # A version that is still current reaches up to the last order.
    last = timed.agg(F.max("bucket")).first()[0]
    versions = customer_version_history(batches, docs).drop("n_batches")
    until = F.least(F.coalesce(bucket(F.col("valid_to")), F.lit(last)), F.lit(last))
    entered = versions.withColumn("from", bucket(F.col("valid_from"))).where(F.col("from") <= until).select(
        *(F.col(c).alias(f"v_{c}") for c in versions.columns), F.explode(F.sequence("from", until)).alias("v_bucket"))
    fits = ((timed["sender_id"] == entered["v_sender_id"]) & (timed["customer_id"] == entered["v_customer_id"])
            & (timed["bucket"] == entered["v_bucket"]) & (entered["v_valid_from"] <= timed["time"])
            & (entered["v_valid_to"].isNull() | (entered["v_valid_to"] > timed["time"])))
    return timed.join(entered, fits, "left").select(
        *orders.columns, *(F.col(f"v_{c}").alias(c) for c in versions.columns if c not in ("sender_id", "customer_id")))


def _received(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(tbl.read_table(spark, tables_dir, t) for t in ("sender_batches", "sender_docs"))


def run_reconcile_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether all documents that a sender announced have arrived."""
    return reconcile_transfers(*_received(spark, tables_dir))


def run_customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every sender's customers with its time span."""
    return customer_version_history(*_received(spark, tables_dir))


def run_orders_with_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sender's orders with the customer record of their time."""
    return orders_with_customer_version(*_received(spark, tables_dir))


def run_changed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that need sending again since each sender's last batch."""
    return changed_documents(*_received(spark, tables_dir))


# DuckDB statements of the results above, over the tables as views.

RECONCILE_TRANSFERS_SQL = """
SELECT batch_id, b.sender_id, b.n_documents AS n_announced, coalesce(r.n, 0) AS n_received,
       CASE WHEN b.sender_id IS NULL THEN 'unannounced' WHEN coalesce(r.n, 0) = b.n_documents THEN 'complete'
            WHEN coalesce(r.n, 0) < b.n_documents THEN 'short' ELSE 'excess' END AS status
FROM sender_batches b FULL JOIN (SELECT batch_id, count(*) AS n FROM sender_docs GROUP BY batch_id) r USING (batch_id)
"""

# A version's spans: a row starts one where the batch before it lacks the version.
CUSTOMER_VERSION_HISTORY_SQL = """
WITH b AS (SELECT *, row_number() OVER (PARTITION BY sender_id ORDER BY sent_at, batch_id) AS place FROM sender_batches),
v AS (SELECT DISTINCT b.sender_id, b.place, b.sent_at,
             struct_pack(customer_id, customer_fname, customer_lname, customer_email, customer_password,
                         customer_street, customer_city, customer_state, customer_zipcode) AS c
      FROM sender_docs JOIN b USING (batch_id)),
starts AS (SELECT *, CASE WHEN lag(place) OVER (PARTITION BY sender_id, c ORDER BY place) = place - 1 THEN 0 ELSE 1 END AS s
           FROM v),
spans AS (SELECT *, sum(s) OVER (PARTITION BY sender_id, c ORDER BY place) AS span FROM starts),
runs AS (SELECT sender_id, c, min(sent_at) AS valid_from, max(place) AS last, count(*) AS n_batches
         FROM spans GROUP BY sender_id, c, span)
SELECT runs.sender_id, c.customer_id, c.customer_fname, c.customer_lname, c.customer_email, c.customer_password,
       c.customer_street, c.customer_city, c.customer_state, c.customer_zipcode,
       valid_from, b.sent_at AS valid_to, n_batches
FROM runs LEFT JOIN b ON b.sender_id = runs.sender_id AND b.place = last + 1
"""

ORDERS_WITH_CUSTOMER_VERSION_SQL = f"""
WITH versions AS ({CUSTOMER_VERSION_HISTORY_SQL}),
e AS (SELECT DISTINCT sender_id, customer_id, o.order_id, o.order_date
      FROM (SELECT batch_id, customer_id, unnest(orders) AS o FROM sender_docs) JOIN sender_batches USING (batch_id)
      WHERE o.order_id IS NOT NULL),
t AS (SELECT *, coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d')) AS placed FROM e)
SELECT t.sender_id, t.customer_id, order_id, order_date, customer_fname, customer_lname, customer_email, customer_password,
       customer_street, customer_city, customer_state, customer_zipcode, valid_from, valid_to
FROM t LEFT JOIN versions v ON v.sender_id = t.sender_id AND v.customer_id = t.customer_id
     AND valid_from::TIMESTAMP <= placed AND (valid_to IS NULL OR valid_to::TIMESTAMP > placed)
"""

CHANGED_DOCUMENTS_SQL = """
WITH b AS (SELECT *, row_number() OVER (PARTITION BY sender_id ORDER BY sent_at DESC, batch_id DESC) AS age
           FROM sender_batches),
d AS (SELECT b.sender_id, customer_id, age,
             row(customer_fname, customer_lname, customer_email, customer_password, customer_street, customer_city,
                 customer_state, customer_zipcode,
                 list_sort([row(o.order_id, o.order_customer_id, o.order_date, o.order_status, list_sort(o.order_items))
                            for o in orders])) AS doc
      FROM sender_docs JOIN b USING (batch_id) WHERE age <= 2),
s AS (SELECT sender_id, customer_id, list_sort(list(DISTINCT doc) FILTER (age = 1)) AS now,
             list_sort(list(DISTINCT doc) FILTER (age = 2)) AS before
      FROM d GROUP BY sender_id, customer_id)
SELECT sender_id, customer_id,
       CASE WHEN before IS NULL THEN 'new' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM s WHERE now IS DISTINCT FROM before
"""
