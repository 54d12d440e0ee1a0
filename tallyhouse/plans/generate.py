"""Synthetic retail data at any scale, generated on the cluster.

Every table starts from ``spark.range`` and every random choice is a hash
draw ``pmod(xxhash64(seed, row id, field), k)``, so the same seed and
parameters give the same rows whatever the number of partitions or workers,
and nothing passes through the driver. Orders and click events sample
customers and products with replacement through a dense index (the rank of
the key), joined on the drawn index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.common import default_warehouse, run_clock
from tallyhouse.session import fresh_folder, shared_dir
from tallyhouse.sources import files
from tallyhouse.sources.tables import load_inputs

# Value lists of the generated columns.
COUNTRY_SPELLINGS = ["Germany", "DE", "germany", "India", "IN", "France"]
SEGMENTS = ["bronze", "silver", "gold"]
CATEGORIES = ["Electronics", "Fashion", "Home", "Sports"]
BRANDS = ["Alpha", "Nova", "Prime", "Zen"]
CHANNELS = ["organic", "paid_search", "social", "email"]
ORDER_STATUSES = ["placed", "completed", "cancelled"]
CARRIERS = ["DHL", "UPS", "DPD"]
SHIPPING_STATUSES = ["shipped", "delivered", "in_transit"]
WAREHOUSES = ["Berlin", "Munich", "Hamburg"]
EVENT_TYPES = ["page_view", "add_to_cart", "purchase"]
DEVICES = ["mobile", "desktop", "tablet"]
TRAFFIC_SOURCES = ["google", "facebook", "direct", "newsletter"]
PAYMENT_METHODS = ["card", "paypal", "bank_transfer"]
PAYMENT_STATUSES = ["paid", "failed", "refunded"]
# Syllables that make invented first and last names.
NAME_SYLLABLES = ["an", "bel", "cor", "da", "el", "fin", "gar", "hel", "is", "jo", "ka", "lo", "mar",
                  "ni", "or", "pe", "quin", "ra", "sol", "ta", "ul", "vi", "wen", "xa", "yo", "zel"]

DEFAULT_SEED = 42


def draw(seed: int, field: str, k: int) -> Column:
    """A uniform integer in [0, k) for the current row ``id``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(k)).cast("int")


def pick(seed: int, field: str, values: list[str]) -> Column:
    """One of ``values``, uniformly, for the current row ``id``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(seed, field, len(values)) + 1)


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)


def _as_of(as_of) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``__idx`` = 0-based rank of ``key`` (unique, non-NULL keys).

    The frame is range-partitioned and sorted by key; each row's rank is its
    partition's offset plus its position inside the partition, so only the
    per-partition counts (one number per partition) reach the driver. The
    sorted frame is checkpointed so both passes see the same partitions.
    """
    ordered = df.where(F.col(key).isNotNull()).orderBy(key).withColumn("__pid", F.spark_partition_id()) \
        .withColumn("__mono", F.monotonically_increasing_id())
    # Pin the partition layout once (reliable checkpoint in the shared folder),
    # so that the counts and the ranks see the same partitions.
    shared_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = {r["__pid"]: r["n"] for r in ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    offset = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
                          F.col("__pid")) if offsets else F.lit(0)
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ordered.withColumn("__idx", (offset + local).cast("long")).drop("__pid", "__mono")


def gen_customers(spark: SparkSession, n: int = 200, seed: int = DEFAULT_SEED, as_of=None,
                  partitions: int | None = None) -> DataFrame:
    """``n`` customers with unique emails, six country spellings, signups in
    the two years up to ``as_of``."""
    as_of = as_of or run_clock(spark)
    syl = F.array(*[F.lit(s) for s in NAME_SYLLABLES])
    k = len(NAME_SYLLABLES)

    def name(tag: str) -> Column:
        return F.initcap(F.concat(F.element_at(syl, draw(seed, tag + "1", k) + 1),
                                  F.element_at(syl, draw(seed, tag + "2", k) + 1),
                                  F.element_at(syl, draw(seed, tag + "3", k) + 1)))

    day = F.to_date(_as_of(as_of))
    first, last = name("first"), name("last")
    return _ids(spark, n, partitions).select(
        F.format_string("C%04d", F.col("id")).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("."), F.col("id").cast("string"),
                 F.lit("@example.org")).alias("email"),
        pick(seed, "country", COUNTRY_SPELLINGS).alias("country"),
        F.date_sub(day, F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("signup")),
                               F.date_diff(day, F.add_months(day, -24)) + 1).cast("int")).alias("signup_date"),
        pick(seed, "segment", SEGMENTS).alias("customer_segment"),
    )


def gen_products(spark: SparkSession, n: int = 50, seed: int = DEFAULT_SEED,
                 partitions: int | None = None) -> DataFrame:
    """``n`` products priced 10.00 to 500.00, cost 40-80% of price, 3/4 active."""
    price_cents = F.lit(1000) + draw(seed, "price", 49_001)
    sale = (price_cents / F.lit(100)).cast("decimal(12,2)")
    share = (F.lit(4000) + draw(seed, "cost", 4_001)) / F.lit(10_000)
    cost = F.round(sale * share.cast("decimal(6,4)"), 2).cast("decimal(12,2)")
    return _ids(spark, n, partitions).select(
        F.format_string("P%04d", F.col("id")).alias("product_id"),
        F.concat(F.lit("Product "), F.col("id").cast("string")).alias("product_name"),
        pick(seed, "category", CATEGORIES).alias("category"),
        pick(seed, "brand", BRANDS).alias("brand"),
        cost.alias("cost_price"),
        sale.alias("sale_price"),
        (draw(seed, "active", 4) != 0).alias("is_active"),
    )


def _sampled(base: DataFrame, choices: DataFrame, key: str, field: str, seed: int, cols: list[str]) -> DataFrame:
    """Attach one uniformly drawn row of ``choices`` (by key rank) to every row."""
    indexed = dense_index(choices.select(key, *cols), key)
    size = indexed.count()
    side = indexed.select(F.col("__idx").alias(f"__{field}_idx"), *[F.col(c) for c in [key, *cols]])
    with_draw = base.withColumn(f"__{field}_idx", F.pmod(
        F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(size)))
    return with_draw.join(side, f"__{field}_idx", "inner").drop(f"__{field}_idx")


def gen_orders(customers: DataFrame, products: DataFrame, n: int = 1000, seed: int = DEFAULT_SEED, as_of=None,
               partitions: int | None = None) -> DataFrame:
    """``n`` orders sampling customers and products, at the product's price."""
    spark = customers.sparkSession
    as_of = as_of or run_clock(spark)
    base = _ids(spark, n, partitions)
    base = _sampled(base, customers, "customer_id", "customer", seed, [])
    base = _sampled(base, products, "product_id", "product", seed, ["sale_price"])
    q = draw(seed, "quantity", 6)
    d = draw(seed, "discount", 4)
    ts = (_as_of(as_of) - F.make_dt_interval(draw(seed, "days", 91), draw(seed, "hours", 24)))
    return base.select(
        F.format_string("O%05d", F.col("id")).alias("order_id"),
        "customer_id", "product_id",
        ts.cast("timestamp_ntz").alias("order_timestamp"),
        F.when(q < 3, 1).when(q == 3, 2).when(q == 4, 3).otherwise(-1).cast("int").alias("quantity"),
        F.col("sale_price").cast("decimal(12,2)").alias("unit_price"),
        F.when(d < 2, 0).when(d == 2, 5).otherwise(10).cast("decimal(12,2)").alias("discount_amount"),
        F.format_string("PAY%05d", F.col("id")).alias("payment_id"),
        F.format_string("SHIP%05d", F.col("id")).alias("shipping_id"),
        pick(seed, "channel", CHANNELS).alias("channel"),
        pick(seed, "status", ORDER_STATUSES).alias("order_status"),
    )


def as_written(orders: DataFrame) -> DataFrame:
    """Generated orders as the shop's table holds them: each row written when the order was placed."""
    return orders.withColumn("updated_at", F.col("order_timestamp"))


def gen_shipping(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One shipment per order: shipped 0-3 days after it, delivered 1-7 days later."""
    with_id = orders.withColumn("id", F.xxhash64(F.col("order_id")))
    shipped = F.date_add(F.to_date("order_timestamp"), draw(seed, "ship", 4))
    return with_id.select(
        "shipping_id", "order_id",
        shipped.alias("shipped_date"),
        F.date_add(shipped, draw(seed, "deliver", 7) + 1).alias("delivered_date"),
        pick(seed, "carrier", CARRIERS).alias("carrier"),
        pick(seed, "shipping_status", SHIPPING_STATUSES).alias("shipping_status"),
        pick(seed, "warehouse", WAREHOUSES).alias("warehouse_location"),
    )


def gen_web_events(customers: DataFrame, products: DataFrame, n: int = 2000, seed: int = DEFAULT_SEED,
                   as_of=None, partitions: int | None = None) -> DataFrame:
    """``n`` click events over the customers and products, one session each,
    in the 60 days up to ``as_of``."""
    spark = customers.sparkSession
    as_of = as_of or run_clock(spark)
    base = _ids(spark, n, partitions)
    base = _sampled(base, customers, "customer_id", "customer", seed, [])
    base = _sampled(base, products, "product_id", "product", seed, [])
    h = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string"), F.lit("session")))
    session = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                          F.substring(h, 17, 4), F.substring(h, 21, 12))
    ts = _as_of(as_of) - F.make_dt_interval(draw(seed, "days", 61))
    return base.select(
        F.format_string("E%06d", F.col("id")).alias("event_id"),
        "customer_id",
        session.alias("session_id"),
        pick(seed, "event_type", EVENT_TYPES).alias("event_type"),
        "product_id",
        ts.cast("timestamp_ntz").alias("event_timestamp"),
        F.concat(F.lit("/product/"), F.col("product_id")).alias("page_url"),
        pick(seed, "device", DEVICES).alias("device_type"),
        pick(seed, "traffic", TRAFFIC_SOURCES).alias("traffic_source"),
    )


def gen_payments(spark: SparkSession, n: int = 1000, seed: int = DEFAULT_SEED, as_of=None,
                 partitions: int | None = None) -> DataFrame:
    """``n`` payments whose ids line up with order ids; amounts 10.00-500.00
    and times in the 90 days up to ``as_of``, drawn apart from the orders."""
    as_of = as_of or run_clock(spark)
    ts = _as_of(as_of) - F.make_dt_interval(draw(seed, "days", 91))
    return _ids(spark, n, partitions).select(
        F.format_string("PAY%05d", F.col("id")).alias("payment_id"),
        F.format_string("O%05d", F.col("id")).alias("order_id"),
        ts.cast("timestamp_ntz").alias("payment_timestamp"),
        pick(seed, "method", PAYMENT_METHODS).alias("payment_method"),
        pick(seed, "payment_status", PAYMENT_STATUSES).alias("payment_status"),
        ((F.lit(1000) + draw(seed, "amount", 49_001)) / F.lit(100)).cast("decimal(12,2)").alias("amount_paid"),
        F.lit("EUR").alias("currency"),
    )


# ---- runners: as many rows as the stored tables hold keys -------------------------

def _size(spark: SparkSession, folder: str, table: str, key: str) -> int:
    """Distinct keys of one stored table."""
    return load_inputs(spark, folder).by_table()[table].agg(F.count_distinct(key)).first()[0]


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return gen_customers(spark, _size(spark, folder, "raw_customers", "customer_id"))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return gen_products(spark, _size(spark, folder, "raw_products", "product_id"))


def _export_csv(df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, f"generated-{name}")
    files.export_csv(df, path)
    return files.read_csv_export(df.sparkSession, path, df.schema)


def gen_customers_at(spark: SparkSession, folder: str) -> DataFrame:
    """As many customers as ``folder`` holds, exported as CSV and read back."""
    return _export_csv(_customers(spark, folder), "customers")


def gen_products_at(spark: SparkSession, folder: str) -> DataFrame:
    """As many products as ``folder`` holds, exported as CSV and read back."""
    return _export_csv(_products(spark, folder), "products")


def _generated_orders(spark: SparkSession, folder: str) -> DataFrame:
    return gen_orders(_customers(spark, folder), _products(spark, folder), _size(spark, folder, "source_orders", "order_id"))


def gen_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """As many orders as ``folder`` holds; replaces the warehouse's source orders."""
    wh = default_warehouse(spark)
    from tallyhouse.sources.warehouse import setup_warehouse

    setup_warehouse(wh)
    orders = _generated_orders(spark, folder)
    wh.replace(as_written(orders), "source", "orders")
    return wh.snapshot("source", "orders").select(*orders.columns)


def gen_shipping_at(spark: SparkSession, folder: str) -> DataFrame:
    """One shipment per generated order, exported as CSV and read back."""
    return _export_csv(gen_shipping(_generated_orders(spark, folder)), "shipping")


def gen_web_events_at(spark: SparkSession, folder: str) -> DataFrame:
    """As many click events as ``folder`` holds, exported as JSON Lines and read back."""
    events = gen_web_events(_customers(spark, folder), _products(spark, folder), _size(spark, folder, "raw_web_events", "event_id"))
    path = fresh_folder(spark, "generated-web-events")
    files.export_jsonl(events, path)
    return files.read_jsonl_export(spark, path, events.schema)


def gen_payments_at(spark: SparkSession, folder: str) -> DataFrame:
    """As many payments as ``folder`` holds."""
    return gen_payments(spark, _size(spark, folder, "raw_payments", "payment_id"))

