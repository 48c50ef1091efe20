"""Jobs over the typed sale exports (``sale_records``).

Exports are typed rows with nullable columns; an export written twice repeats
rows exactly.  Rollups count repeats every time (nothing tells a repeat from
an equal sale); the validation and de-duplication jobs count copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.codec import SALE_FIELDS, sale_json
from tillflow.functions.draws import uniform
from tillflow.operators.joins import bounded_broadcast
from tillflow.operators.pricing import line_total, unlisted_products, with_unit_price
from tillflow.operators.rollup import revenue_totals
from tillflow.operators.sampling import compile_intervals, draw, occurrences
from tillflow.plans.storage import replace_table
from tillflow.session import table_path
from tillflow.sources.messages import SALE_TOPIC
from tillflow.sources.tables import read_table

DEFAULT_SEED = 42
COST_TOLERANCE = 0.005


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_records")


def record_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per shop per minute over the exports."""
    return revenue_totals(_records(spark, tables_dir))


def price_sale_records(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each export row with its listed unit price and line total; ``strict`` fails on unlisted products."""
    priced = with_unit_price(_records(spark, tables_dir), read_table(spark, tables_dir, "product_prices"),
                             strict=strict)
    return priced.select(*SALE_FIELDS, "unitPrice", line_total("unitPrice", "amount").alias("lineTotal"))


def unpriced_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the exports mention but the price list lacks."""
    missing = unlisted_products(_records(spark, tables_dir), read_table(spark, tables_dir, "product_prices"))
    return missing.groupBy("productId").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.count_distinct("shopId").alias("shops"),
        F.min("transactionTimestamp").alias("first_time"), F.max("transactionTimestamp").alias("last_time"))


def dedup_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct export row once, with the number of copies (nulls match nulls)."""
    return _records(spark, tables_dir).groupBy(*SALE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


PROBLEMS = ["null_time", "null_shop", "null_product", "null_amount", "null_cost", "unknown_shop",
            "unknown_product", "bad_amount", "cost_mismatch", "repeated_row", "clean"]


def sale_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with each kind of problem, all eleven problems listed, with their share of all rows."""
    distinct = dedup_sale_records(spark, tables_dir)
    shops = bounded_broadcast(read_table(spark, tables_dir, "shop_weights")
                              .select(F.col("shopId").alias("_shop")).distinct())
    prices = bounded_broadcast(read_table(spark, tables_dir, "product_prices")
                               .select(F.col("productId").alias("_product"), F.col("unitPrice").alias("_price")))
    rows = (distinct.join(shops, F.col("shopId") == F.col("_shop"), "left")
            .join(prices, F.col("productId") == F.col("_product"), "left"))
    flags = {
        "null_time": F.col("transactionTimestamp").isNull(),
        "null_shop": F.col("shopId").isNull(),
        "null_product": F.col("productId").isNull(),
        "null_amount": F.col("amount").isNull(),
        "null_cost": F.col("totalCost").isNull(),
        "unknown_shop": F.col("shopId").isNotNull() & F.col("_shop").isNull(),
        "unknown_product": F.col("productId").isNotNull() & F.col("_product").isNull(),
        "bad_amount": F.col("amount") <= 0,
        "cost_mismatch": (F.col("_product").isNotNull() & F.col("amount").isNotNull() & F.col("totalCost").isNotNull()
                          & (F.abs(F.col("totalCost") - F.col("_price") * F.col("amount")) > COST_TOLERANCE)),
    }
    any_problem = None
    for cond in flags.values():
        c = F.coalesce(cond, F.lit(False))
        any_problem = c if any_problem is None else (any_problem | c)
    copies = F.col("copies")
    sums = [F.sum(F.when(F.coalesce(cond, F.lit(False)), copies).otherwise(0)).alias(name)
            for name, cond in flags.items()]
    sums.append(F.sum(copies - 1).alias("repeated_row"))
    sums.append(F.sum(F.when(~any_problem, copies).otherwise(0)).alias("clean"))
    sums.append(F.sum(copies).alias("_all"))
    totals = rows.agg(*sums)
    stacked = F.explode(F.array(*[F.struct(F.lit(p).alias("problem"),
                                           F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias("rows"))
                                  for p in PROBLEMS]))
    out = totals.select("_all", stacked.alias("r")).select("r.problem", "r.rows", "_all")
    return out.select("problem", "rows",
                      F.when(F.col("_all") > 0, F.col("rows") / F.col("_all")).alias("share"))


def encode_sale_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row with its JSON rendering, event time as UTC millisecond text."""
    return _records(spark, tables_dir).select(*SALE_FIELDS, sale_json().alias("json"))


def sale_messages_from_records(records: DataFrame, topic: str = SALE_TOPIC) -> DataFrame:
    """Keyless sale messages, one per row: ``key`` null, ``value`` the sale JSON, ``topic``."""
    return records.select(F.lit(None).cast("binary").alias("key"), sale_json().alias("value"),
                          F.lit(topic).alias("topic"))


def publish_sale_records(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC,
                         publish: str = "table", servers: str | None = None) -> DataFrame:
    """Publish every export row as one keyless JSON message on ``topic``.

    ``publish="kafka"`` sends to the broker; ``publish="table"`` stores the
    messages as the topic's table.
    """
    messages = sale_messages_from_records(_records(spark, tables_dir), topic)
    if publish == "kafka":
        from tillflow.sources.kafka import write_kafka_batch
        write_kafka_batch(messages, servers=servers)
        return messages
    return replace_table(messages, table_path(spark, f"published_{topic}"))


def conditional_product_assignment(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each export row with a product drawn from its own shop's product distribution."""
    copies = occurrences(_records(spark, tables_dir), list(SALE_FIELDS))
    keyed = copies.withColumn("_u", uniform(seed, "product", *SALE_FIELDS, "occurrence"))
    intervals = compile_intervals(read_table(spark, tables_dir, "product_weights"), "productId", "shopId")
    drawn = draw(keyed, "_u", intervals, "_product", given_col="shopId")
    return drawn.select("shopId", F.col("_product").cast("int").alias("productId"))


def observed_vs_declared_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each shop, product-within-shop and basket size occurs versus the declared weights.

    Observed counts and declared weights are stacked into one frame, combined
    per (dist, given, value), and each distribution's row count and weight
    total come from a window over its own rows - no joins.
    """
    records = _records(spark, tables_dir)
    no_given = F.lit(None).cast("bigint")

    def observed(dist, rows, given, value):
        return rows.groupBy(F.lit(dist).alias("dist"), given.alias("given"),
                            F.col(value).cast("bigint").alias("value")).agg(
            F.count(F.lit(1)).alias("observed"), F.lit(None).cast("double").alias("weight"))

    def declared(dist, table, given, value):
        weights = read_table(spark, tables_dir, table)
        return weights.select(F.lit(dist).alias("dist"), given.alias("given"),
                              F.col(value).cast("bigint").alias("value"), F.lit(0).cast("bigint").alias("observed"),
                              F.col("weight").cast("double").alias("weight"))

    stacked = (observed("shop", records.filter(F.col("shopId").isNotNull()), no_given, "shopId")
               .unionByName(observed("amount", records.filter(F.col("amount").isNotNull()), no_given, "amount"))
               .unionByName(observed("product", records.filter(F.col("shopId").isNotNull()
                                                                & F.col("productId").isNotNull()),
                                     F.col("shopId").cast("bigint"), "productId"))
               .unionByName(declared("shop", "shop_weights", no_given, "shopId"))
               .unionByName(declared("amount", "amount_weights", no_given, "amount"))
               .unionByName(declared("product", "product_weights", F.col("shopId").cast("bigint"), "productId")))
    combined = stacked.groupBy("dist", "given", "value").agg(
        F.sum("observed").cast("bigint").alias("observed"), F.sum("weight").alias("weight"))
    dist = Window.partitionBy("dist", "given")
    n = F.sum("observed").over(dist)
    total = F.sum("weight").over(dist)
    expected = (F.when(total.isNull(), F.lit(None).cast("double"))
                .when(F.col("weight").isNull(), F.lit(0.0))
                .otherwise(n * F.col("weight") / total))
    return combined.select("dist", "given", "value", "observed", expected.alias("expected"))
