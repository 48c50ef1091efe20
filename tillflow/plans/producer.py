"""The producer's work as Spark jobs: ticks -> drawn, priced, encoded sales.

A tick asks for ``numberRecords`` sales at ``tickTime``; ticks flagged late
are stamped five minutes early so that their sales arrive out of order.  Each
sale draws a shop from ``shop_weights``, a product from that shop's
``product_weights`` rows and a basket size from ``amount_weights``, and is
priced from ``product_prices``.  Draws are keyed on ``(tickId, recordIndex)``
and a seed, so reruns and retries give the same sales whatever the
partitioning.  Works unchanged on a stream of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.codec import sale_json
from tillflow.functions.draws import uniform
from tillflow.functions.timecols import duration_us
from tillflow.operators.pricing import with_unit_price
from tillflow.operators.sampling import backdate, compile_intervals, draw, expand_slots
from tillflow.plans.storage import replace_table
from tillflow.session import table_path
from tillflow.sources.messages import SALE_TOPIC
from tillflow.sources.tables import read_table

DEFAULT_SEED = 42
LATE_SHIFT = "5 minutes"


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_ticks")


def backdated(ticks: DataFrame, shift: str = LATE_SHIFT) -> DataFrame:
    return ticks.withColumn("eventTime", backdate("tickTime", "late", duration_us(shift)))


def backdate_late_ticks(spark: SparkSession, tables_dir: str, shift: str = LATE_SHIFT) -> DataFrame:
    """Each tick with ``eventTime``: ``tickTime`` moved back by ``shift`` when ``late``."""
    return backdated(_ticks(spark, tables_dir), shift).select("tickId", "tickTime", "late", "eventTime")


def record_slots(ticks: DataFrame, shift: str = LATE_SHIFT) -> DataFrame:
    return expand_slots(backdated(ticks, shift)).select("tickId", F.col("recordIndex").cast("int"), "eventTime")


def tick_record_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One slot per requested sale, with the event time the sale will carry."""
    return record_slots(_ticks(spark, tables_dir))


def shop_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compile_intervals(read_table(spark, tables_dir, "shop_weights"), "shopId")


def product_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compile_intervals(read_table(spark, tables_dir, "product_weights"), "productId", "shopId")


def amount_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compile_intervals(read_table(spark, tables_dir, "amount_weights"), "amount")


def weight_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared distribution compiled to cumulative intervals in declaration order."""
    parts = [("shop", shop_intervals(spark, tables_dir)), ("product", product_intervals(spark, tables_dir)),
             ("amount", amount_intervals(spark, tables_dir))]
    out = None
    for name, iv in parts:
        rows = iv.select(F.lit(name).alias("dist"), "given", "value", "seq", "weight", "lo", "hi")
        out = rows if out is None else out.unionByName(rows)
    return out


def weighted_shop_assignment(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                             name: str = "shop") -> DataFrame:
    """Each tick with a shop drawn from the shop distribution (draw ``name`` and ``seed``)."""
    ticks = _ticks(spark, tables_dir).select("tickId").withColumn("_u", uniform(seed, name, "tickId"))
    drawn = draw(ticks, "_u", shop_intervals(spark, tables_dir), "_shop")
    return drawn.select("tickId", F.col("_shop").cast("int").alias("shopId"))


def draw_sales(slots: DataFrame, shops: DataFrame, products: DataFrame, amounts: DataFrame,
               prices: DataFrame, seed: int = DEFAULT_SEED, strict: bool = False) -> DataFrame:
    """Typed sales for ``slots`` (``tickId, recordIndex, eventTime``): shop, product, amount, cost."""
    keyed = slots.select(
        "tickId", "recordIndex", F.col("eventTime").alias("transactionTimestamp"),
        uniform(seed, "shop", "tickId", "recordIndex").alias("_u_shop"),
        uniform(seed, "product", "tickId", "recordIndex").alias("_u_product"),
        uniform(seed, "amount", "tickId", "recordIndex").alias("_u_amount"))
    with_shop = draw(keyed, "_u_shop", shops, "shopId")
    with_product = draw(with_shop, "_u_product", products, "productId", given_col="shopId")
    with_amount = draw(with_product, "_u_amount", amounts, "amount")
    priced = with_unit_price(with_amount, prices, strict=strict)
    return priced.select("tickId", "recordIndex", "transactionTimestamp",
                         F.col("shopId").cast("int"), F.col("productId").cast("int"),
                         F.col("amount").cast("int"),
                         (F.col("unitPrice") * F.col("amount")).cast("double").alias("totalCost"))


def synthesize(spark: SparkSession, tables_dir: str, ticks: DataFrame, seed: int = DEFAULT_SEED,
               strict: bool = False) -> DataFrame:
    return draw_sales(record_slots(ticks), shop_intervals(spark, tables_dir), product_intervals(spark, tables_dir),
                      amount_intervals(spark, tables_dir), read_table(spark, tables_dir, "product_prices"),
                      seed=seed, strict=strict)


def synthetic_sale_records(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each tick expanded into its requested typed sales, drawn from the weight tables and priced."""
    return synthesize(spark, tables_dir, _ticks(spark, tables_dir), seed)


def as_messages(sales: DataFrame, topic: str = SALE_TOPIC) -> DataFrame:
    """Keyless JSON sale messages (``key``, ``value``, ``topic``), event time as millisecond text."""
    return sales.select(F.lit(None).cast("binary").alias("key"), sale_json().alias("value"),
                        F.lit(topic).alias("topic"))


def sale_message_producer(spark: SparkSession, tables_dir: str, topic: str = SALE_TOPIC, seed: int = DEFAULT_SEED,
                          publish: str = "table", servers: str | None = None) -> DataFrame:
    """The producer job: every tick's sales drawn, priced, encoded and published as keyless messages.

    ``publish="kafka"`` sends them to the broker named by ``servers`` (or the
    ``TILLFLOW_KAFKA_SERVERS`` setting, default ``localhost:9092``);
    ``publish="table"`` stores them as the topic's table.
    """
    messages = as_messages(synthetic_sale_records(spark, tables_dir, seed), topic)
    if publish == "kafka":
        from tillflow.sources.kafka import write_kafka_batch
        write_kafka_batch(messages, servers=servers)
        return messages
    return replace_table(messages, table_path(spark, f"produced_{topic}"))


def distribution_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Can every declared distribution be drawn from?  Totals, zero and negative weights, prices."""
    shop_w = read_table(spark, tables_dir, "shop_weights")
    prod_w = read_table(spark, tables_dir, "product_weights")
    amount_w = read_table(spark, tables_dir, "amount_weights")
    prices = read_table(spark, tables_dir, "product_prices").select(F.col("productId").alias("_priced")).distinct()

    def stats(rows, extra=()):
        return [F.count(F.col("weight")).alias("entries"),
                F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight"),
                F.coalesce(F.sum(F.when(F.col("weight") == 0, 1)), F.lit(0)).cast("bigint").alias("zero_weights"),
                F.coalesce(F.sum(F.when(F.col("weight") < 0, 1)), F.lit(0)).cast("bigint").alias("negative_weights"),
                *extra]

    single = (shop_w.agg(*stats(shop_w)).select(F.lit("shop").alias("dist"), F.lit(None).cast("bigint").alias("given"), "*")
              .unionByName(amount_w.agg(*stats(amount_w))
                           .select(F.lit("amount").alias("dist"), F.lit(None).cast("bigint").alias("given"), "*")))
    single = single.withColumn("unpriced", F.lit(0).cast("bigint")).withColumn("unknown_shop", F.lit(False))
    shops = shop_w.select(F.col("shopId").cast("bigint").alias("given")).distinct()
    given = shops.unionByName(prod_w.select(F.col("shopId").cast("bigint").alias("given"))).distinct()
    priced = prod_w.join(prices, F.col("productId") == F.col("_priced"), "left")
    per_shop = (given.join(priced.withColumn("given", F.col("shopId").cast("bigint")), "given", "left")
                .groupBy("given")
                .agg(*stats(None, [F.coalesce(F.sum(F.when(F.col("productId").isNotNull() & F.col("_priced").isNull(), 1)),
                                              F.lit(0)).cast("bigint").alias("unpriced")])))
    per_shop = (per_shop.join(shops.withColumn("_known", F.lit(True)), "given", "left")
                .select(F.lit("product").alias("dist"), "given", "entries", "total_weight", "zero_weights",
                        "negative_weights", "unpriced", F.col("_known").isNull().alias("unknown_shop")))
    out = single.select(*per_shop.columns).unionByName(per_shop)
    ok = ((F.col("entries") > 0) & (F.col("total_weight") > 0) & (F.col("negative_weights") == 0)
          & (F.col("unpriced") == 0) & ~F.col("unknown_shop"))
    return out.withColumn("ok", ok)
