"""Jobs that read a shop's rhythm from the sale message log: sessions, unusual hours, traffic to imitate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.timecols import floor_time
from tillflow.operators.sessions import against_usual, trading_sessions
from tillflow.plans.message_log import minute_revenue
from tillflow.plans.storage import materialize, replace_table
from tillflow.session import table_path
from tillflow.sources.messages import datable_sales, decoded_messages, select_topic
from tillflow.sources.tables import read_table, table_location


def shop_trading_sessions(spark: SparkSession, tables_dir: str, gap: str = "30 minutes") -> DataFrame:
    """When each shop traded and when it fell silent for longer than ``gap``."""
    sales = datable_sales(read_table(spark, tables_dir, "sale_messages"), carry=(),
                          fields=("transactionTimestamp", "shopId", "totalCost"))
    return trading_sessions(sales, gap)


def shop_hour_against_usual(spark: SparkSession, tables_dir: str, weeks: int = 3) -> DataFrame:
    """Each shop hour's revenue beside its mean for the same hour of the ``weeks`` weeks before.

    The log's broker times bound the hours: sales stamped outside them neither count nor
    have a history.
    """
    log = read_table(spark, tables_dir, "sale_messages")
    arrived = select_topic(log).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    first, last = arrived.select(*(F.unix_micros(floor_time(end, "1 hour")) for end in ("first", "last"))).first()
    return against_usual(minute_revenue(log, size="1 hour"), F.timestamp_micros(F.lit(first).cast("long")),
                         F.timestamp_micros(F.lit(last).cast("long")), weeks)


# --- the producer's tables, learnt from sales ------------------------------------------------------

def unit_price_of_sale() -> F.Column:
    """What one item of a sale cost, rounded to cents with halves away from zero.

    The cost is taken as written, in decimal, so that 0.345 is a half; a cost too large
    for that is divided as a double.
    """
    exact = F.round(F.col("totalCost").try_cast("decimal(38,18)") / F.col("amount"), 2).cast("double")
    return F.coalesce(exact, F.round(F.col("totalCost") / F.col("amount"), 2))


def observed_distributions(sales: DataFrame) -> DataFrame:
    """Shares of shops, basket sizes and products within a shop, and each product's usual price.

    One row per ``dist, given, value`` with its ``number``.  Sales that lack a shop,
    product, amount or cost, and returns, do not count.  All four are counted in one
    pass, and only distinct values with their counts are shuffled.
    """
    whole = sales.select("shopId", "productId", "amount", "totalCost").dropna().where("amount >= 1")

    def counted(dist, value, given=None, price=None):
        return F.struct(F.lit(dist).alias("dist"), (F.col(given) if given else F.lit(None)).cast("long").alias("given"),
                        F.col(value).cast("long").alias("value"),
                        (price if price is not None else F.lit(None)).cast("double").alias("price"))
    facts = whole.select(F.inline(F.array(
        counted("shop", "shopId"), counted("amount", "amount"), counted("product", "productId", given="shopId"),
        counted("price", "productId", price=unit_price_of_sale()))))
    counts = materialize(facts.groupBy("dist", "given", "value", "price").agg(F.count(F.lit(1)).alias("sales")),
                         "observed-sales")
    total = F.sum("sales").over(Window.partitionBy("dist", "given"))
    shares = counts.where("dist <> 'price'").select("dist", "given", "value", (F.col("sales") / total).alias("number"))
    # The most frequent price, the lowest of equally frequent ones.
    usual = F.max_by("price", F.struct("sales", -F.col("price")))
    prices = counts.where("dist = 'price'").groupBy("dist", "given", "value").agg(usual.alias("number"))
    return shares.unionByName(prices)


def write_producer_tables(observed: DataFrame, folder: str) -> None:
    """Store :func:`observed_distributions` as the price list and weight tables that the producer reads."""
    def store(dist, name, *columns):
        # Values are declared in ascending order.
        seq = F.row_number().over(Window.partitionBy("given").orderBy("value")).alias("seq")
        rows = observed.where(F.col("dist") == dist).withColumn("weight", F.col("number")).select("*", seq)
        replace_table(rows.select(*columns), table_location(folder, name))
    value = F.col("value")
    store("price", "product_prices", value.alias("productId"), F.col("number").alias("unitPrice"))
    store("shop", "shop_weights", value.alias("shopId"), "weight", "seq")
    store("product", "product_weights", F.col("given").alias("shopId"), value.alias("productId"), "weight", "seq")
    store("amount", "amount_weights", value.alias("amount"), "weight", "seq")


def producer_tables_from_sales(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Derive the producer's price list and draw weights from the log, so that it can imitate real traffic.

    The four tables are written to ``folder``, by default among the stored tables.
    """
    sales = decoded_messages(read_table(spark, tables_dir, "sale_messages"), carry=())
    observed = materialize(observed_distributions(sales), "observed-distributions")
    write_producer_tables(observed, folder or table_path(spark, "producer"))
    return observed
