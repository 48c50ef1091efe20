"""Price lookup and line totals.

The price list is a lookup table: it is broadcast when a bounded row count
shows it small, and shuffle-joined otherwise.  Unknown products keep a null
price; ``strict`` turns any unknown non-null product into a job failure, the
behaviour of a producer that cannot price what it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded_broadcast


def with_unit_price(df: DataFrame, prices: DataFrame, product_col: str = "productId",
                    price_key: str = "productId", price_col: str = "unitPrice", out_col: str = "unitPrice",
                    strict: bool = False, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left-join each row's unit price; ``strict`` fails on a non-null unlisted product."""
    lookup = prices.select(F.col(price_key).alias("_price_key"), F.col(price_col).alias(out_col))
    joined = df.join(bounded_broadcast(lookup, max_broadcast_rows),
                     F.col(product_col) == F.col("_price_key"), "left")
    if strict:
        unknown = F.col(product_col).isNotNull() & F.col("_price_key").isNull()
        failure = F.raise_error(F.concat(F.lit("no price for product "), F.col(product_col).cast("string")))
        joined = joined.withColumn(out_col, F.when(unknown, failure.cast("double")).otherwise(F.col(out_col)))
    return joined.drop("_price_key")


def line_total(unit_price: str = "unitPrice", quantity: str = "amount"):
    """Unit price times quantity as a double, unrounded; null when either is null."""
    return (F.col(unit_price) * F.col(quantity)).cast("double")


def unlisted_products(df: DataFrame, prices: DataFrame, product_col: str = "productId",
                      price_key: str = "productId") -> DataFrame:
    """Rows whose non-null product is absent from the price list."""
    listed = bounded_broadcast(prices.select(F.col(price_key).alias(product_col)).distinct())
    return df.filter(F.col(product_col).isNotNull()).join(listed, product_col, "left_anti")
