"""The sale message codec: JSON text <-> typed sale fields.

A sale travels as one JSON object with five fields.  Decoding follows a
declared schema and never fails a job: a payload that is not one JSON object
yields five nulls, and a field that is missing, JSON null or of the wrong kind
is null on its own while the others are kept.

Event time is accepted as text ``yyyy-MM-dd HH:mm:ss`` with an optional
fraction of up to six digits, read as UTC, or as a JSON integer of epoch
seconds.  The text is checked against that exact shape before it is cast, so
the result does not depend on lenient parser fall-backs or the session's time
zone.  Encoding renders event time as UTC millisecond text without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five sale fields, in wire order.
SALE_FIELDS = ("transactionTimestamp", "shopId", "productId", "amount", "totalCost")

_SALE_SCHEMA = T.StructType([
    T.StructField("transactionTimestamp", T.TimestampType(), True),
    T.StructField("shopId", T.IntegerType(), True),
    T.StructField("productId", T.IntegerType(), True),
    T.StructField("amount", T.IntegerType(), True),
    T.StructField("totalCost", T.DoubleType(), True),
])

# Plain JSON only: no single quotes, no bare NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted event-time text: date, space, time, optional 1-6 digit fraction.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Epoch seconds small enough to convert to microseconds without overflow.
_EPOCH_SECONDS_TEXT = r"^-?[0-9]{1,12}$"

# Event time as the producer writes it.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_ENCODE_OPTIONS = {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"}

# Decode outcomes, in the order they are tested.
OUTCOME_NULL_VALUE = "null_value"
OUTCOME_NOT_OBJECT = "not_object"
OUTCOME_BAD_TIMESTAMP = "bad_timestamp"
OUTCOME_READABLE = "readable"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _enclosed(text: Column) -> Column:
    """``text`` as a member of an object that ends in a mark.

    The parser stops behind the first complete value; the mark is only reached if
    nothing else follows it.
    """
    return F.concat(F.lit('{"v":'), text, F.lit(',"_end":1}'))


def object_keys(text: Column) -> Column:
    """The top-level field names of one complete JSON object, null for any other text."""
    complete = F.from_json(_enclosed(text), "_end INT", _STRICT)["_end"] == 1
    return F.when(complete, F.json_object_keys(text))


def _event_time(text: Column, raw: Column, name: str) -> Column:
    ts_text = raw[name]
    as_text = F.concat(ts_text, F.lit("Z")).try_cast("timestamp")
    # Digits alone may be a JSON integer or a quoted string; only the integer counts.
    as_integer = F.from_json(text, T.StructType([T.StructField(name, T.LongType())]))[name]
    return (F.when(ts_text.rlike(EVENT_TIME_TEXT), as_text)
            .when(ts_text.rlike(_EPOCH_SECONDS_TEXT) & as_integer.isNotNull(),
                  F.timestamp_seconds(as_integer)))


def _number(text: Column, raw: Column, name: str) -> Column:
    number = raw[name]
    # The parser also turns the strings "NaN" and "Infinity" into doubles; those are not numbers.
    number_text = F.from_json(text, T.StructType([T.StructField(name, T.StringType())]))[name]
    return (F.when(F.isnan(number), F.lit(None).cast("double"))
            .when(number.isin(float("inf"), float("-inf")) & ~number_text.rlike("^-?[0-9]"),
                  F.lit(None).cast("double"))
            .otherwise(number))


def _string(text: Column, raw: Column, name: str) -> Column:
    # The parser also renders numbers, objects and lists as text; those are not strings.
    value = F.try_variant_get(F.try_parse_json(text), f"$['{name}']", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", raw[name])


_FIELD_RULES = {T.TimestampType(): _event_time, T.DoubleType(): _number, T.StringType(): _string}


def decode_fields(df: DataFrame, schema: T.StructType, value_col: str = "value",
                  keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Decode the JSON payload in ``value_col`` into the typed fields of ``schema``.

    ``keep`` names input columns carried alongside the decoded fields.  The
    payload column may be binary (message bytes) or text.
    """
    text = F.col("_payload_text")
    staged = df.select(*keep, payload_text(F.col(value_col)).alias("_payload_text"))
    # The parser reads event times as text first, so that their shape can be checked.
    wire = T.StructType([T.StructField(f.name, T.StringType() if f.dataType == T.TimestampType() else f.dataType)
                         for f in schema])
    enclosed = T.StructType([T.StructField("v", wire), T.StructField("_end", T.IntegerType())])
    whole = staged.select(*keep, "_payload_text", F.from_json(_enclosed(text), enclosed, _STRICT).alias("_whole"))
    parsed = whole.select(*keep, "_payload_text", F.when(F.col("_whole._end") == 1, F.col("_whole.v")).alias("_raw"))
    raw = F.col("_raw")
    return parsed.select(*keep, *(
        _FIELD_RULES.get(f.dataType, lambda text, raw, name: raw[name])(text, raw, f.name).alias(f.name)
        for f in schema))


def decode_sales(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Decode the JSON payload in ``value_col`` into the five typed sale fields."""
    return decode_fields(df, _SALE_SCHEMA, value_col, keep)


def decode_sales_with_outcome(df: DataFrame, value_col: str = "value",
                              keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``decode_sales`` plus ``outcome`` and the payload text ``raw``.

    ``outcome`` is ``null_value``, ``not_object`` (not one complete JSON object),
    ``bad_timestamp`` (an object without a readable event time) or ``readable``.
    The object test only runs for rows without a readable time.
    """
    staged = df.select(*keep, F.col(value_col).isNull().alias("_value_null"),
                       payload_text(F.col(value_col)).alias("raw"))
    decoded = decode_sales(staged, "raw", keep=(*keep, "_value_null", "raw"))
    outcome = (F.when(F.col("_value_null"), F.lit(OUTCOME_NULL_VALUE))
               .when(F.col("transactionTimestamp").isNotNull(), F.lit(OUTCOME_READABLE))
               .when(object_keys(F.col("raw")).isNull(), F.lit(OUTCOME_NOT_OBJECT))
               .otherwise(F.lit(OUTCOME_BAD_TIMESTAMP)))
    return decoded.select(*keep, *SALE_FIELDS, outcome.alias("outcome"), "raw")


def sale_json(ts: Column | str = "transactionTimestamp", shop: Column | str = "shopId",
              product: Column | str = "productId", amount: Column | str = "amount",
              cost: Column | str = "totalCost") -> Column:
    """One compact JSON object of the five sale fields; null fields are left out."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    body = F.struct(c(ts).alias("transactionTimestamp"), c(shop).alias("shopId"),
                    c(product).alias("productId"), c(amount).alias("amount"),
                    c(cost).alias("totalCost"))
    return F.to_json(body, _ENCODE_OPTIONS)
