"""Reproducible uniform draws keyed on row content.

``uniform(seed, name, *keys)`` hashes ``seed:name:key...`` with MD5 and reads
the first 32 bits as a fraction in ``[0, 1)``.  The value depends only on the
seed, the draw name and the row's key, never on partitioning or task order, so
reruns and retries give identical rows.  Different draw names give independent
draws for the fields of one row.  The same expression is easy to state in SQL
engines that have ``md5``, which makes draws checkable outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def uniform(seed: int | str, name: str, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed)), F.lit(name)]
    # A null key is spelled as a marker so that it cannot merge with a neighbour.
    parts += [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u2205")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head / F.lit(_TWO_POW_32)
