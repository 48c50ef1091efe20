"""Writing job results as stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing what a previous run stored, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Used where several branches of a plan need the same expensive input
    (decoded messages): they then read narrow Parquet instead of each
    re-parsing the source, and lineage is cut at this point.

    ``narrow`` rows, such as numbers and labels, are dealt evenly to one file for each
    core.  One for each shuffle partition would hold next to nothing, and Hadoop may start
    a process for every new file, beside the executor's own memory.
    """
    from tillflow.session import run_folder
    path = f"{run_folder(df.sparkSession, name)}/data"
    if narrow:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
