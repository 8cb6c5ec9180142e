"""Reading and writing an external SQL warehouse over JDBC.

Reads are split into parallel range scans on a numeric column, so a large
table does not arrive through one connection. Any JDBC URL works; an embedded
in-process database (for example ``jdbc:derby:memory:<name>;create=true``)
needs no server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists", batch_size: int = 10000) -> None:
    """Write ``df`` as ``table``; each task inserts its partition in batches."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).mode(mode).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into
    ``num_partitions`` range scans between the column's bounds."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is None:
        return reader.load()
    # The bounds come from one aggregate query run by the database itself.
    quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(partition_column)
    bounds_sql = f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}"
    lo_hi = spark.read.format("jdbc").option("url", url).option("query", bounds_sql).load().first()
    if lo_hi is None or lo_hi[0] is None:
        return reader.load()
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", int(lo_hi[0]))
        .option("upperBound", int(lo_hi[1]) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def jdbc_roundtrip(df: DataFrame, url: str, table: str, partition_column: str | None = None) -> DataFrame:
    """Write ``df`` to ``table`` over JDBC and read it back."""
    write_jdbc(df, url, table)
    return read_jdbc(df.sparkSession, url, table, partition_column)
