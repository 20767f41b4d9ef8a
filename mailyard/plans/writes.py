"""Writing job outputs so that a restart never leaves a second copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system, so any store that Spark reaches works."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    hadoop_path, fs = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_parts(df: DataFrame, path: str, by: str = "part") -> None:
    """Write rows, replacing just the partitions that they belong to."""
    writer = df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(path)


def batch_before(spark: SparkSession, path: str, batch: int) -> DataFrame | None:
    """The newest partition ``batch=<number>`` earlier than ``batch``, if there is one."""
    numbers = [int(name.split("=")[1]) for name in folder_names(spark, path) if name.startswith("batch=")]
    earlier = [n for n in numbers if n < batch]
    return spark.read.parquet(f"{path}/batch={max(earlier)}") if earlier else None
