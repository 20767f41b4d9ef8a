"""Reading the corpus and keeping intermediate tables, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.session import new_run_dir, table_path

# A word is a run of characters other than space, tab and the ASCII line breaks.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "labels"))


def whole_text(text: str = "text") -> Column:
    """The text, a missing one as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so other letters keep their exact code points."""
    return F.translate(text, UPPER, UPPER.lower())


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage in a way that survives lost executors, computes a
    table used several times only once, and lets Spark plan joins from its
    real size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows, those whose doc_id has the lowest hash.

    A limit on the hash, set from the number of rows, leaves hardly more than
    ``most`` rows in all partitions together before they are gathered.
    """
    order, count = F.xxhash64("doc_id"), rows.count()
    if count > most:
        share = min(1.0, (most + 6 * most**0.5 + 10) / count)
        rows = rows.where(order <= int(share * (2**64 - 1)) - 2**63)
    return rows.orderBy(order, "doc_id").limit(most)


class Workspace:
    """Tables a job writes on its way and removes once later ones stand in for them."""

    SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job = spark, job
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def stored(self, df: DataFrame) -> DataFrame:
        """Like ``stored``; the write's shuffle files go too, as nothing reads them again."""
        path, before = new_run_dir(self.spark, self.job), self.spark.conf.get(self.SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(self.SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(self.SHUFFLE_CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = table, path
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete the folders that this workspace wrote for ``tables``."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table))[1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """Write ``docs`` as (row, doc), so that each row has a number of its own.

    A doc_id may be missing or repeated; the numbers never are. They are
    written, so they stay the same however often the table is read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), job)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of a numbered table without those whose row is in ``dropped``."""
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")
