"""DataFrame helpers shared by the corpus operators.

Operators pack the input columns into a single ``row`` struct to avoid name collisions with their intermediate
columns. An output column replaces an input column of the same name.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.session import default_settings, materialize, create_scratch_dir


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_row(
    packed: DataFrame, output_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``output_cols``, replacing columns of the same name in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (output_cols or {}).items()
    }
    return packed.select(*columns.values())


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies and sorts documents: the id (nulls last), then a text hash for duplicate ids."""
    doc_id = column(id_col)
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(column(text_col)).alias("hash"),
    )


def with_running_total(
    df: DataFrame, order_by: list[Column], value: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` over a unique ordering. Each task handles only one range partition."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range_no").agg(F.sum(value).alias("total"))
    # One row per shuffle partition, regardless of input size.
    offsets = totals.select(
        "range_no",
        (F.sum("total").over(Window.orderBy("range_no")) - F.col("total")).alias(name),
    )
    local_sum = (
        F.sum(value).over(Window.partitionBy("range_no").orderBy(*order_by)) - value
    )
    return (
        partitioned.join(F.broadcast(offsets), "range_no")
        .withColumn(name, F.col(name) + local_sum)
        .drop("range_no")
    )


class Workspace(AbstractContextManager):
    """A scratch directory on shared storage for an operator's intermediate tables, deleted on exit.

    Any data needed after the ``with`` block must be persisted elsewhere before it ends.
    """

    # A stored step is never recomputed from its shuffle files, so they can be cleaned up immediately.
    SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = Folder(spark, create_scratch_dir(spark, label))
        self._steps = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back to truncate its lineage."""
        spark = self._folder.spark
        self._steps += 1
        path = f"{self._folder.path}/step-{self._steps}"
        with default_settings(spark, self.SETTINGS):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_: object) -> None:
        self._folder.remove()
