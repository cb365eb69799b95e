"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def prevent_recomputation(rows: DataFrame, *columns: str) -> DataFrame:
    """Ensure that the expensive ``columns`` are evaluated only once per row.

    Spark inlines a column's expression into every filter that references it, so a parse would be
    repeated for each filter. Expressions are not inlined across a generator, so a single-element
    explode acts as an optimization barrier.
    """
    exploded = rows.withColumn("_computed", F.explode(F.array(F.struct(*columns))))
    return exploded.withColumns(
        {name: F.col("_computed")[name] for name in columns}
    ).drop("_computed")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
