"""DataFrame helpers shared by all layers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``. Unlike the output size, this need not be estimated."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def compute_content_digest(df: DataFrame) -> str:
    """Return a short, order-independent checksum of the rows for change detection."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
    ).first()
    return f"{row_count}/{hash_sum}"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    values_by_column = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values_by_column), struct_type)
