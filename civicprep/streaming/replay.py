"""Replay a stored table through an incremental job as a series of deliveries, as in a backfill."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicprep.frames import get_source_size_bytes
from civicprep.sources import folders
from civicprep.streaming.inbox import limit_shuffle_partitions

NUM_DELIVERIES = 3

# A replay's total input size is known up front, so the shuffle partition count is derived from it.
_BYTES_PER_PARTITION = 2 << 20
_MIN_PARTITIONS = 4


def assign_delivery_number(
    df: DataFrame, arrival_order: Column, num_deliveries: int
) -> Column:
    """Bucket rows into deliveries of roughly equal size, numbered from 0, by the numeric ``arrival_order``."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = (
        df.agg(F.percentile_approx(arrival_order, quantiles, accuracy=100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        ((arrival_order > bound).cast("int") for bound in bounds or ()), F.lit(0)
    )


def replay(
    df: DataFrame, delivery_number: Column, start: Callable[[str], StreamingQuery]
) -> None:
    """Start a stream on a new inbox, feed it ``df`` one delivery at a time, then stop it."""
    spark = df.sparkSession
    staging_path = folders.create_scratch_prefix(spark, "held")
    inbox = folders.create_scratch_folder(spark, "inbox")
    df.withColumn("delivery", delivery_number).write.parquet(
        staging_path, partitionBy="delivery"
    )
    deliveries = sorted(
        int(name.removeprefix("delivery="))
        for name in folders.list_names(spark, staging_path, "delivery=")
    )
    if not deliveries:
        df.limit(0).write.parquet(f"{staging_path}/delivery=0")
    with limit_shuffle_partitions(
        spark, max(_MIN_PARTITIONS, get_source_size_bytes(df) // _BYTES_PER_PARTITION)
    ):
        query = start(inbox)
    try:
        for delivery in deliveries or [0]:
            folders.move(
                spark,
                f"{staging_path}/delivery={delivery}",
                f"{inbox}/delivery-{delivery}",
            )
            query.processAllAvailable()
    finally:
        query.stop()
