"""Full-row hashing that supports arbitrary column names and does not require unique ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import named


def row_digest(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns of ``df``. Equal rows hash equally, and collisions are negligible."""
    digests = (
        F.nvl(F.sha2(named(name).cast("string"), 256), F.lit("null"))
        for name in df.columns
    )
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", *digests), 256), 1, 32))
