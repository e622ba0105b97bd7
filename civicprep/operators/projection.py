"""Projections that reduce the cost of string processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import ColumnOrName, named

# By default, the JSON parser returns null for strings longer than 20 million characters.
_STRICT_PARSE_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}


def select_with_pushdown_barrier(
    df: DataFrame, *kept: ColumnOrName, **computed: Column
) -> DataFrame:
    """Select columns and block predicate pushdown, so that later filters reuse the computed values.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which would split a line or parse a date many times per row. It does not push through
    a generator, and a single-row generator stays inside whole-stage code generation. Apply filters
    that should reach the scan before this call.
    """
    selected_df = df.select(
        *kept, *(column.alias(name) for name, column in computed.items())
    )
    return selected_df.select(F.inline(F.array(F.struct("*"))))


def distinct_text_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct()``, with a smaller shuffle and hash table for rows of many short strings.

    Spark adds eight bytes of overhead per string and pads it to an eight-byte boundary, so the strings
    are shuffled as one JSON array. JSON would alter invalid UTF-8, so rows containing it skip the encoding.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    strings = F.array(*map(named, string_cols))
    is_utf8 = F.is_valid_utf8(F.concat_ws(" ", strings))
    encoded_df = df.withColumns(
        {
            "_json": F.when(is_utf8, F.to_json(strings)),
            "_texts": F.when(~is_utf8, strings),
        }
    )
    decoded_strings = F.coalesce(
        "_texts", F.from_json("_json", "array<string>", _STRICT_PARSE_OPTIONS)
    )
    distinct_df = (
        encoded_df.drop(*string_cols).distinct().withColumn("_texts", decoded_strings)
    )
    distinct_df = distinct_df.withColumns(
        {name: F.get("_texts", i) for i, name in enumerate(string_cols)}
    )
    return distinct_df.select(*map(named, df.columns))


def transform_text_columns(
    df: DataFrame, columns: Sequence[str], transform_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of the string ``columns`` with the result of applying ``transform_fn`` to it.

    The transform runs in a loop over an array. Repeating it per column would make the generated code
    too long for the JVM to compile, and several times slower.
    """
    transformed_df = df.withColumn(
        "_values", F.transform(F.array(*map(named, columns)), transform_fn)
    )
    return transformed_df.withColumns(
        {name: F.get("_values", i) for i, name in enumerate(columns)}
    ).drop("_values")
