"""Encode categorical strings as integer codes."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.frames import compute_content_digest
from civicprep.functions.text import ColumnOrName, collection_literal, trim
from civicprep.operators.joins import join_lookup

# Spark scans map literals linearly, so a join is faster for larger lookup tables.
MAX_INLINE_CODES = 128


@dataclass(frozen=True)
class CodeTable:
    """A mapping from lowercase strings to codes, with a default code for unmatched or missing values."""

    codes: Mapping[str, int]
    default: int | None
    trimmed: bool = True

    def code(self, value: ColumnOrName) -> Column:
        """Look up the code for a value."""
        code_map = collection_literal(dict(self.codes), "map<string, int>")
        lookup_key = F.lower(trim(value) if self.trimmed else value)
        return F.coalesce(F.try_element_at(code_map, lookup_key), F.lit(self.default))

    def encode(self, df: DataFrame, column: str, into: str | None = None) -> DataFrame:
        """Encode ``column``, writing the codes to ``into`` if given and replacing ``column`` otherwise."""
        return df.withColumn(into or column, self.code(column))

    def digest(self) -> str:
        """Return a fingerprint that changes whenever any code changes."""
        content = sorted(map(repr, self.codes.items())), self.default, self.trimmed
        return hashlib.sha256(repr(content).encode()).hexdigest()


@dataclass(frozen=True)
class JoinedCodeTable:
    """A code table too large to inline in a query plan. Each row holds a unique lowercase string and its code."""

    entries: DataFrame
    default: int | None

    def encode(self, df: DataFrame, column: str, into: str | None = None) -> DataFrame:
        """Encode ``column``, writing the codes to ``into`` if given and replacing ``column`` otherwise."""
        joined = join_lookup(
            df.withColumn("_text", F.lower(trim(column))),
            self.entries.toDF("_text", "_code"),
            ["_text"],
        )
        return joined.withColumn(
            into or column, F.coalesce("_code", F.lit(self.default))
        ).drop("_text", "_code")

    def digest(self) -> str:
        """Return a fingerprint that changes whenever any code changes."""
        return f"{compute_content_digest(self.entries)}/{self.default}"


Codes = CodeTable | JoinedCodeTable


def load_codes(entries: DataFrame, default: int) -> Codes:
    """Build a code table from (string, code) rows. Small tables are inlined as an expression to avoid a join."""
    first_rows = entries.take(MAX_INLINE_CODES + 1)
    if len(first_rows) > MAX_INLINE_CODES:
        return JoinedCodeTable(entries, default)
    return CodeTable(dict(first_rows), default)
