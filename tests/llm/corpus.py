"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        ("ta", "mer", "lo", "sin", "qué", "du", "ver", "an"), repeat=3
    )
]
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO\tthree",
    "one two three",
    "École İstanbul ΟΔΟΣ ǅ e\u0301 \u0301 ﬁn ß",
    "école İstanbul ΟΔΟΣ ǅ e\u0301 \u0301 ﬁn ß",
    "no\u00a0break \u00a0 \u2003wide\u3000 \x1c!\x1f \x85\n next\u2028  line\u1680  x\u205f  y\u180e  z",
    "😀😀 a😀b 𝒳 漢字かな Привет, мир \x00 nul\x00l",
    "it's we'll I'M 'd '' 12345 3.14 a.b, c.., e.g. <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "\n\nfirst\n\n\nsecond  \n  third   ",
    "a" * 3000 + " " + "qzxjv" * 400,
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "size row digest lot origin queued served epoch count spans ids kept n_words shingles other_id component_id "
    "rank score shard vector head body turns grade start part a.b"
).split()


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Sample ``count`` words from the vocabulary with replacement."""
    return rng.choices(VOCABULARY, k=count)


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2)
        )
    return words


def make_edge_case_rows() -> list[tuple]:
    """Build typical, edge-case and very long documents, with null IDs and sources, duplicates and an ID collision."""
    rng = random.Random(0)
    lengths = [rng.randrange(5, 120) for _ in range(40)] + [60_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_random_words(rng, length)) for length in lengths),
    ]
    rows = [
        (7 * i - 30, text, rng.choice(("a", "B", "é", None)))
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        rows[20],
        rows[20],
        (rows[21][0], texts[22], "a"),
        (None, texts[23], None),
        (None, None, None),
    ]
    return rng.sample(rows, len(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, using a map type because Spark cannot hash or compare maps."""
    return df.withColumns(
        {
            name: F.create_map(F.lit("extra"), F.lit(name))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), DOCUMENT_SCHEMA)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return documents(spark, ((doc_id, text, None) for doc_id, text in enumerate(texts)))
