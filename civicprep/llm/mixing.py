"""Mix sources to target weights using weighted fair queueing.

Each source's documents are shuffled and queued once per allowed epoch. A copy's virtual finish time is its
source's cumulative word count, including that copy, divided by the source's target. All copies are range-sorted
by finish time and truncated at the word budget. Every prefix of the mix therefore has the target proportions, and
no document is repeated before the rest of its source has been used. Both sorts move only keys and sizes, not text,
and a large source is distributed across many tasks.

A null source is treated as a regular source and sorts last. Null text has no words, and documents without words
are never selected. Every row counts as a document, even when ids or entire rows are duplicated. The shuffle order
is a hash of ``seed``, id and text, so it is deterministic. Empty input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.llm.expressions import null_to_empty, words
from civicprep.llm.rows import row_digest
from civicprep.operators.joins import join_lookup
from civicprep.operators.ordered_groups import with_sort_rank, with_sorted_total
from civicprep.sources.folders import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's rank, size and target, plus the budget. Any excess over a source's cap is redistributed."""
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_sort_rank(
        source_sizes.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        "source_rank",
    )
    sources = materialize(ranked.drop("unnamed"))
    weight = F.lit([float(value) for value in weights])[
        ((F.col("source_rank") - 1) % len(weights)).cast("int")
    ]
    cap = F.col("source_size") * max_epochs

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.nvl(F.sum(F.when(condition, amount)), F.lit(0))

    # Increase the words per unit of weight until the set of capped sources converges.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        aggregates = (
            sum_if(F.col("source_size"), F.lit(True)),
            F.count_if(is_capped),
            sum_if(cap, is_capped),
            sum_if(weight, ~is_capped),
        )
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            *aggregates
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return (
                sources.withColumn(
                    "target", F.least(cap.cast("double"), weight * words_per_weight)
                ),
                total_words * budget_share,
            )
        words_per_weight = max(
            words_per_weight,
            (total_words * budget_share - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


@dataclass(frozen=True)
class Mix:
    """A sampling plan: the document copies selected for a mix, and their order."""

    _docs: DataFrame
    _queued: DataFrame
    _taken: DataFrame
    _budget: float

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: Sequence[float] = WEIGHTS,
        budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of ``budget_share`` times the total word count, using each source at most ``max_epochs`` times.

        ``weights`` must be positive and are assigned to sources in code point order, cycling if necessary.
        """
        if min(weights) <= 0 or max_epochs < 1:
            raise ValueError("Weights and the number of epochs must be positive")
        word_count = F.size(words(null_to_empty("text"))).cast("bigint").alias("size")
        shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                word_count,
                shuffle_key,
                row_digest(docs).alias("digest"),
            )
        )
        targets, budget = _compute_source_targets(
            doc_sizes, weights, budget_share, max_epochs
        )

        # The last sort key is only a salt to spread duplicate rows, whose relative order does not matter.
        with_targets = join_lookup(doc_sizes, targets, ["source"]).withColumn(
            "origin", F.spark_partition_id()
        )
        sort_keys = ["lot", "digest", "origin"]
        queued = materialize(
            with_sorted_total(
                with_targets, sort_keys, "queued", F.col("size"), ["source_rank"]
            )
        )

        epoch = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        finish_time = F.try_divide(
            F.col("epoch") * F.col("source_size") + F.col("queued"), "target"
        ).alias("finish")
        copies = queued.where(F.col("size") > 0).withColumn("epoch", epoch)
        copies = copies.select(
            finish_time, "source_rank", "epoch", "queued", "size", "digest"
        )
        scheduled = with_sorted_total(
            copies,
            ["finish", "source_rank", "epoch", "queued"],
            "served",
            F.col("size"),
        )
        return cls(
            docs,
            queued,
            materialize(scheduled.where(F.col("served") <= budget)),
            budget,
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        join_keys = ["source_rank", "queued", "size"]
        selected_words = self._taken.groupBy(*join_keys).agg(
            F.sum("size").alias("taken")
        )
        doc_stats = self._queued.join(selected_words, join_keys, "left").fillna(
            {"taken": 0}
        )
        return doc_stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the full input row for each selected copy, in mix order.

        Partitioning by cumulative word count roughly balances words across partitions without sampling range bounds.
        """
        rows = self._docs.select(
            row_digest(self._docs).alias("digest"), F.struct("*").alias("row")
        )
        # Deduplicate rows to avoid join fan-out. Checking the materialized digests for duplicates avoids a text shuffle.
        if (
            not self._queued.groupBy("digest")
            .count()
            .where(F.col("count") > 1)
            .isEmpty()
        ):
            rows = rows.dropDuplicates(["digest"])
        selected_rows = join_lookup(
            self._taken.select("digest", "served"), rows, ["digest"], "inner"
        )
        n_partitions = int(
            self._docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = ((F.col("served") - 1) / (self._budget + 1) * n_partitions).cast(
            "int"
        )
        return (
            selected_rows.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("served")
            .select("row.*")
        )
