"""Mix sources to target weights without sorting the documents.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled by
hashing the seed, id and text (the ``ticket`` column): documents below a threshold get an extra copy.
The threshold comes from a histogram of word counts by source and hash prefix. Only the bucket in
which the budget runs out is refined, ten bits at a time, until it contains a single hash value.

Thresholds for multiple budgets are computed together. A larger budget never yields fewer copies of
a document than a smaller one, so a trial run's mix is a subset of the full run's.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from saleslens.llm.corpus import doc_id, pack_rows, materialize_compacted, text
from saleslens.operators.joins import LookupTable, join_lookup, null_safe_join
from saleslens.operators.ordered import with_row_number
from saleslens.workspace import pin

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Assign weights by source name, defaulting to ``others`` for unlisted and null sources."""
    map_args = [
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    ]
    source_weight = try_element_at(
        create_map(*map_args).cast("map<string, double>"), "source"
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(source_weight, lit(others))
    )


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [isnull("source"), "source"], "place")
        weight = lit([float(w) for w in weights])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


class CorpusMixer:
    """Plan how many copies of each document to sample for one or more budgets.

    A budget is a fraction of the corpus word count, with words split on ASCII whitespace. It is
    allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources by weight. A source's sampled word count is
    within half a document of its target.

    A null source is treated as its own source, null text has no words, and null ids are hashed like
    any other. Rows with the same id and text share a hash, so they are sampled as one long document.
    An empty corpus produces an empty mix.

    ``plan`` has one row per budget and source, with its ``target``, ``epochs`` and ``threshold``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._docs = docs
        self._seed = seed
        self._budgets = sorted(set(map(float, budgets)))
        word_count = regexp_count(text(), lit(_WORD_PATTERN)).cast("long").alias("size")
        self._sizes = materialize_compacted(
            docs.select(doc_id(), word_count, *self._keys()), "document-sizes"
        )
        sources = pin(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weighted = pin(weighting(sources))
        targets = [
            _compute_source_targets(weighted, budget, max_epochs)
            for budget in self._budgets
        ]
        self.plan = pin(_with_thresholds(reduce(DataFrame.union, targets), self._sizes))

    def report(self, budget: float | None = None) -> DataFrame:
        """Return each input row's ``size``, ``copies`` and sampled word count (``taken``)."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "copies",
        ]
        return self._with_copies(self._sizes, budget).select(columns)

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all input columns."""
        with_copies = self._with_copies(pack_rows(self._docs, *self._keys()), budget)
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _keys(self) -> list[Column]:
        doc_hash = xxhash64(lit(self._seed), doc_id(), text())
        sample_hash = shiftrightunsigned(doc_hash, 64 - _SAMPLE_HASH_BITS)
        return [
            col("source").cast("string").alias("source"),
            sample_hash.alias("ticket"),
        ]

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        """Join the plan for ``budget`` (the largest by default) and add a ``copies`` column."""
        budget = self._budgets[-1] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(f"the mix was planned for the budgets {self._budgets}")
        plan = LookupTable(self.plan.filter(col("budget") == budget), ["source"])
        extra_copy = (col("ticket") < col("threshold")).cast("int")
        return plan.join(df).withColumn("copies", col("epochs") + extra_copy)


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and remaining words (``rest``)."""
    size = col("source_size")
    weight = col("weight")
    cap = size * max_epochs
    word_budget, total_weight = sources.agg(F.sum(size) * budget, F.sum(weight)).first()
    allocation = weight * word_budget / total_weight if total_weight else lit(0.0)
    prev_n_capped = 0
    while True:
        is_capped = allocation > cap
        n_capped, capped_words, total_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not total_weight:
            break
        allocation = weight * (word_budget - capped_words) / total_weight
        prev_n_capped = n_capped

    target = least(allocation, cap.cast("double"))
    epochs = zeroifnull(floor(try_divide(target, size))).cast("int")
    target_cols = {"target": target, "epochs": epochs, "rest": target - epochs * size}
    return sources.withColumns({"budget": lit(budget), **target_cols})


def _with_thresholds(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that brings each source's sampled words closest to ``rest``."""
    keys = ["budget", "source"]
    remainder = col("rest")
    words = col("words")
    preceding_words = (
        F.sum(words).over(Window.partitionBy(*keys).orderBy("cell")) - words
    )
    has_single_hash = col("lowest") == col("highest")
    threshold = (col("lowest") + (2 * remainder >= words).cast("long")).alias(
        "threshold"
    )

    candidates = doc_sizes.filter(col("size") > 0).drop("doc_id")
    unresolved = targets.filter(remainder > 0).select(
        *keys, "rest", lit(0).alias("bucket")
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        hash_prefix = shiftright("ticket", shift)
        histogram = (
            candidates.groupBy("source", hash_prefix.alias("cell"))
            .agg(
                F.sum("size").alias("words"),
                F.min("ticket").alias("lowest"),
                F.max("ticket").alias("highest"),
            )
            .withColumn("bucket", shiftright("cell", _BUCKET_BITS))
        )
        bins = null_safe_join(histogram, unresolved, ["source", "bucket"], "inner")
        boundary = pin(
            bins.withColumn("rest", remainder - preceding_words).filter(
                (remainder > 0) & (remainder <= words)
            )
        )
        resolved.append(boundary.filter(has_single_hash).select(*keys, threshold))
        unresolved = boundary.filter(~has_single_hash).select(
            *keys, "rest", col("cell").alias("bucket")
        )
        if not unresolved.count():
            break
        buckets = unresolved.select("source", "bucket").distinct()
        candidates = pin(
            join_lookup(
                candidates.withColumn("bucket", hash_prefix),
                buckets,
                buckets.columns,
                "semi",
            )
        )

    plan = null_safe_join(targets, reduce(DataFrame.union, resolved), keys)
    return plan.withColumn("threshold", zeroifnull("threshold")).drop("rest")
