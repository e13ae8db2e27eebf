"""Mixing document sources to target weights by a temperature.

A source with share p of all tokens gets a weight in proportion to p ** t. An exponent
of 1 keeps the natural mixture; lower ones favour small sources, which then repeat.
The weights are realised in blocks: each source's documents fall into hash buckets, the
buckets are put in a random order anew for every repetition, and each block takes the
buckets that fill the source's part of its budget. Only the table of buckets is ordered,
never the documents, so whole rows are not shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.sources.snapshots import scratch_root

#: Buckets of each source: a repetition that is not whole ends between two of them.
BUCKETS = 256

#: A larger plan is joined by a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Temperature:
    """The chosen exponent, and what turns a source's share into its repetitions."""

    exponent: float
    scale: float

    def repeats(self, share: Column) -> Column:
        return F.lit(self.scale) * F.pow(share, F.lit(self.exponent - 1))


def word_count(text: str = "text") -> Column:
    """Words of a text, and one for its end."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")) + 1


def choose_temperature(shares: DataFrame, evenness: float, max_repeats: float, budget: float | None = None) -> Temperature:
    """The exponent nearest to 1 that meets the targets; ``shares`` has one ``share`` per source.

    ``evenness`` is the least entropy of the weights, as a part of that of equal weights.
    ``max_repeats`` bounds how often any document is used and comes first where both
    can't be met. ``budget`` is the size of the mixture as a multiple of the input; without
    one it is the smallest that uses every document. The search interval is cut into
    sections, all tried in one small aggregation, until it is narrow.
    """
    ends = shares.agg(F.min("share"), F.max("share"), F.count("share")).first()
    least, most, sources = ends
    if not sources:
        return Temperature(1.0, 1.0)
    if max_repeats < (budget or 1):
        raise ValueError(f"a mixture of {budget or 1} times the input repeats documents more than {max_repeats} times")

    def measure(exponents: list[float]) -> list[tuple[float, float]]:
        """Entropy and sum of the powers for each exponent."""
        powers = [F.pow("share", F.lit(t)) for t in exponents]
        row = shares.agg(*(F.sum(p) for p in powers), *(F.sum(p * F.log("share")) for p in powers)).first()
        half = len(exponents)
        return [((row[half + i] * -t) / row[i] + math.log(row[i]), row[i]) for i, t in enumerate(exponents)]

    def scale(exponent: float, total: float) -> float:
        return most ** (1 - exponent) if budget is None else budget / total

    def wanted(exponent: float, entropy: float, total: float) -> bool:
        """Whether a lower exponent is called for and allowed."""
        return entropy < evenness * math.log(sources) and scale(exponent, total) * least ** (exponent - 1) < max_repeats

    low, high, sections = 0.0, 1.0, 16
    for _ in range(5):
        tried = [high - (high - low) * i / sections for i in range(sections + 1)]
        flags = [wanted(t, *m) for t, m in zip(tried, measure(tried), strict=True)]
        met = flags.index(False) if False in flags else sections
        low, high = tried[met], tried[max(met - 1, 0)]
    chosen = high  # the side on which documents repeat no more than allowed
    return Temperature(chosen, scale(chosen, measure([chosen])[0][1]))


def mix_sources(
    docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text", tokens: Column | None = None,
    evenness: float = 0.9, max_repeats: float = 2.0, budget: float | None = None, blocks: int = 64, seed: int = 0,
) -> DataFrame:
    """``docs`` as a mixture: every use of a document is a row with all its columns.

    Adds ``mix_copy`` (from 0), ``mix_block`` (from 0) and ``mix_rank``; reading by block
    and rank gives each source its weight in every block. Columns with these names are
    replaced. ``tokens`` counts a document's tokens, by default its words and end.
    See :func:`choose_temperature` for the targets. Without ``budget`` no document is left
    out. A null source is a source of its own; repeated rows are used as often as they
    occur; an empty table gives an empty mixture.
    """
    scratch_root(docs.sparkSession)
    added = ["mix_copy", "mix_block", "mix_rank"]
    docs = docs.drop(*added)
    bucket = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(BUCKETS))
    sums = (
        docs.groupBy(F.col(source).alias("from"), bucket.alias("bucket"))
        .agg(F.sum(word_count(text) if tokens is None else tokens).alias("tokens")).checkpoint()
    )
    totals = sums.groupBy("from").agg(F.sum("tokens").alias("all"))
    whole = totals.agg(F.sum("all")).first()[0] or 1
    shares = totals.withColumn("share", F.col("all") / F.lit(whole)).where("share > 0").checkpoint()
    temperature = choose_temperature(shares, evenness, max_repeats, budget)

    repeats = shares.withColumn("repeats", temperature.repeats(F.col("share"))).withColumnRenamed("from", "of")
    shuffled = Window.partitionBy("from", "mix_copy").orderBy(F.xxhash64("bucket", "mix_copy", F.lit(seed)), "bucket")
    plan = (
        sums.join(repeats, F.col("from").eqNullSafe(F.col("of")))
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("repeats") - 1e-9) - 1, F.lit(0)).cast("int"))))
        .withColumn("before", (F.sum("tokens").over(shuffled) - F.col("tokens")) / F.col("all") + F.col("mix_copy"))
        .where("before < repeats")
        .select("from", "bucket", "mix_copy", F.least(F.floor(F.col("before") / F.col("repeats") * blocks), F.lit(blocks - 1)).cast("int").alias("mix_block"))
        .checkpoint()
    )
    if plan.count() <= MAX_BROADCAST_ROWS:
        plan = F.broadcast(plan)
    return docs.join(plan, docs[source].eqNullSafe(plan["from"]) & (bucket == plan["bucket"])).select(
        *(docs[c] for c in docs.columns), "mix_copy", "mix_block", F.xxhash64(F.lit(seed + 1), docs[doc_id], docs[text], "mix_copy").alias("mix_rank")
    )
