"""Mix the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import saved

# One draw has at most this mean; a higher rate is a sum of draws, which is Poisson again.
DRAW_MEAN = 8
# More events than this have a chance below the resolution of a double.
DRAW_MOST = 48
# Rates of up to this many sources are sent to every task; with more, documents are joined by source.
BROADCAST_SOURCES = 100_000
SALTS = 32


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7,
                 size: float = 1.0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often each source's documents must appear for the source to reach its weight.

    A source's share is measured in characters, plus one per document. Its target is its
    weight among ``weights`` (sources not named get none), or else its share to the power
    ``exponent``, which lifts small sources. The mix is ``size`` times as large as the
    corpus. Returns one row (source, share, target, rate) per source; null is a source.
    """
    chars = F.coalesce(F.length(text_column), F.lit(0)).cast("double") + 1
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(chars).alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(exponent))
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight)).otherwise(wanted)
    sizes = saved(sizes.withColumn("wanted", wanted), "sources")
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("wanted").alias("all_wanted"))
    share = F.col("chars") / F.col("all_chars")
    target = F.coalesce(F.try_divide("wanted", "all_wanted"), F.lit(0.0))
    return (sizes.join(F.broadcast(total))  # one row
            .select("source", share.alias("share"), target.alias("target"), (size * target / share).alias("rate")))


def chances_up_to(mean: Column) -> Column:
    """The Poisson chances of at most 0, 1, 2, ... events, as an array."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(DRAW_MOST)),
        F.struct(F.exp(-mean).alias("last"), F.array(F.exp(-mean)).alias("upto")),
        lambda made, k: F.struct(
            (made["last"] * mean / k).alias("last"),
            F.concat(made["upto"], F.array(F.element_at(made["upto"], -1) + made["last"] * mean / k)).alias("upto")),
        lambda made: made["upto"])


def poisson_count(draws: Column, upto: Column, *keys: Column) -> Column:
    """The sum of ``draws`` Poisson numbers that depend on nothing but the keys.

    Each is the inverse of the distribution ``upto`` at a uniform number made from a hash.
    """
    def draw(k: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(*keys, k), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(upto, lambda chance: chance <= uniform))

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda count, k: count + draw(k))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7,
                size: float = 1.0, seed: int = 42, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text") -> DataFrame:
    """Repeat or leave out documents so that each source reaches its weight, in random order.

    ``weights``, ``exponent`` and ``size`` are those of ``source_rates``. Each document appears
    a Poisson number of times whose mean is its source's rate. The number depends only on
    ``seed`` and the id, so a rerun gives the same mix, and repeated rows repeat alike. Returns
    the columns of ``docs`` with ``copy`` (from 1; a column of that name is replaced). Rows go to
    partitions by a hash and are sorted by it there, so every partition is a random sample.
    Null sources count as a source of their own, null texts as empty ones.
    """
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1)).cast("int")
    rates = source_rates(docs, weights, exponent, size, source_column, text_column)
    rates = saved(rates.select("source", "rate", draws.alias("draws"))
                  .select("source", "draws", chances_up_to(F.col("rate") / F.col("draws")).alias("upto")), "rates")
    rows = docs.drop("copy").select(
        F.struct("*").alias("doc"), F.col(source_column).alias("of"), F.col(id_column).alias("id"))
    same = F.col("of").eqNullSafe(F.col("source"))
    if rates.count() <= BROADCAST_SOURCES:
        joined = rows.join(F.broadcast(rates), same)
    else:  # a large source is spread over salts
        rates = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.join(rates, same & (F.pmod(F.hash("id"), F.lit(SALTS)) == F.col("salt")))
    copies = poisson_count(F.col("draws"), F.col("upto"), F.lit(seed), F.col("id"))
    place = F.xxhash64(F.lit(seed), "id", "copy")
    return (joined.select("doc", "id", copies.alias("copies")).where("copies > 0")
            .select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("doc.*", "copy"))
