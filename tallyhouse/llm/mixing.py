"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order. A document's virtual finish
time is the number of words its source has sent once the document is through,
divided by the source's weight. Sorted by finish time, the queues interleave
in proportion to the weights; the mix ends where the budget is used up. A
source may be read more than once; past that it has nothing left to send, and
its share goes to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import WORD, range_sorted, running_total, shuffle_partitions, stored, table

#: Weights of the sources in code-point order, repeating; the budget as a share of all words; readings of a source.
WEIGHTS = (5, 2, 1)
BUDGET = 1.5
PASSES = 2


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size``, ``weight``, ``target``.

    Targets are proportional to the weights and stop at ``passes`` times the
    source's size; the excess goes to the other sources by weight. So there is
    one level L with target = min(cap, L * weight). Taking the sources with the
    smallest cap / weight as full, one after another, raises the level that is
    left for the others until the last full source is out; L is the highest.
    """
    names = Window.orderBy("source_key")
    place = F.pmod(F.row_number().over(names) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
               .withColumn("cap", F.col("source_size") * passes))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(budget)) - full) / open_weight
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("source_key", "source_size", "weight", "target"))


def queued(docs: DataFrame, **parameters) -> DataFrame:
    """The documents' places in their sources' queues.

    Returns ``doc_id``, ``draw`` (a hash of the whole row), ``size`` (words; 0
    for NULL), ``sent`` (words of the source ahead of it) and the columns of
    ``targets``. A queue is in the order of ``draw``, so reruns agree; a large
    source is summed by ranges, not in one task. A NULL source is a source of
    its own, after all others.
    """
    rows = docs.select(
        "doc_id", F.xxhash64(*docs.columns).alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("source_key"))
    order = ["source_key", "draw"]
    ranged = range_sorted(rows, order, "mixing")
    return running_total(ranged, order, F.col("size"), "sent", by=("source_key",)).join(targets(ranged, **parameters), "source_key")


def finish(reading: int) -> Column:
    """Virtual finish time of a document in one reading of its source (0 is the first)."""
    return (F.col("source_size") * reading + F.col("sent") + F.col("size")) / F.col("weight")


def taken(queue: DataFrame, budget: float = BUDGET, passes: int = PASSES) -> list[Column]:
    """Words that the mix takes from a document in each reading of its source, as columns over ``queue``.

    All readings of all documents are sorted by finish time and summed up; the
    mix ends with the one that uses up the budget, which may be read in part.
    """
    total = (queue.agg(F.sum("size")).first()[0] or 0)
    order = ["finish", "draw"]
    entries = queue.where("size > 0").select("size", "draw", F.explode(F.array(*map(finish, range(passes)))).alias("finish"))
    sorted_out = running_total(range_sorted(entries, order, "mix-order"), order, F.col("size"), "before")
    last = sorted_out.where(F.col("before") < int(total * budget)).agg(F.max(F.struct(*order, "before")).alias("last")).first().last
    if last is None:
        return [F.lit(0).cast("long")] * passes
    end = F.struct(F.lit(last.finish).alias("finish"), F.lit(last.draw).alias("draw"))

    def words(reading: int) -> Column:
        place = F.struct(finish(reading).alias("finish"), F.col("draw"))
        in_part = F.least("size", F.lit(int(total * budget) - last.before))
        return F.when(place < end, F.col("size")).when(place == end, in_part).otherwise(0).cast("long")

    return list(map(words, range(passes)))


def mixed(docs: DataFrame, budget: float = BUDGET, passes: int = PASSES, **parameters) -> DataFrame:
    """The mix as rows of ``docs`` in the order of their virtual finish times.

    A document that the mix reads twice occurs twice. The one that is under way
    when the budget ends is in if at least half of it was read. Documents
    without words are not in the mix.
    """
    places = stored(queued(docs, budget=budget, passes=passes, **parameters), "mix")
    readings = F.array(*[F.struct(finish(n).alias("finish"), words.alias("words")) for n, words in enumerate(taken(places, budget, passes))])
    queue = places.select("draw", "size", F.explode(readings).alias("reading")).where(
        "size > 0 and reading.words * 2 >= size").select("draw", "reading.finish")
    rows = docs.select(F.xxhash64(*docs.columns).alias("draw"), F.struct("*").alias("document"))
    if not places.groupBy("draw").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["draw"])  # the queue has a place for each repeated row
    order = ["finish", "draw"]
    mix = rows.join(queue, "draw").repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
    return mix.sortWithinPartitions(*order).select("document.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    rows = stored(queued(table(spark, folder, "documents").select("doc_id", "text", "source")), "mix")
    return rows.select("doc_id", "size", "source_size", "target", sum(taken(rows), F.lit(0).cast("long")).alias("taken"))
