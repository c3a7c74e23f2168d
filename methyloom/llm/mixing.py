"""Mix the sources of a corpus to target weights.

Each source gets a word budget.  Whole passes over the source come first; what
is left of the budget is filled with documents drawn by weighted sampling
without replacement (Efraimidis and Spirakis): document i gets the key
-ln(u_i) / w_i, where u_i is uniform and w_i its quality weight, and documents
are taken in order of their keys until the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from methyloom.llm.tables import written
from methyloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
KEY_RANGES = 4096


def source_targets(sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target``: the words to take from each source.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    All sources together get ``share`` times their total size, divided by
    weight.  No source gets more than ``max_epochs`` times its size; the excess
    goes to the others by weight until no target is above its limit.

    With the sources in order of limit / weight, the first ones are those at
    their limit, so one running sum finds the level at which the rest share.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sources
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_level", (F.sum("source_size").over(everything) * F.lit(float(share))
                               - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("_open", F.when(F.col("_level") * F.col("weight") < F.col("_limit"), F.col("_level")))
        .withColumn("_level", F.max("_open").over(everything))
        .withColumn("target", F.when(F.col("_open").isNull(), F.col("_limit")).otherwise(F.col("_level") * F.col("weight")))
        .drop("_limit", "_level", "_open")
    )


def take_words(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Words that the mix takes from each document.

    ``docs``: id, source, size, quality (a weight above 0; null counts as 1).
    ``targets``: source, source_size, target.  Returns id, source, size,
    source_size, target and ``taken``, a multiple of ``size``.

    The running sum over a source is split by ranges of the key: ranges are
    summed first, then each is summed within itself.  No task therefore holds
    a whole source, however large it is.

    The document at the end of the budget is taken if that brings the total
    nearer to the target.  Equal ids get equal keys, so repeated rows stand
    together; a null id is an id like any other.  Empty documents take nothing.
    """
    uniform = (F.xxhash64("id", F.lit(seed)).bitwiseAND(F.lit(2**53 - 1)) + 0.5) / float(2**53)
    weight = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    keyed = (docs.select("id", "source", "size", (-F.log(uniform) / weight).alias("key"))
             .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "range", "before", "source_size", "target")
    )
    ranges = written(ranges, "mix-ranges").alias("r")
    within = Window.partitionBy("k.source", "k.range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sofar = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    last = sofar + F.col("size") / 2 <= F.col("target") - epochs * F.col("source_size")
    return (
        keyed.alias("k")
        .join(ranges, F.col("k.source").eqNullSafe(F.col("r.source")) & (F.col("k.range") == F.col("r.range")))
        .select("id", "k.source", "size", "source_size", "target",
                (F.col("size") * (epochs + F.when(last, 1).otherwise(0))).cast("long").alias("taken"))
    )


def mix(docs: DataFrame, labels: DataFrame | None = None, weights: tuple = SOURCE_WEIGHTS,
        share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Mix documents (doc_id, text, source): see ``take_words`` for the result.

    Sources in code-point order, null last, weigh ``weights`` in turn.
    ``labels`` (doc_id, quality 0 or 1) doubles the chance of good documents
    and halves that of poor ones.
    """
    sized = docs.select(F.col("doc_id").alias("id"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if labels is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        quality = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("q"))
        sized = sized.join(quality, "id", "left").withColumn(
            "quality", F.when(F.col("q") > 0, 2.0).when(F.col("q") == 0, 0.5).otherwise(1.0)).drop("q")
    sized = written(sized, "mix-sizes")
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    return take_words(sized, source_targets(sources, share, max_epochs), seed)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    mixed = mix(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
