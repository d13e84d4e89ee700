"""Mix document sources to target weights with weighted sampling.

Every source gets a share of the mix.  A source that is larger than its share
is sampled; a smaller one is repeated in whole epochs first, and only the rest
of its share is sampled.  Sampling follows Efraimidis and Spirakis: a document
of quality weight w gets the key u ** (1 / w) with u uniform in (0, 1), and
documents are taken in descending key order until the word budget is full.

u is a hash of the document's id, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import free_name, stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Source weights, dealt out in turn to the sources in code-point order.
WEIGHT_CYCLE = (1, 2, 3)
#: No document is taken more often than this.
MAX_EPOCHS = 3
#: Key ranges per source; the running token sum is taken over these first and
#: then within each, so that no task has to sort a whole source.
KEY_RANGES = 4096


def word_length_quality(text: Column, size: Column) -> Column:
    """Quality weight from 0.05 to 1: highest at six characters per word.

    Junk tends to have very long or very short words.
    """
    per_word = F.length(text) / F.greatest(size, F.lit(1))
    ratio = F.least(per_word / 6, F.lit(6) / F.greatest(per_word, F.lit(0.01)))
    return F.coalesce(F.greatest(ratio, F.lit(0.05)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  The total
    size is shared by weight; no source gets more than ``max_epochs`` times its
    size, and what it cannot use goes to the others by weight.  Sources are
    capped in ascending order of cap / weight: the words per unit of weight
    rise with each capped source until the rest fits, and would fall again
    after that, so their highest fitting value is the level of the mix.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighed.withColumn("level", open_words / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    final = level.withColumn("final", F.max(fits).over(everything))
    target = F.least(F.col("cap"), F.coalesce(F.col("final") * F.col("weight"), F.col("cap")))
    return final.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHT_CYCLE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 7,
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    document's source) and ``taken`` (words, repeats counted): whole epochs of
    the source plus, for documents with the highest keys, one more reading; the
    document at the budget's end is read in part, so a source's taken words
    differ from its target by less than one.

    A null source is a source of its own.  Null or blank texts have size 0 and
    give nothing; repeated rows count each; an empty table gives no rows; other
    columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", "text", size.alias("size"))
    uniform = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.pow(uniform, 1 / word_length_quality(F.col("text"), F.col("size")))
    sized = stored(
        sized.select("doc_id", "source", "size", (1 - key).alias("key")),  # ascending from here on
        "mix-sizes",
    )
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))
    )

    key_range = F.floor(F.col("key") * KEY_RANGES).alias("key_range")
    ranged = sized.select("*", key_range)
    by_range = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("source", "key_range")
        .agg(F.sum("size").alias("range_size"))
        .select("source", "key_range", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)).alias("words_before"))
        .alias("r")
    )
    within = (
        Window.partitionBy("source", "key_range")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ordered = ranged.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    placed = ordered.join(
        ranges,
        F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.key_range") == F.col("r.key_range")),
    ).select("d.*", (F.col("earlier") + F.col("words_before")).alias("position"))
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("position")))
    return (
        placed.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + sampled).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix reads it.

    A part reading of half a document or more counts as one, so documents stay
    whole.  Columns are those of ``docs``; rows that share a ``doc_id`` share what
    the mix takes of them; documents without words are in no mix.
    """
    mixed_id, copies, copy = (free_name(docs, name) for name in ("mixed_id", "copies", "copy"))
    readings = F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))
    taken = mix_sources(docs, **options).groupBy(F.col("doc_id").alias(mixed_id)).agg(F.round(readings).cast("int").alias(copies))
    kept = docs.join(taken.where(F.col(copies) > 0), docs.doc_id.eqNullSafe(F.col(mixed_id)))
    return kept.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes from each document of the folder."""
    return mix_sources(table(spark, folder, "documents"))
