"""Mixing the sources of a corpus to target weights.

Sizes are added up by source. The targets share a multiple of the whole size by weight, and no target
exceeds a given number of repetitions of its source; what is cut off goes to the other sources by
weight. A source's repetition rate is its target over its size: each document is taken floor(rate)
times, and once more with a probability equal to the fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import work_dir

#: Sources up to this number are broadcast to the documents; more are joined by key.
MOST_BROADCAST_SOURCES = 50_000
#: Each source uses the one of this many hash seeds whose draws come nearest to its target.
SEEDS = 16

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def extra_copy(key: Column, seed: Column | int, fraction: Column) -> Column:
    """1 with probability ``fraction``, else 0, fixed by the key and the seed."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    draw = F.shiftrightunsigned(F.xxhash64(F.hex(F.xxhash64(seed.cast("int"))), key), 11) / F.lit(2.0 ** 53)
    return (draw < fraction).cast("int")


def target_sizes(sources: DataFrame, weights: tuple[float, ...], total_share: float,
                 most_repeats: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Weights go to the sources in code-point order, null last, over and over. What each source gets for its weight
    rises alike for all until the total is reached; a source stops at its limit. In the order in which they stop,
    running sums say how much all sources have together at that moment, so one pass finds which ones do.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("weight"),
        (F.col("source_size") * most_repeats).alias("limit")).persist()
    total, weight = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    total *= min(total_share, most_repeats)
    stop = F.col("limit") / F.col("weight")
    so_far = Window.orderBy(stop)  # sources that stop together count together
    stopped = weighed.select("weight", "limit", stop.alias("stop"), F.sum("limit").over(so_far).alias("held"),
                             F.sum("weight").over(so_far).alias("done"))
    full = F.col("held") + F.col("stop") * (weight - F.col("done")) <= total
    held, done, last = stopped.where(full).agg(F.coalesce(F.max("held"), F.lit(0.0)), F.coalesce(F.max("done"), F.lit(0.0)),
                                               F.coalesce(F.max("stop"), F.lit(0.0))).first()
    per_weight = (total - held) / (weight - done) if weight > done else last
    return weighed.withColumn("target", F.least("limit", F.col("weight") * per_weight))


def repetition_plan(docs: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id",
                    weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                    most_repeats: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """The size of every document, and the rate of every source.

    The first table has ``id``, ``source`` and ``size``, one row per input row; the second ``source``,
    ``source_size``, ``target``, ``rate`` and ``seed``. Both are read back from the shared work folder,
    so later steps see one fixed plan and no text is read again. A null or empty text has size 0, and
    a source of size 0 gets rate 0. Null is a source of its own.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "source-mix")
    docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"),
                word_count(F.col(text)).alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = target_sizes(sources, weights, total_share, most_repeats).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    fraction = F.col("rate") - F.floor("rate")
    drawn = (with_rates(sizes, rates, "source")
             .groupBy("source").agg(*[F.sum(F.col("size") * extra_copy(F.col("id"), seed, fraction)).alias(f"s{seed}")
                                      for seed in range(SEEDS)]))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{seed}") - wanted).alias("miss"),
                                             F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    (rates.join(drawn.withColumnRenamed("source", "drawn"), F.col("source").eqNullSafe(F.col("drawn")))
     .select("source", "source_size", "target", "rate", nearest["seed"].alias("seed"))
     .write.parquet(f"{folder}/rates"))
    return sizes, spark.read.parquet(f"{folder}/rates")


def with_rates(rows: DataFrame, rates: DataFrame, source: str) -> DataFrame:
    """Join every row with the columns of its source's plan, null with null."""
    plan = rates.withColumnRenamed("source", "_source")
    if rates.limit(MOST_BROADCAST_SOURCES + 1).count() <= MOST_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


def copies(key: str) -> Column:
    """How often the mix takes a row that carries its source's ``rate`` and ``seed``."""
    whole = F.floor("rate")
    return (whole + extra_copy(F.col(key), F.col("seed"), F.col("rate") - whole)).cast("int")


def mixed_sizes(docs: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id",
                **shares) -> DataFrame:
    """What the mix takes of every document, without copying any.

    Returns ``id_column``, ``size`` (words), ``source_size``, ``target`` (its source's), ``taken``
    (words taken, repeats counted), ``copies`` and ``source``. Rows with equal ids are taken equally
    often. An empty table gives an empty result.
    """
    sizes, rates = repetition_plan(docs, text, source, id_column, **shares)
    planned = with_rates(sizes, rates, "source").withColumn("copies", copies("id"))
    return planned.select(F.col("id").alias(id_column), "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "copies",
                          F.col("source").alias("source"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id",
        **shares) -> DataFrame:
    """The mixed corpus: each row as often as the mix takes it, with the columns of ``docs``."""
    _, rates = repetition_plan(docs, text, source, id_column, **shares)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                       F.col(source).alias("source"), F.col(id_column).alias("id"))
    planned = with_rates(rows, rates.select("source", "rate", "seed"), "source")
    return (planned.select("row", F.explode(F.array_repeat(F.lit(1), copies("id"))))
            .select("row.*"))
