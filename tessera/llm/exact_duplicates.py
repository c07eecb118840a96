"""Exact duplicates by progressive refinement: by length, then by a hash of the beginning, then of everything.

The first pass over the texts keeps a length and a hash of the beginning for each, sixteen bytes. Only texts
whose length occurs again, and among them whose beginning occurs again, are hashed whole in the second pass.
What occurs again is marked in a bit table of fixed size, which every task holds, so no text is ever
shuffled. Two keys may share a bit: then a text is hashed that needn't be, and the hash tells it apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import work_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of a text's beginning.
BEGINNING = 200
#: Bits of a table (16 MB), in rows of 32,768.
BITS = 1 << 27
#: A group of copies is hot above this part of all rows, so there are fewer hot groups than this.
HOT_PART = 1000


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is; a null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())


def bit(*key: Column) -> Column:
    """The bit of a key, from 1."""
    return F.pmod(F.xxhash64(*key), F.lit(BITS)) + 1


def repeated(rows: DataFrame, *key: Column) -> DataFrame:
    """The bits of all keys that occur at least twice: up to 4,096 rows of 4 KB."""
    return (rows.groupBy(bit(*key).alias("bit")).count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))


def mark(rows: DataFrame, bits: DataFrame, *key: Column) -> DataFrame:
    """``rows`` with the column ``again``: false where the key occurs only once."""
    place = F.bitmap_bit_position(bit(*key))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    again = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(bit(*key)) == F.col("bucket"), "left")
            .select(*rows.columns, again.alias("again")))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", keep: tuple = ()) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; a null counts as empty. Returns the id,
    the columns ``keep`` of ``docs``, ``keep_id`` (the largest id of the group), ``group_size`` and ``kept``,
    true for exactly one row of each group: the one with that id. Of rows that share this id, one is chosen;
    null ids come last. An empty table gives no rows.
    """
    spark, whole = docs.sparkSession, F.col(f"`{text}`")
    size = F.coalesce(F.octet_length(whole), F.lit(0)).alias("size")
    beginning = F.xxhash64(lower_ascii(F.substring(whole, 1, BEGINNING))).alias("beginning")
    folder = work_dir(spark, "exact-duplicates")

    docs.select(size, beginning).write.parquet(f"{folder}/shapes")
    shapes = spark.read.parquet(f"{folder}/shapes")
    alike = mark(shapes, repeated(shapes, F.col("size")), F.col("size")).where("again")
    bits = repeated(alike, F.col("size"), F.col("beginning"))

    rows = docs.select(F.struct(F.col(f"`{id_column}`").alias("id"), F.struct(F.lit(0), *keep).alias("keep")).alias("own"),
                       lower_ascii(whole).alias("normal"), size, beginning)
    (mark(rows, bits, F.col("size"), F.col("beginning"))
     .select("own", F.when(F.col("again"), F.unhex(F.sha2("normal", 256))).alias("digest"),
             F.monotonically_increasing_id().alias("number")).write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    (digests.where("digest is not null").groupBy("digest")
     .agg(F.max(F.struct("own.id", "number")).alias("best"), F.count("*").alias("group_size"))
     .where("group_size > 1").write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")

    # Groups with a large part of all rows go to the rows, all others are joined by digest.
    is_hot = F.col("group_size") > digests.count() // HOT_PART + 1
    hot = F.broadcast(groups.where(is_hot))
    hashed, alone = digests.where("digest is not null"), digests.where("digest is null")
    none = [F.lit(None).cast(groups.schema[name].dataType).alias(name) for name in ("best", "group_size")]
    found = (hashed.join(hot, "digest").select("own", "number", "best", "group_size")
             .unionAll(hashed.join(hot, "digest", "left_anti").join(groups.where(~is_hot), "digest", "left")
                       .select("own", "number", "best", "group_size"))
             .unionAll(alone.select("own", "number", *none)))
    single = F.col("best").isNull()
    kept_names = docs.select(*keep).columns if keep else []
    return found.select(F.col("own.id").alias(id_column), *[F.col(f"own.keep.`{name}`") for name in kept_names],
                        F.when(single, F.col("own.id")).otherwise(F.col("best.id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        (single | (F.col("best.number") == F.col("number"))).alias("kept"))
