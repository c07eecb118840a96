"""Near-duplicate groups of texts by Jaccard similarity of their word shingles, found exactly.

Shingles are ordered by an upper bound on how often they occur: the smaller of the count of their rarest
word and the count of all shingles that share their slot in a table of fixed size. Two
sets that are similar enough must share a token among the first few of each; with ``m`` more tokens in
both prefixes they must share ``m + 1``. Each document picks the number of matches that its prefix has
to have by the estimated cost: a prefix of frequent tokens is lengthened, so that more shared tokens are
asked for before a pair is verified.

Large groups of near copies would meet in many pairs. So first each document is compared with the
leader of its tokens' lists only, and pairs are formed afterwards between documents that are not yet
in one component. No pair that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.llm.word_arrays import TextBlock, mixed, text_blocks

U64 = np.uint64
#: Words and shingles are counted in this many slots each; those that share one add up, so that a count
#: is never too low.
COUNT_SLOTS = 1 << 20
SLICE = 1 << 14
MOST_MATCHES = 4
#: Each set has this many parity bits in groups of 64: a token flips the bit that its hash names, so two
#: sets differ in at least as many tokens as bits.
PARITY_WORDS = 4
#: Cost of verifying a candidate, in list entries read.
VERIFY_COST = 20.0


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % U64(COUNT_SLOTS)).astype(np.int64)


def corpus_counts(texts: DataFrame, length: int) -> np.ndarray:
    """Upper bounds on the corpus-wide count of words, then of shingles, by hash slot.

    Every task counts its own rows; the slots are added up in slices of fixed size, so the driver gets
    one array whose size does not depend on the data.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * COUNT_SLOTS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0), lower_case=True):
                for start, hashes in ((0, block.word_hashes()), (COUNT_SLOTS, shingles(block, length)[0])):
                    totals[start:start + COUNT_SLOTS] += np.bincount(slots(hashes), minlength=COUNT_SLOTS)
        yield from packed(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * COUNT_SLOTS, np.int64)
        for batch in batches:
            for place, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[place * SLICE:(place + 1) * SLICE] += np.frombuffer(part.as_py(), np.uint32)
        yield from packed(totals)

    def packed(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = np.minimum(totals, 0xFFFFFFFF).astype(np.uint32).reshape(-1, SLICE)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)),
                                          pa.array([parts[place].tobytes() for place in some], pa.binary())],
                                         ["place", "counts"])

    shape = "place int, counts binary"
    counted = texts.mapInArrow(count, shape).repartition("place").mapInArrow(add, shape).toArrow()
    totals = np.zeros(2 * COUNT_SLOTS, np.uint32)
    for place, part in zip(counted.column(0).to_pylist(), counted.column(1)):
        totals[place * SLICE:(place + 1) * SLICE] = np.frombuffer(part.as_py(), np.uint32)
    return totals


def shingles(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block, the first word of each, and where each text's shingles begin.

    A text with fewer words than ``length`` has its whole word sequence as one shingle.
    """
    words = block.word_hashes()
    sizes = np.diff(block.word_bounds)
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - block.word_bounds[:-1], counts)
    end = np.repeat(block.word_bounds[1:], counts)
    total = np.zeros(len(first), U64)
    for place in range(length):
        at = first + place
        inside = at < end
        total = total * U64(0x9E3779B97F4A7C15) + np.where(inside, words[np.minimum(at, len(words) - 1)], U64(0))
    return mixed(total), first, bounds


def shingle_sets(block: TextBlock, length: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    hashes, _, bounds = shingles(block, length)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[start:end])


def matches_wanted(frequencies: np.ndarray, least: int) -> int:
    """How many shared prefix tokens cost the least, given the frequencies in prefix order.

    Each further match lengthens the prefix by one token, whose list must be read, and divides the
    largest possible number of candidates.
    """
    size = len(frequencies)
    read = np.cumsum(frequencies, dtype=float)
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    return int(matches[np.argmin(read[size - least + matches - 1] * (1 + VERIFY_COST / matches))])


def prefixes(docs: DataFrame, counts: np.ndarray, length: int, percent: int) -> DataFrame:
    """Set size, set key and prefix of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1), lower_case=True):
                hashes, first, bounds = shingles(block, length)
                known = np.append(counts[slots(block.word_hashes())], np.full(length, 0xFFFFFFFF, np.uint32))
                rarest = counts[COUNT_SLOTS + slots(hashes)]
                for place in range(length):
                    rarest = np.minimum(rarest, known[first + place])
                rows = []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    tokens, at = np.unique(hashes[start:end], return_index=True)
                    size = len(tokens)
                    key = mixed(tokens).sum(dtype=U64), mixed(tokens ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64)
                    least = -(-percent * size // 100)
                    if size * (100 - percent) < percent - (100 - percent):
                        matches, prefix = 0, tokens[:0]  # too small to be similar to another set
                    else:
                        order = np.argsort(rarest[start:end][at], kind="stable")
                        matches = matches_wanted(rarest[start:end][at][order], least)
                        prefix = tokens[order[:size - least + matches]]
                    flips = np.bincount((tokens % U64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
                    parity = np.packbits((flips & 1).astype(bool)).view(np.int64)
                    rows.append((size, *(int(part.view(np.int64)) for part in key), matches, prefix.view(np.int64), parity))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows),
                     *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))],
                    ["id", "size", "key", "key2", "matches", "prefix", "parity"])

    return docs.mapInArrow(build, "id long, size long, key long, key2 long, matches int, prefix array<long>, "
                                  "parity array<long>")


def enough(overlap: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether two sets with this overlap are similar enough."""
    return (100 + percent) * overlap >= percent * (size + other)


def similar_pairs(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose texts' shingle sets are similar enough, by exact comparison."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sets = ([tokens for block in text_blocks(batch.column(number), lower_case=True)
                     for tokens in shingle_sets(block, length)] for number in (2, 3))
            for left, right in zip(*sets):
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                keep.append((100 + percent) * overlap >= percent * (len(left) + len(right)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("id", "text")
    return (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "left"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "right"}), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id can reach, as (``id``, ``component``).

    Every round passes labels along the links and then replaces each label by the label of its owner,
    so long chains take few rounds. Each round is written to the shared folder and read back.
    """
    spark = links.sparkSession
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(
        links.select(F.col("b").alias("id"), F.col("a").alias("other")))
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component"))
    number = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{number}")
        labels = spark.read.parquet(f"{folder}/labels-{number}")
        near = (both.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        owner = labels.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        moved = (labels.join(near, "id").join(owner, "component")
                 .select("id", F.least("near", "jump").alias("new"), "component"))
        if moved.where(F.col("new") < F.col("component")).isEmpty():
            return labels
        labels, number = moved.select("id", F.col("new").alias("component")), number + 1


def near_duplicate_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Groups of documents connected by pairs whose Jaccard similarity is at least ``percent`` percent.

    Words are runs of characters between ASCII white space, with A-Z in lower case; a document's set is
    its distinct runs of ``shingle_words`` words, or the whole sequence if it is shorter. Returns
    ``id_column``, ``n_shingles`` and ``component_id``, the smallest id in the group. Ids must be whole
    numbers; rows that repeat an id belong to one document's group. A null text or one without words has
    an empty set and is its own group; rows without an id are left out. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    prefixes(docs, corpus_counts(docs.select("text"), shingle_words), shingle_words, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # equal sets become one: the document with the smallest id stands for all. The keys are compared outside the join's
    # own keys, so that the prefixes are placed by id once, for the join and for leaving out repeated ids
    classes = sets.where("size > 0").groupBy("key", "key2").agg(F.min("id").alias("first"))
    stand_ins = classes.select(F.col("first").alias("id"), F.col("key").alias("first_key"), F.col("key2").alias("first_key2"))
    same_set = F.col("key").bitwiseXOR(F.col("first_key")).bitwiseOR(F.col("key2").bitwiseXOR(F.col("first_key2"))) == 0
    chosen = sets.where("matches > 0").join(stand_ins, "id").where(same_set).dropDuplicates(["id"])
    # only these numbers travel with each token
    by_token = Window.partitionBy("token").orderBy("place", "id")
    fields = ["id", "size", "matches", "place"]
    (chosen.select("id", "size", "matches", F.posexplode("prefix").alias("place", "token"))
     .select("token", *fields, *[F.first(name).over(by_token).alias(f"leader_{name}") for name in fields],
             F.lead("id").over(by_token).isNotNull().alias("more"))
     .where(F.col("more") | (F.col("id") != F.col("leader_id")))
     .select("token", F.struct(*fields).alias("entry"),
             F.struct(*[F.col(f"leader_{name}").alias(name) for name in fields]).alias("leader"))
     .write.parquet(f"{folder}/lists"))
    lists = spark.read.parquet(f"{folder}/lists")

    wanted = F.least("x.matches", "y.matches")
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) - 1
    # the first ``wanted`` shared tokens leave room for the overlap that is needed
    fits = enough(wanted + rest, F.col("x.size"), F.col("y.size"), percent)

    def candidates(pairs: DataFrame, shared: Column) -> DataFrame:
        """Pairs of entries ``x`` and ``y`` of one list that share enough prefix tokens; ``shared`` adds them up.

        What two sets share starts with the first shared token, so what follows it bounds the overlap.
        """
        return (pairs.where(fits).groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
                .agg(shared.alias("shared"), F.min(wanted).alias("wanted"), F.max(rest).alias("rest"),
                     F.min(F.col("x.size") + F.col("y.size")).alias("sizes"))
                .where((F.col("shared") >= F.col("wanted"))
                       & enough(1 + F.col("rest"), F.col("sizes"), F.lit(0), percent)).select("a", "b"))

    led = lists.select(F.col("entry").alias("x"), F.col("leader").alias("y")).where("x.id != y.id")
    similar_pairs(candidates(led, F.count("*")), docs, shingle_words, percent).write.parquet(f"{folder}/first-links")
    links = spark.read.parquet(f"{folder}/first-links")
    joined = components(links, f"{folder}/first")

    labelled = (lists.select("token", "entry", F.col("entry.id").alias("id")).join(joined, "id", "left")
                .select("token", "entry", "id", F.coalesce("component", "id").alias("component")))
    # the tokens of a passage mostly lie in the same documents: lists that are alike become one, with the first place of
    # each document and the number of its tokens. Unlike lists with equal sums would only give more candidates
    alike = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.bit_xor(F.xxhash64("id")).alias("list")).where("low < high").select("token", "list")
    parities = sets.groupBy("id").agg(F.when(F.count("*") == 1, F.first("parity")).alias("parity"))
    labelled = (labelled.join(alike, "token").groupBy("list", "id")
                .agg(F.min("entry.place").alias("place"), F.first("entry.size").alias("size"), F.first("entry.matches").alias("matches"),
                     F.first("component").alias("component"), F.count("*").alias("tokens"))
                # what a document shares with another component starts with the first token that is left here
                .withColumn("reach", F.col("size") - F.min("place").over(Window.partitionBy("id")))
                .withColumn("entry", F.struct(*fields)).join(parities, "id"))
    x, y = (labelled.select("list", F.col("entry").alias(name), *[F.col(column).alias(f"{name}_{column}")
                                                                  for column in ("component", "reach", "parity", "tokens")]) for name in "xy")
    differing = sum(F.bit_count(F.col("x_parity")[part].bitwiseXOR(F.col("y_parity")[part])) for part in range(PARITY_WORDS))
    close = (100 + percent) * differing <= (100 - percent) * (F.col("x.size") + F.col("y.size"))
    across = x.join(y, (x.list == y.list) & (F.col("x_component") < F.col("y_component")) & fits
                    & F.coalesce(close, F.lit(True))  # a repeated id has no parity of its own
                    & enough(F.least("x_reach", "y_reach"), F.col("x.size"), F.col("y.size"), percent))
    similar_pairs(candidates(across, F.sum(F.least("x_tokens", "y_tokens"))), docs, shingle_words, percent).write.parquet(f"{folder}/links")
    groups = components(links.union(spark.read.parquet(f"{folder}/links")), f"{folder}/all")

    return (sets.join(classes, ["key", "key2"], "left").select("id", "size", F.coalesce("first", "id").alias("first"))
            .join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id")))
