"""Exact copies of documents by block naming, without comparing or trusting hashes of whole texts.

Texts are cut into blocks of a fixed size.  Equal blocks get the same integer
name; then equal pairs of neighbouring names get the same name, over and over,
until one integer is left per document.  Two documents have the same integer
exactly when their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regolith.llm.tables import WHITE_SPACE, join_groups, numbered, only_rows, smallest, stored

BLOCK_BYTES = 8192
#: A block is split over several tasks when it makes up more than one in so many of all blocks.
HOT_SHARE = 10_000
#: ... and occurs more often than this.
HOT_ROWS = 1_000


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block: document row and doc_id, text hash, number of blocks, position, bytes."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    whole = numbered(docs.select("doc_id", "text"), "row").select("row", "doc_id", text.alias("text")) \
        .select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("bytes")) \
        .withColumn("n", F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / block_bytes)).cast("int"))
    return whole.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))) \
        .withColumn("block", F.substring("bytes", F.col("i") * block_bytes + 1, F.lit(block_bytes))).drop("bytes")


def _frequent(blocks: DataFrame) -> DataFrame:
    """Hashes of very frequent blocks with the number of parts to deal each into; at most HOT_SHARE rows."""
    counts = blocks.groupBy(F.xxhash64("block").alias("hash")).agg(F.count("*").alias("n"))
    often = F.when(F.col("n") > HOT_ROWS, F.col("hash"))
    kept = stored(counts.groupBy(often.alias("hash")).agg(F.sum("n").alias("n")), "block_counts")
    share = (kept.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE
    return kept.where(F.col("hash").isNotNull() & (F.col("n") > share)) \
        .select("hash", F.ceil(F.col("n") / max(share, HOT_ROWS)).cast("int").alias("parts"))


def _name_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Blocks with the integer ``name`` of their bytes: the smallest number of a row that holds them.

    The bytes are shuffled once and sorted beside their equals.  A very
    frequent block is dealt into parts; each part finds a name of its own and
    one row of it keeps the bytes, by which the parts' names are then unified.
    """
    blocks = _blocks(docs, block_bytes)
    frequent = F.broadcast(_frequent(blocks))  # at most HOT_SHARE rows of two numbers
    dealt = blocks.withColumn("at", F.monotonically_increasing_id()).withColumn("hash", F.xxhash64("block")) \
        .join(frequent, "hash", "left") \
        .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod("row", "parts")))
    equal = Window.partitionBy("hash", "part", "block")
    named = dealt.withColumn("name", F.min("at").over(equal)) \
        .withColumn("frequent_block", F.when(F.col("part").isNotNull() & (F.col("name") == F.col("at")), F.col("block")))
    named = stored(named.select("row", "doc_id", "text_sha256", "n", "i", "at", "name", "frequent_block"), "blocks")
    unified = named.where(F.col("frequent_block").isNotNull()).groupBy("frequent_block") \
        .agg(F.min("name").alias("one_name"), F.collect_set("name").alias("names")) \
        .select("one_name", F.explode("names").alias("name"))
    return named.drop("frequent_block").join(unified, "name", "left") \
        .withColumn("name", F.coalesce("one_name", "name")).drop("one_name")


def named_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row``, ``doc_id``, ``text_sha256`` and the identity (``level``, ``name``) of every document.

    Texts are equal when identical after replacing each run of white space by
    one space; NULL counts as empty.
    """
    parts = stored(_name_blocks(docs, block_bytes), "named_blocks")
    identity = ["row", "doc_id", "text_sha256", "level", "name"]
    done, level = [], 0
    while True:
        done.append(parts.where("n = 1").withColumn("level", F.lit(level)).select(identity))
        parts = parts.where("n > 1")
        if parts.isEmpty():
            break
        left, right = (F.max(F.when(F.col("i") % 2 == k, F.col("name"))) for k in (0, 1))
        pairs = parts.groupBy("row", F.floor(F.col("i") / 2).cast("int").alias("half")).agg(
            F.first("doc_id").alias("doc_id"), F.first("text_sha256").alias("text_sha256"),
            F.ceil(F.first("n") / 2).cast("int").alias("n"), F.min("at").alias("at"),
            left.alias("l"), F.coalesce(right, F.lit(-1)).alias("r"))
        pairs = stored(pairs.withColumnRenamed("half", "i"), "block_pairs")
        names = pairs.groupBy("l", "r").agg(F.min("at").alias("name"))
        parts = stored(pairs.join(names, ["l", "r"]).drop("l", "r"), "named_blocks")
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document, dropped ones too, that says which row of equal texts stays.

    ``row``, ``doc_id``, ``keep_id`` (the smallest doc_id of the equal texts,
    NULL if none has one), ``group_size``, ``kept`` and ``text_sha256`` (of
    the text with its white space normalised).  Of several rows with the
    smallest doc_id, one is kept.  An empty table gives an empty result.
    """
    named = named_texts(docs, block_bytes)
    groups = stored(named.groupBy("level", "name").agg(
        F.count("*").alias("group_size"), smallest(F.col("doc_id"), F.col("row")).alias("first")), "text_groups")
    return join_groups(named, groups, ["level", "name"], "group_size").select(
        "row", "doc_id", F.col("first.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The stored table ``docs`` with one row of each group of equal texts."""
    return only_rows(docs, exact_copies(docs, block_bytes).where("kept"), "row")
