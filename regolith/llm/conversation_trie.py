"""Trie of the beginnings that conversations share, with totals per subtree.

The trie is built in bands of depths, as in a van Emde Boas layout: every
conversation is cut at all band borders at once and the cut beginnings get
names.  Bands of one level are tries of their own.  Then each upper band is
joined with the lower tries that hang below it, all pairs of bands in parallel,
and the lower totals are grafted onto the upper nodes.  Bands double in height
each time, so a trie of depth d takes log2(d) steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.functions.blocks import position, prefix_sum
from regolith.llm.tables import WHITE_SPACE, join_groups, stored

#: Turns of one conversation that are numbered in one piece.
SPAN = 4096
#: Member ids that are joined to one string before they are hashed.
PIECE = 10_000


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn, NULL role and text as empty.

    Turns are ordered by number, NULL first, and then by role and text; rows
    without a conv_id belong to no conversation.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).alias("span"))
    return position(rows, ["conv_id"], [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], "span", "position") \
        .select("conv_id", "position", "role", "text")


def _named_beginnings(turns: DataFrame) -> DataFrame:
    """Per conversation and depth: the ``name`` of its first turns, the ``parent`` name one turn earlier, words of the last turn.

    A name is the sum of 96-bit hashes of the turns with their positions, so
    beginnings of any length are named without walking through them.
    """
    part = F.xxhash64("position", "role", "text").cast("decimal(20,0)") * F.lit(1 << 32) \
        + F.pmod(F.xxhash64("text", "role", "position"), F.lit(1 << 32))
    rows = stored(ordered_turns(turns).select(
        "conv_id", F.col("position").alias("depth"), F.floor(F.col("position") / SPAN).alias("span"),
        part.cast("decimal(30,0)").alias("part"), F.regexp_count("text", F.lit(WHITE_SPACE.replace("[", "[^"))).cast("long").alias("words")),
        "turn_hashes")
    named = prefix_sum(rows, ["conv_id"], ["depth"], F.col("part"), "span", "name")
    whole = lambda c: c.cast("decimal(38,0)")
    return named.select("conv_id", "depth", whole(F.col("name")).alias("name"),
                        whole(F.col("name") - F.col("part")).alias("parent"), "words")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins sorted ids of a node to strings of at most PIECE ids."""
    key, first, held = None, None, []
    for batch in batches:
        out = []
        for depth, name, conv in zip(*(batch[c].to_pylist() for c in ("depth", "name", "conv_id"))):
            if (depth, name) != key or len(held) == PIECE:
                if held:
                    out.append((*key, first, ",".join(held)))
                key, first, held = (depth, name), conv, []
            held.append(str(conv))
        yield _rows(out, ["depth", "name", "first", "ids"])
    if held:
        yield _rows([(*key, first, ",".join(held))], ["depth", "name", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the sorted pieces of each node one after the other."""
    key, digest = None, None
    for batch in batches:
        out = []
        for depth, name, ids in zip(*(batch[c].to_pylist() for c in ("depth", "name", "ids"))):
            if (depth, name) == key:
                digest.update(b",")
            else:
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = (depth, name), hashlib.sha256()
            digest.update(ids.encode())
        yield _rows(out, ["depth", "name", "ends_sha256"])
    if key:
        yield _rows([(*key, digest.hexdigest())], ["depth", "name", "ends_sha256"])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "first": pa.int64(), "name": pa.decimal128(38, 0)}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, columns)], names)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    A node where very many end is spread over tasks, which join its ids to
    long strings; only those come together, and none is held.
    """
    sorted_ids = ends.repartitionByRange("depth", "name", "conv_id").sortWithinPartitions("depth", "name", "conv_id")
    pieces = sorted_ids.mapInArrow(_pieces, "depth long, name decimal(38,0), first long, ids string")
    return pieces.repartition("depth", "name").sortWithinPartitions("depth", "name", "first") \
        .mapInArrow(_digests, "depth long, name decimal(38,0), ends_sha256 string")


def _grafted(nodes: DataFrame, depth: int, measures: list[str]) -> DataFrame:
    """``measures`` of every node summed over its subtree, for nodes (conv_id, depth, parent_conv_id)."""
    at = lambda remainder, height: F.pmod("depth", F.lit(2 * height)) == remainder
    sums = [F.sum(m).alias(m) for m in measures]
    totals = nodes.select("conv_id", "depth", "parent_conv_id", *measures)
    # the lowest nodes of each band with the path to them from the band's top, and the parent of that top
    ends = nodes.select("conv_id", "depth", F.col("parent_conv_id").alias("above"), F.array("conv_id").alias("path"))
    height = 1
    while height <= depth:
        lower = totals.where(at(height, height)).groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(*sums)
        steps = lower.join(ends.where(at(height - 1, height)), ["conv_id", "depth"]) \
            .select("depth", F.size("path").alias("size"), F.posexplode("path").alias("i", "conv_id"), *measures)
        grafts = steps.select("conv_id", (F.col("depth") - F.col("size") + 1 + F.col("i")).alias("depth"),
                              F.lit(None).cast("long").alias("parent_conv_id"), *measures)
        totals = stored(totals.union(grafts).groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *sums),
                        "trie_totals")
        if 2 * height <= depth:
            below = ends.where(at(2 * height - 1, height)).select(
                F.col("above").alias("top"), (F.col("depth") - height).alias("cut"), "conv_id", "depth", "path")
            upper = ends.where(at(height - 1, height)).select(
                F.col("conv_id").alias("top"), F.col("depth").alias("cut"), "above", F.col("path").alias("start"))
            ends = stored(join_groups(below, upper, ["top", "cut"]).select("conv_id", "depth", "above", F.concat("start", "path").alias("path")),
                          "trie_bands")
        height *= 2
    return totals.drop("parent_conv_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (node) of the conversations ``turns(conv_id, turn, role, text)``.

    A node is a sequence of first turns, by role and text; the root has none.
    ``conv_id`` is the smallest conversation that begins so, ``depth`` the
    number of turns, ``parent_conv_id`` the parent's conv_id (NULL for the
    root), ``n_convs`` counts the conversations that begin so, ``n_children``
    the children and ``n_leaves`` the childless nodes of the subtree.
    ``saved_tokens`` is what a prefix cache saves in the subtree: the words of
    each node's last turn for all conversations but one.  ``ends_sha256``
    digests the ascending ids, joined by commas, of the conversations that end here.

    ``conversations(conv_id)`` may add conversations without turns, which end
    at the root.  NULL role and text count as empty, repeated rows as further
    turns, and rows without a conv_id are left out.  No conversation, no rows.
    """
    named = stored(_named_beginnings(turns), "beginnings")
    ids = named.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("decimal(38,0)")
    last = F.max(F.struct("depth", "name"))
    ends = stored(named.select("conv_id", "depth", "name").union(ids.select("conv_id", F.lit(0).cast("long"), none))
                  .groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.*"), "conversation_ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(0).cast("long").alias("depth"), none.alias("name"), F.lit(None).cast("decimal(38,0)").alias("parent"),
                "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = stored(named.groupBy("depth", "name").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("words").alias("words")).union(root.select("depth", "name", "parent", "conv_id", "n_convs", "words")), "trie_nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name")) \
        .agg(F.count("*").alias("n_children"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = join_groups(nodes.where("depth > 0"), above, ["depth", "parent"])
    linked = linked.unionByName(nodes.where("depth = 0"), allowMissingColumns=True).join(children, ["depth", "name"], "left") \
        .withColumn("n_children", F.coalesce("n_children", F.lit(0))) \
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")) \
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
    linked = stored(linked.drop("parent", "words"), "trie_links")
    depth = linked.agg(F.max("depth")).first()[0] or 0
    totals = _grafted(linked, depth, ["n_leaves", "saved_tokens"])
    return linked.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]) \
        .join(_member_digests(ends), ["depth", "name"], "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
