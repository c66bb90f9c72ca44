"""Keeps the longest logged state of each conversation and renders it as training text.

Chat logs often store a conversation again after every turn.  Each such
snapshot is a prefix of a later one.  A chained hash over the turns names each
prefix, so a snapshot is dropped when its own name is a prefix of another
conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ordered ``turns`` and ``prefixes``, a SHA-256 name for the first 1, 2, ... turns.

    Turns are ordered by number, NULL numbers last, and then by role and text.
    Rows without a conv_id belong to no conversation and are left out.  A row
    that stands twice counts once.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    ordered = turns.where("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id") \
        .agg(F.array_sort(F.collect_set("t")).alias("turns"))
    # lengths keep role and text apart; -1 tells a missing text from an empty one
    part = lambda c: F.concat(F.coalesce(F.octet_length(c), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(c, F.lit("")))
    names = F.transform("turns", lambda t: F.sha2(F.concat(part(t["role"]), part(t["text"])), 256))
    chained = F.aggregate("names", F.array().cast("array<string>"), lambda done, name: F.concat(
        done, F.array(F.sha2(F.concat(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), name), 256))))
    return ordered.withColumn("names", names).select("conv_id", "turns", chained.alias("prefixes"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of the conversations that are no part of a longer one.

    A conversation goes when its turns, by role and text, are the first turns
    of a longer conversation.  Of equal conversations, that with the smallest
    conv_id stays.
    """
    hashed = prefix_hashes(turns)
    longer = hashed.select(F.explode(F.slice("prefixes", 1, F.greatest(F.size("prefixes") - 1, F.lit(0)))).alias("name")).distinct()
    names = hashed.select("conv_id", F.element_at("prefixes", -1).alias("name"))
    kept = names.groupBy("name").agg(F.min("conv_id").alias("conv_id")).join(longer, "name", "left_anti")
    return hashed.join(kept.select("conv_id"), "conv_id", "left_semi").drop("prefixes")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``rendered`` of every conversation that is kept.

    Each turn becomes its role and text between start and end marks.  Turns
    without a role are rendered as ``user``; a missing text is empty.
    """
    line = lambda t: F.concat(F.lit(START), F.coalesce(t["role"], F.lit("user")), F.lit("\n"), F.coalesce(t["text"], F.lit("")),
                              F.lit(f"{END}\n"))
    return longest_conversations(turns).select("conv_id", F.size("turns").alias("n_turns"),
                                               F.array_join(F.transform("turns", line), "").alias("rendered"))
