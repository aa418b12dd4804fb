"""Rendering logged chats, of which only the longest snapshot is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_SEEDS = (1, 2)  # two 64-bit hashes make a collision of prefixes negligible


def _escaped(column: str) -> Column:
    """Text in which no turn marker can be mistaken for a real one; reversible."""
    return F.replace(F.replace(F.coalesce(column, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def render_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One rendered text for each conversation that no longer one continues.

    Chat logs often hold a snapshot of the whole conversation after every turn. A
    conversation whose turns begin a longer one is dropped. Of equal ones, the
    smallest id stays. Turns are compared by role and text.

    Returns the id column, n_turns and text: each turn as `<|role|>`, a line
    break, its text and `<|end|>`, with line breaks between turns. In roles and texts,
    a backslash becomes two and `<|` becomes `<\\|`. Turns follow `turn`, then
    role and text; a null turn comes first, a null role or text counts as empty, and
    rows repeated within a conversation count once. Rows without conversation id are
    left out. Other columns are ignored.

    The hash of a prefix is a running XOR of hashes of (place, role, text), so a
    long conversation streams through its task; common prefixes are reduced to one
    row before they meet the conversations they end.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).where("conv_id is not null").distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("place", F.row_number().over(ordered))
    running = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.bit_xor(F.xxhash64(F.lit(s), "place", "role", "text")).over(running).alias(f"hash{s}") for s in _SEEDS]
    prefixes = numbered.select("conv_id", "place", F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("last"), *hashes)
    key = ["place", *(f"hash{s}" for s in _SEEDS)]
    # One row for each distinct prefix: who ends there, and whether anyone goes on.
    kept = (
        prefixes.groupBy(*key).agg(F.min(F.when(F.col("last"), F.col("conv_id"))).alias("conv_id"), F.bool_and("last").alias("maximal"))
        .where("maximal").select("conv_id")
    )
    rendered = F.concat(F.lit("<|"), _escaped("role"), F.lit("|>\n"), _escaped("text"), F.lit("<|end|>"))
    return (
        numbered.join(kept, "conv_id", "left_semi")
        .groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", rendered.alias("text")))).alias("turns"))
        .select(F.col("conv_id").alias(conv_id), "n_turns", F.array_join("turns.text", "\n").alias("text"))
    )
