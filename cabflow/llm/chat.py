"""Render logged conversations as training text, each conversation once.

Chat logs often hold a snapshot after every turn, so short conversations are the beginnings of longer ones. Every turn
gets a rolling hash of the conversation up to it. A conversation whose last hash occurs inside another one is a
snapshot and is left out; of equal conversations the one with the smallest ``conv_id`` stays.

Turns are ordered by ``turn``, null first, and where that repeats by role and text; a repeated row counts once. A null
role or text is an empty one. Every row without ``conv_id`` is a conversation of its own, of one turn. Other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table

PREFIX = ["n_turns", "hash", "hash2"]
#: A conversation: its id, and for a row without one a number of its own.
TALK = ["conv_id", "lone"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Turns with their number from 1 (``n_turns``), the hash of all turns up to them and whether they are the last."""
    by_turn = Window.partitionBy(*TALK).orderBy("turn", "role", "text")
    same = F.struct("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).otherwise(-1).alias("lone"))
            .withColumn("repeats", F.coalesce(F.lag(same).over(by_turn) == same, F.lit(False)))
            .where("not repeats"))
    # equal turns hash alike only at the same place, so the combined hash depends on their order
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("n_turns", F.row_number().over(by_turn))
            .select(*TALK, "role", "text", "n_turns",
                    F.bit_xor(F.xxhash64("n_turns", "role", "text")).over(so_far).alias("hash"),
                    F.bit_xor(F.xxhash64("text", "role", "n_turns")).over(so_far).alias("hash2"),
                    F.lead("n_turns").over(by_turn).isNull().alias("is_last")))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``(conv_id, lone, n_turns, n_copies)`` of the conversations that are no beginning of another one."""
    first = F.min(F.struct(F.col("conv_id").isNull().alias("no_id"), *TALK))
    whole = prefixes.where("is_last").groupBy(*PREFIX).agg(first.alias("first"), F.count("*").alias("n_copies"))
    inner = prefixes.where("not is_last").select(*PREFIX).distinct()
    return whole.join(inner, PREFIX, "left_anti").select("first.conv_id", "first.lone", "n_turns", "n_copies")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its markers; markers inside the role or text are broken up by spaces."""
    plain = [F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "< |$1| >") for c in (role, text)]
    return F.concat(F.lit("<|im_start|>"), plain[0], F.lit("\n"), plain[1], F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """``(conv_id, n_turns, n_copies, text)`` of every maximal conversation; ordered turns are kept in ``folder``."""
    spark = turns.sparkSession
    folder = folder or run_dir(spark, "chat")
    turn_prefixes(turns).write.parquet(f"{folder}/turns")
    ordered = spark.read.parquet(f"{folder}/turns")
    kept = maximal_conversations(ordered).withColumnsRenamed({"conv_id": "kept", "lone": "kept_lone"})
    is_kept = F.col("conv_id").eqNullSafe(F.col("kept")) & (F.col("lone") == F.col("kept_lone"))
    rendered = F.array_sort(F.collect_list(F.struct(ordered.n_turns.alias("n"), render_turn(F.col("role"), F.col("text")).alias("turn"))))
    texts = (ordered.join(kept.select("kept", "kept_lone"), is_kept, "left_semi")
             .groupBy(*TALK).agg(F.array_join(F.transform(rendered, lambda t: t["turn"]), "").alias("text")))
    return texts.join(kept, is_kept).select("conv_id", "n_turns", "n_copies", "text")


def formatted_conversations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Training text of every conversation that no longer one continues."""
    return render_conversations(read_table(spark, tables_root, "conversations"))
