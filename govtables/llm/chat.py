"""Rendering logged conversations once each.

Chat services log a conversation again after every turn, so a log holds many
snapshots that are beginnings of longer ones.  Every turn gets a rolling hash of
all turns up to it.  A conversation whose last hash is found inside another one
is a beginning of that and is left out by an anti-join; of equal conversations
the one with the least id stays.  Only what stays is rendered.

Turns are numbered and hashed across partitions, so a conversation of any
length is spread over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.operators.numbering import stage_ranges

#: Characters of a rendered part: longer conversations come in several.
PART_CHARS = 1_000_000


def _running(rows: DataFrame, **values: Column) -> DataFrame:
    """Running sums of ``values`` in each conversation, itself included, over range partitions in order."""
    totals = rows.groupBy("conv_id", "range").agg(*[F.sum(v).alias(f"{n}_before") for n, v in values.items()])
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({f"{n}_before": F.coalesce(F.sum(f"{n}_before").over(earlier), F.lit(0)) for n in values})
    inside = Window.partitionBy("conv_id", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(totals, ["conv_id", "range"])
    return joined.withColumns({n: F.col(f"{n}_before") + F.sum(v).over(inside) for n, v in values.items()}).drop(
        *[f"{n}_before" for n in values]
    )


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``position`` and the rolling hash (``low``, ``high``) of all turns up to them.

    Turns are ordered by ``turn``, nulls first, then role and text by hash.
    Repeated rows count once, and rows without a conversation id are left out.
    """
    content = F.xxhash64(F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    turns = conversations.select("conv_id", "turn", "role", "text", content.alias("content")).where("conv_id is not null")
    turns = turns.dropDuplicates(["conv_id", "turn", "content"])
    ranges = stage_ranges(turns, ["conv_id", "turn", "content"]).withColumn("range", F.spark_partition_id())
    ranges = ranges.withColumn("place", F.monotonically_increasing_id())
    numbered = _running(ranges, position=F.lit(1).cast("long"))
    halves = [F.xxhash64(F.lit(i), "position", "content").cast("decimal(20,0)") for i in range(2)]
    return _running(numbered, low=halves[0], high=halves[1])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of conversations that aren't the beginning of another; of equal ones, the least."""
    key = ["position", "low", "high"]
    last = turns.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last"))
    whole = last.groupBy("last").agg(F.min("conv_id").alias("conv_id")).select("last.*", "conv_id")
    ends = last.select("conv_id", F.col("last.position").alias("end"))
    begun = turns.join(ends, "conv_id").where("position < end").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id")


def render_conversations(conversations: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Each maximal conversation as text: ``conv_id``, ``part`` (from 0), ``n_turns`` and ``text``.

    A turn is its role in ``<|role|>``, a line break, its text and another line
    break; nulls are empty.  Joining the parts in order gives the conversation.
    """
    turns = hashed_turns(conversations).checkpoint()
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    rendered = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    sized = _running(kept.withColumn("rendered", rendered), chars=F.length(rendered).cast("long"))
    parts = sized.withColumn("part", F.expr(f"(chars - length(rendered)) div {part_chars}"))
    own = F.array_sort(F.collect_list(F.struct("position", "rendered")))["rendered"]
    return parts.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.array_join(own, "").alias("text"))


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The logged conversations, each once and whole, as training text."""
    return render_conversations(corpus_table(spark, root, "conversations"))
