"""Training samples from conversations, seen through the eyes of every participant.

For each speaker the dialogue is rendered with that speaker as the assistant and everybody else as
a user with a name.  Only the speaker's own words are to be learned; the sample says where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.tables import read, saved
from keyline.operators.ordering import positions

#: Characters in one sample, each message counted with MESSAGE more; a longer conversation continues in further parts.
PART, MESSAGE = 1 << 20, 256
#: Parts end with a block of so many turns, and the last BEFORE of these are shown again.
BLOCK, BEFORE = 64, 16
#: System messages shown again in later parts.
RULES = 64


def _divided(said: DataFrame, limit: int, instructions: str) -> DataFrame:
    """``said`` with ``part``, and with the turns that later parts show again, which are ``known``."""
    placed = positions(said, [F.col(c) for c in ("conv_id", "turn", "role", "content")])
    # Counted from the conversation's own first turn, so that other conversations don't move its parts.
    opens = placed.groupBy(F.col("conv_id").alias("of")).agg(F.min("pos").alias("first"))
    placed = placed.join(opens, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("pos", F.col("pos") - F.col("first")).drop("of", "first")
    placed = placed.withColumn("block", F.floor(F.col("pos") / BLOCK))
    sizes = placed.groupBy(F.col("conv_id").alias("of"), F.col("block").alias("b")).agg(F.sum(F.length("content") + MESSAGE).alias("size"))
    so_far = Window.partitionBy("of").orderBy("b")
    blocks = sizes.withColumn("part", F.floor((F.sum("size").over(so_far) - F.col("size")) / limit)).withColumn("next", F.lead("part").over(so_far))
    blocks = saved(blocks, "conversation-blocks")
    rows = placed.join(blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("b"))).drop("of", "b", "size", "block")
    before = rows.where((F.col("next") > F.col("part")) & (F.col("pos") % BLOCK >= BLOCK - BEFORE)).withColumn("part", F.col("next"))
    first = F.row_number().over(Window.partitionBy("conv_id").orderBy("pos"))
    rules = rows.where(F.col("role") == instructions).withColumn("nth", first).where(F.col("nth") <= RULES)
    later = blocks.select("of", F.col("part").alias("later")).distinct()
    rules = rules.join(later, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("later") > F.col("part"))).withColumn("part", F.col("later"))
    columns = [*said.columns, "part"]
    known = before.select(*columns).union(rules.select(*columns)).distinct()
    return rows.select(*columns, F.lit(False).alias("known")).union(known.withColumn("known", F.lit(True)))


def perspectives(turns: DataFrame, limit: int = PART, instructions: str = "system") -> DataFrame:
    """(conv_id, speaker, part, messages, text, learn) for every speaker of every conversation.

    ``turns`` has (conv_id, turn, role, text), where ``role`` names the speaker.  ``messages`` lists
    (role, name, content, learn); ``text`` renders them, and ``learn`` gives the (start, end) of the
    speaker's words in it, in characters.

    A conversation is one sample, part 0, unless it is larger than ``limit``.  Then its speakers get
    the parts in which they say something.  Later parts open with the first system messages and the
    last turns before them, of which nothing is to be learned again.

    Marks of turns inside a message or name are broken up in ``text`` (``< |im_end|>``), so that nobody's
    words can open a turn of their own; ``messages`` has them as they were.

    Turns of ``instructions`` stay system messages and are nobody's view.  A turn without a role is a
    user's without a name.  Null texts are empty, repeated rows count once, and turns with the same
    number follow in the order of role and text; turns without a number come first.
    """
    said = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("content"))
    sizes = said.groupBy(F.col("conv_id").alias("of")).agg(F.sum(F.length("content") + MESSAGE).alias("size"))
    # All others would come out of the division as they are, in part 0.
    large, same = saved(sizes.where(F.col("size") > limit).select("of"), "large-conversations"), F.col("conv_id").eqNullSafe(F.col("of"))
    whole = said.join(large, same, "left_anti").distinct().withColumns({"part": F.lit(0).cast("long"), "known": F.lit(False)})
    rows = whole.union(_divided(said.join(large, same, "left_semi").distinct(), limit, instructions))
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "content", "known"))).alias("turns"))
    speaking = F.filter("turns", lambda t: ~t["known"] & t["role"].isNotNull() & (t["role"] != instructions))
    views = parts.withColumn("speaker", F.explode(F.array_distinct(F.transform(speaking, lambda t: t["role"]))))

    def message(t: Column) -> Column:
        own = F.coalesce(t["role"] == F.col("speaker"), F.lit(False))
        system = F.coalesce(t["role"] == instructions, F.lit(False))
        return F.struct(
            F.when(own, "assistant").when(system, "system").otherwise("user").alias("role"),
            F.when(~own & ~system, t["role"]).alias("name"),
            t["content"].alias("content"),
            (own & ~t["known"]).alias("learn"),
        )

    def plain(words: Column) -> Column:
        return F.regexp_replace(words, r"<\|(im_start|im_end)\|>", "< |$1|>")

    def head(m: Column) -> Column:
        name = F.concat(F.lit(" name="), F.regexp_replace(plain(m["name"]), r"[\r\n]", " "))
        return F.concat(F.lit("<|im_start|>"), m["role"], F.coalesce(name, F.lit("")), F.lit("\n"))

    end = "<|im_end|>\n"

    def place(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + F.length(head(m))
        stop = start + F.length(plain(m["content"]))
        span = F.array(F.struct(start.alias("start"), stop.alias("end")))
        return F.struct((stop + len(end)).alias("at"), F.when(m["learn"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (
        views.select("conv_id", "speaker", "part", F.transform("turns", message).alias("messages"))
        .withColumn("text", F.array_join(F.transform("messages", lambda m: F.concat(head(m), plain(m["content"]), F.lit(end))), ""))
        .withColumn("learn", F.aggregate("messages", nothing, place, lambda x: x["spans"]))
    )


def speaker_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations of the corpus from every participant's perspective."""
    return perspectives(read(spark, base_dir, "conversations"))
