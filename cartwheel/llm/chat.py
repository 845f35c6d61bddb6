"""Turn reply trees into training conversations with a loss mask.

Messages that answer each other form trees.  Self-joins find all paths between
roots and leaves, the best-scored branches of each tree are chosen, and each
becomes one text.  Control strings mark the turns; where a message holds such a string
itself it is escaped, so the text can always be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint
from cartwheel.sources.tables import table_path


@dataclass(frozen=True)
class Template:
    """Control strings around a turn: ``start`` role ``then`` text ``end``.

    Each begins with ``<`` and goes on with something other than a backslash;
    a ``<`` inside a role or text gets a backslash behind it.
    """

    start: str = "<|im_start|>"
    then: str = "<|im_sep|>"
    end: str = "<|im_end|>"

    def __post_init__(self):
        if any(len(s) < 2 or s[0] != "<" or s[1] == "\\" or "<" in s[1:] for s in (self.start, self.then, self.end)):
            raise ValueError("a control string is '<', then other characters, the first of them no backslash")

    @staticmethod
    def escaped(text: Column) -> Column:
        return F.replace(text, F.lit("<"), F.lit("<\\"))

    @staticmethod
    def unescaped(text: Column) -> Column:
        return F.replace(text, F.lit("<\\"), F.lit("<"))

    def read(self, text: Column) -> Column:
        """The turns of a formatted conversation, as an array of role and text."""
        turns = F.split(text, f"\\Q{self.end}\\E")
        parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, f"\\Q{self.then}\\E"))
        return F.transform(
            parts, lambda p: F.struct(self.unescaped(F.substring(p[0], len(self.start) + 1, 2**31 - 1)).alias("role"), self.unescaped(p[1]).alias("text"))
        )


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the ``per_tree`` best paths from root to leaf of each tree: root, rank, turn (from 0) and at (the message).

    A path counts by the mean ``score`` of its messages, then by the id of its last
    one.  ``messages`` has unique ids; a message whose parent is null or missing is
    a root.  Messages that only answer each other in a circle have no root and
    belong to no path.

    Each self-join doubles how far a message looks towards its root, so trees of
    any depth take a number of rounds that is its logarithm.  The same jumps then
    lead from the chosen leaves back over all messages above them.
    """
    known = messages.select(F.col("id").alias("jump"))
    near = messages.select("id", F.col("parent_id").alias("jump"), F.coalesce("score", F.lit(0.0)).alias("total"))
    found = near.join(known, "jump", "left_semi").select("id", "jump", "total")
    roots = near.join(known, "jump", "left_anti").select("id", F.lit(None).cast(messages.schema["id"].dataType).alias("jump"), "total")
    # ``jump`` lies 2^k messages above, ``top`` is the last message before it, total and n sum up what lies between
    steps = [checkpoint(found.unionByName(roots).select("id", "jump", F.col("id").alias("top"), "total", F.lit(1).cast("bigint").alias("n")))]
    size = steps[0].count()
    while 1 << (len(steps) - 1) <= size and not steps[-1].where("jump is not null").isEmpty():
        above = steps[-1].select(F.col("id").alias("to"), F.col("jump").alias("_jump"), F.col("top").alias("_top"), F.col("total").alias("_total"), F.col("n").alias("_n"))
        further = steps[-1].where("jump is not null").join(above, F.col("jump") == F.col("to")).select(
            "id", F.col("_jump").alias("jump"), F.col("_top").alias("top"), (F.col("total") + F.col("_total")).alias("total"), (F.col("n") + F.col("_n")).alias("n")
        )
        steps.append(checkpoint(further.unionByName(steps[-1].where("jump is null"))))
    inner = messages.select(F.col("parent_id").alias("id"))
    leaves = steps[-1].where("jump is null").join(inner, "id", "left_anti")
    order = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("n")), "id")
    turns = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree).select(F.col("top").alias("root"), "rank", (F.col("n") - 1).alias("turn"), F.col("id").alias("at"))
    for k in range(len(steps) - 2, -1, -1):
        jumps = steps[k].where("jump is not null").select(F.col("id").alias("from"), "jump")
        here, there = F.struct("turn", "at"), F.struct((F.col("turn") - (1 << k)).alias("turn"), F.col("jump").alias("at"))
        both = F.array_compact(F.array(here, F.when(F.col("jump").isNotNull(), there)))
        turns = turns.join(jumps, F.col("at") == F.col("from"), "left").select("root", "rank", F.explode(both).alias("t")).select("root", "rank", "t.*")
    return turns


def format_conversations(messages: DataFrame, per_tree: int = 1, template: Template = Template(), learn_from: str = "assistant") -> DataFrame:
    """Format the ``per_tree`` best-scored branches of every reply tree.

    ``messages`` has the columns id, parent_id, role, text and score; others
    are not used.  Ids may be of any type that can be compared.  A null role or
    text counts as empty and a null score as 0.  Of rows that repeat an id one
    is taken; rows without an id are left out.  Branches of equal score are
    ranked by the id of their last message.  Returns root, rank, n_turns, text and loss: the
    intervals of ``text``, in characters, that hold what ``learn_from`` says.
    """
    row = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.col("score").cast("double").alias("score"))
    unique = messages.where("id is not null").groupBy("id").agg(F.max(row).alias("m")).select("id", "m.*")
    unique = checkpoint(unique)
    head = F.concat(F.lit(template.start), template.escaped(F.col("role")), F.lit(template.then))
    turns = (
        best_branches(unique, per_tree)
        .join(unique.select("id", "role", head.alias("head"), template.escaped(F.col("text")).alias("body")), F.col("at") == F.col("id"))
        .withColumn("size", F.char_length("head") + F.char_length("body") + len(template.end))
    )
    before = Window.partitionBy("root", "rank").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.char_length("head")
    turns = turns.withColumn("start", start).withColumn("stop", F.col("start") + F.char_length("body"))
    piece = F.struct("turn", "role", F.concat("head", "body", F.lit(template.end)).alias("piece"), "start", F.col("stop").alias("end"))
    whole = turns.groupBy("root", "rank").agg(F.sort_array(F.collect_list(piece)).alias("turns"))
    learnt = F.filter("turns", lambda t: t["role"] == learn_from)
    return whole.select(
        "root", "rank", F.size("turns").cast("bigint").alias("n_turns"), F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("text"),
        F.transform(learnt, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss"),
    )


def replies_in_turn(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", F.row_number().over(order).alias("n"), "role", "text")
    key = lambda n: F.struct("conv_id", n.alias("n"))
    return numbered.select(key(F.col("n")).alias("id"), F.when(F.col("n") > 1, key(F.col("n") - 1)).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from each text and from its loss mask."""
    template = Template()
    made = format_conversations(replies_in_turn(conversations), template=template)
    turns = F.array_join(F.transform(template.read(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda s: template.unescaped(F.substr("text", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
    return made.select("root.conv_id", F.size(template.read(F.col("text"))).cast("bigint").alias("n_turns"), turns.alias("turns"), learnt.alias("learnt"), "text").select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.char_length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.char_length("text").cast("bigint").alias("formatted_chars"),
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations")).select("conv_id", "turn", "role", "text")
