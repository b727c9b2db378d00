"""Reply trees to formatted conversations.

Messages form trees by their ``parent``. Ancestors are found by joining the table with
itself: after k joins every message knows its ancestor 2**k steps up, so the number
of joins grows with the logarithm of the depth. The same joins add up the scores along
each branch. The best branches of each tree are chosen by mean score, expanded from
leaf to root by the stored steps, and formatted as one conversation each, with the
spans of the assistant's text, on which a model is trained.

Turns are written ``<|role|>``, line break, text, ``<|end|>``, line break. Inside texts
and roles a backslash becomes ``\\b`` and a bar ``\\p``, so no text can imitate a marker and
the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableforge.llm.common import stored

END = "<|end|>\n"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def _steps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """For each k the table of messages and their ancestors 2**k steps up; and each message's depth and score to its root.

    Conversations whose messages have all reached their root take no part in further joins.
    """
    conversation = Window.partitionBy("conv_id")
    marked = lambda rows: stored(rows.withColumn("open", F.bool_or(F.col("up").isNotNull()).over(conversation)), "reply-steps")
    at = marked(messages.select("conv_id", "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), F.coalesce(F.col("score"), F.lit(0.0)).alias("total")))
    steps, reached = [], at.where(~F.col("open"))
    while not (left := at.where("open")).isEmpty():
        steps.append(left.select("conv_id", "node", "up"))
        above = left.select("conv_id", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        at = marked(
            left.join(above, ["conv_id", "up"], "left").select(
                "conv_id", "node", F.col("_up").alias("up"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
                (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            )
        )
        reached = reached.unionByName(at.where(~F.col("open")))
        if len(steps) > 40:
            raise ValueError("a reply is its own ancestor")
    return steps, reached.drop("open")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the best root-to-leaf paths: conv_id, ``leaf``, node and ``place``, 1 at the root.

    ``messages`` has conv_id, node (unique in its conversation), parent (NULL at a
    root, an existing node otherwise) and score. Branches are ranked by mean score,
    then by their leaf, larger first. Replies that form a circle raise an error.
    """
    steps, reached = _steps(messages)
    parents = messages.where(F.col("parent").isNotNull()).select("conv_id", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("conv_id").orderBy((F.col("total") / F.col("depth")).desc(), F.col("node").desc())
    leaves = reached.join(parents, ["conv_id", "node"], "left_anti").withColumn("_rank", F.row_number().over(best))
    path = leaves.where(F.col("_rank") <= per_tree).select("conv_id", F.col("node").alias("leaf"), "node", F.col("depth").alias("place"))
    # Longest steps first: each distance to the leaf is a sum of different powers of two, so every ancestor comes up once.
    for k in range(len(steps) - 1, -1, -1):
        higher = path.join(steps[k].where(F.col("up").isNotNull()), ["conv_id", "node"])
        path = stored(path.unionByName(higher.select("conv_id", "leaf", F.col("up").alias("node"), (F.col("place") - 2**k).alias("place"))), "reply-paths")
    return path


def formatted(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen branch: conv_id, leaf, ``conversation`` and ``loss_spans``.

    Spans are code points of the conversation, the end exclusive, and hold exactly the
    assistant's texts. NULL texts and roles count as empty.
    """
    turn = messages.select("conv_id", "node", F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n")).alias("head"), escaped(F.col("text")).alias("body"), (F.col("role") == ASSISTANT).alias("loss"))
    rows = branches(messages, per_tree).join(turn, ["conv_id", "node"])
    upto = Window.partitionBy("conv_id", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(upto) - len(END)
    rows = rows.withColumn("span", F.when(F.col("loss"), F.struct((end - F.length("body")).alias("start"), end.alias("end"))))
    turns = F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"), "span")))
    grouped = rows.groupBy("conv_id", "leaf").agg(turns.alias("turns"))
    return grouped.select(
        "conv_id",
        "leaf",
        F.array_join(F.col("turns.turn"), "").alias("conversation"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def linear_replies(rows: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees of one branch, each turn a reply to the one before.

    Turns are numbered anew in order, NULL first; repeated turns follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    numbered = rows.select("conv_id", node.alias("node"), "role", "text")
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say: their turns, the text under the loss spans, and lengths in code points.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    whole = F.col("conversation")
    head_end = lambda turn: F.instr(turn, "|>")
    role = lambda turn: F.substring(turn, F.lit(3), head_end(turn) - 3)
    body = lambda turn: F.substring(turn, head_end(turn) + 3, F.length(turn))
    turns = F.filter(F.split(whole, r"<\|end\|>\n"), lambda turn: turn != "")
    said = F.transform(turns, lambda turn: F.concat(unescaped(role(turn)), F.lit("\n"), unescaped(body(turn)), F.lit("\n")))
    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(whole, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    read = conversations.select("conv_id", said.alias("said"), F.array_join(loss, "").alias("loss"), F.length(whole).cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
