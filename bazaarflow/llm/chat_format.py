"""Chat formatting of reply trees.

Messages refer to the message that they answer, so a conversation may branch.  Iterative
self-joins lead from every message to the first one, the last replies are ranked by the score
of their paths, and each chosen path becomes one conversation in a chat template.  Messages
keep pointers, not paths; only the chosen paths are ever written out.

The template wraps a turn as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a
line feed.  Where a text holds ``<|`` itself, a backslash goes between the two characters (one
more if there are some already), so that no text can open or close a turn, and reading the
output back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle

START, END, LINE_FEED = "<|im_start|>", "<|im_end|>\n", "<|line_feed|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on one line, so their line feeds become a control string of their own."""
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_FEED))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE_FEED), F.lit("\n")))


def link_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, node, parent, role, text, score`` from rows that are already in turn order.

    Each row answers the one before it.  Rows with the same turn number follow each other by
    role and text, so none is lost.  Null roles and texts are empty.  Rows with a null ``conv_id``
    are one conversation.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = filled.withColumn("node", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("conv_id", "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _join_in_conversation(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``conv_id`` and ``key``.  Rows with a null ``conv_id`` are one conversation."""
    right = right.withColumnsRenamed({"conv_id": "__conv_id", key: "__key"})
    same = F.col("conv_id").eqNullSafe(F.col("__conv_id")) & (F.col(key) == F.col("__key"))
    return left.join(right, same, how).drop("__conv_id", "__key")


def last_replies(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``conv_id, leaf, depth, score`` of all last replies, and the pointers of each round.

    ``score`` is the sum over the path from the first message (null counts as 0), ``depth`` its
    length.  In round k every message points to the one 2^k above it, which gives the next
    round's pointers in one join, so a tree of depth d takes log2(d) rounds.  A message whose
    parent is missing starts a tree of its own; messages that answer each other in a circle are
    in no path.
    """
    links = messages.select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = links.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = _join_in_conversation(links, known, "parent", "left")
    found = settle(links.select("conv_id", "node", F.when(F.col("known"), F.col("parent")).alias("above"), "score", F.lit(1).alias("depth")))
    done, rounds, longest = found.where("above is null"), [found.where("above is not null")], None
    while not rounds[-1].isEmpty():  # only messages that haven't reached the first one go on
        if longest is None:
            longest = messages.groupBy("conv_id").count().agg(F.max("count")).first()[0]
        if 1 << len(rounds) - 1 >= longest:  # no path is longer than its conversation: only circles are left
            break
        upper = done.unionByName(rounds[-1]).select(
            "conv_id", F.col("node").alias("above"), F.col("above").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further")
        )
        joined = _join_in_conversation(rounds[-1], upper, "above")
        found = settle(joined.select("conv_id", "node", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("further")).alias("depth")))
        done = done.unionByName(found.where("above is null"))
        rounds.append(found.where("above is not null"))
    inner = messages.select("conv_id", F.col("parent").alias("node")).where("parent is not null")
    leaves = _join_in_conversation(done, inner, "node", "left_anti")
    return leaves.select("conv_id", F.col("node").alias("leaf"), "depth", "score"), rounds


def path_steps(leaves: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """The columns of ``leaves`` with ``place`` (1 for the first message) and ``node``, one row for
    each message on their paths."""
    columns = [*leaves.columns, "place", "node"]
    steps = leaves.select("*", F.col("depth").alias("place"), F.col("leaf").alias("node"))
    whole = steps.where("depth <= 1")
    for k, pointers in enumerate(rounds):
        # What is found so far lies less than 2^k above the leaf; the same again lies 2^k higher.
        longer = steps.where(F.col("depth") > 1 << k)
        if k and longer.isEmpty():
            break
        found = _join_in_conversation(longer, pointers.select("conv_id", "node", "above"), "node", "left")
        higher = F.when(F.col("above").isNotNull(), F.struct((F.col("place") - (1 << k)).alias("place"), F.col("above").alias("node")))
        both = F.explode(F.array_compact(F.array(F.struct("place", "node"), higher)))
        steps = settle(found.select(*leaves.columns, both.alias("step")).select(*leaves.columns, "step.*"))
        whole = whole.unionByName(steps.where(F.col("depth") <= 2 << k).select(*columns))
    return whole


def reply_paths(messages: DataFrame) -> DataFrame:
    """``conv_id, leaf, path, score``: all paths from a first message to a last reply, as node
    numbers from the first message on."""
    steps = path_steps(*last_replies(messages)).groupBy("conv_id", "leaf", "score")
    return steps.agg(F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("path")).select("conv_id", "leaf", "path", "score")


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``conv_id, branch, score, formatted, loss_spans`` for the best ``per_tree`` paths.

    ``messages`` has conv_id, node (unique in its conversation), parent, role, text, score.  Ties
    in score go to the longer path, then to the smaller last node.  ``loss_spans`` are start and
    length, in code points, of the assistant texts in ``formatted``: what a model is trained on.
    """
    leaves, rounds = last_replies(messages)
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("depth"), "leaf")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= per_tree)
    steps = path_steps(chosen, rounds).select("conv_id", "branch", "score", "place", "node")
    texts = _join_in_conversation(steps, messages.select("conv_id", "node", "role", "text"), "node")
    head = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turn = F.struct("place", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == TRAINED_ROLE).alias("trained"))
    turns = texts.groupBy("conv_id", "branch", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")

    def extend(state: Column, t: Column) -> Column:
        start = state["end"] + F.length(t["head"])
        span = F.struct(start.alias("start"), F.length(t["body"]).alias("length"))
        spans = F.when(t["trained"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + F.length(t["body"]) + len(END)).alias("end"), spans.alias("spans"))

    none = F.expr("struct(0 as end, cast(array() as array<struct<start: int, length: int>>) as spans)")
    spans = F.aggregate("turns", none, extend)["spans"]
    return turns.select("conv_id", "branch", "score", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the template again: adds ``turns`` (role, text) and ``loss_text``."""
    parts = F.slice(F.split("formatted", r"<\|im_end\|>\n"), F.lit(1), F.size(F.split("formatted", r"<\|im_end\|>\n")) - 1)

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(unescape_role(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescape(text).alias("text"))

    marked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.withColumns({"turns": F.transform(parts, parse), "loss_text": F.array_join(marked, "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what reading the output back gives."""
    back = read_back(format_conversations(link_turns(turns)))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return conversation_digests(read_table(spark, folder, "conversations"))
