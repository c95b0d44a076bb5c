"""Conversations from reply trees, formatted for chat training.

Messages form trees: a conversation's root, replies to it, replies to those. Self-joins that
double the distance climbed each time give every message its depth and the summed score of
its path from the root, in as many joins as the logarithm of the longest path. The
best-scored leaves of each tree name the branches to keep, and each branch becomes one text.

A formatted turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line
break. Control strings inside texts get a backslash after their first character, which is
taken out again on reading, so a text can never open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washbay.llm.common import plain_columns
from washbay.storage import RunFolder

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character, "<" or "[", of control strings in common chat templates.
_CONTROL = r"(\|[a-z_]+\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Break up control strings: one backslash more between their first character and the rest."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def _line(role: Column) -> Column:
    """A role as one line of text without control strings."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best-scored root-to-leaf paths of every tree, one row per message on them.

    ``messages`` has tree, node, parent and score, and holds a node of a tree once. Returns tree, branch (1 for the
    best), leaf, node and depth (0 at the root).
    """
    folder = RunFolder(messages.sparkSession, "branches")
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(1).alias("known"))
    # In table k, up is the ancestor 2^k replies above, NULL past the root; depth and total cover the way there.
    jump = messages.join(known, ["tree", "parent"], "left").select(
        "tree",
        "node",
        F.when(F.col("known") == 1, F.col("parent")).alias("up"),
        F.coalesce("known", F.lit(0)).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"),
    )
    # Messages leave the climb once past their root, so later steps only handle the longest paths.
    level = folder.write(jump, "jump-0")
    climbing, rooted = [level.where("up IS NOT NULL")], level.where("up IS NULL")
    open_before = None
    while (still_open := climbing[-1].count()) not in (0, open_before):
        open_before = still_open  # unchanged: only replies in a circle are left
        above = rooted.union(climbing[-1]).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("rest")
        )
        jump = climbing[-1].join(above, ["tree", "up"]).select(
            "tree",
            "node",
            F.col("next").alias("up"),
            (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("rest")).alias("total"),
        )
        level = folder.write(jump, f"jump-{len(climbing)}")
        climbing.append(level.where("up IS NOT NULL"))
        rooted = rooted.union(level.where("up IS NULL"))
    answered = climbing[0].select("tree", F.col("up").alias("node")).distinct()
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    leaves = rooted.join(answered, ["tree", "node"], "left_anti").withColumn("branch", F.row_number().over(order))
    path = leaves.where(F.col("branch") <= keep).select("tree", "branch", F.col("node").alias("leaf"), "node")
    # Climbing by every power of two, largest first, reaches each ancestor exactly once.
    for k in reversed(range(len(climbing) - 1)):
        steps = climbing[k].select("tree", "node", "up")
        climbed = path.join(steps, ["tree", "node"]).select("tree", "branch", "leaf", F.col("up").alias("node"))
        path = folder.write(path.union(climbed), f"path-{k}")
    return path.join(rooted.select("tree", "node", "depth"), ["tree", "node"])


def format_conversations(messages: DataFrame, keep: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The ``keep`` best branches of every reply tree, each as one chat text with its loss mask.

    ``messages``: tree, node, parent (NULL at a root), role, text, score (other columns are ignored).
    A branch's score is the sum over its messages, NULL counting as 0; ties go to the smaller leaf.
    NULL role or text counts as empty, and NULL is a tree like any other. Of rows that repeat a node, the one with
    the smallest parent, role and text stands. A message whose parent is missing is a
    root; messages that reply to each other in a circle have none and are left out.

    Returns tree, branch, leaf, n_turns, formatted and loss, an array of (start, length) spans in
    code points that cover the texts of ``learn_from`` turns and nothing else.
    """
    unique = (
        messages.groupBy(F.struct(F.col("tree")).alias("tree"), "node")
        .agg(
            F.min(
                F.struct(
                    "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score"
                )
            ).alias("m")
        )
        .where("node IS NOT NULL")
        .select("tree", "node", "m.*")
    )
    chosen = best_branches(unique.select("tree", "node", "parent", "score"), keep)
    head = F.concat(F.lit(START), _line(F.col("role")), F.lit("\n"))
    turns = chosen.join(unique.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree", "branch", "leaf", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body")
    )
    before = Window.partitionBy("tree", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("start", F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct(
        "depth",
        F.concat("head", "body", F.lit(END)).alias("turn"),
        F.when(F.col("role") == learn_from, F.struct("start", F.length("body").cast("long").alias("length"))).alias("span"),
    )
    joined = placed.groupBy("tree", "branch", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return joined.select(
        F.col("tree.tree").alias("tree"),
        "branch",
        "leaf",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", "turns.turn").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    lines = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.split(turn, "\n", 2))
    return F.transform(
        lines,
        lambda line: F.struct(_role(F.substring(line[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(line[1]).alias("text")),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.concat_ws(
        "",
        F.transform(loss, lambda span: unescape(F.substring(formatted, (span.start + 1).cast("int"), span.length.cast("int")))),
    )
