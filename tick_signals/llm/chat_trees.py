"""Chat training texts from trees of replies.

Messages name the message they answer. Ancestor links are doubled by
self-joins, so a thread of n turns needs about log2(n) rounds; the same links
rank the leaves by the scores on their way and list the messages of each
chosen path. A path is then written as one conversation with turn marks,
escaped texts and a loss mask over the assistant's texts.

Both sides of every join grow with the messages, so each is a merge join and
never a broadcast, however well the staged links compress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.llm.common import staged

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates read as control marks, cut after their first character.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Control strings made harmless by one more backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def linear_replies(turns: DataFrame, conversation: str, order: list[str], role: str, text: str) -> DataFrame:
    """Messages of conversations whose rows simply follow each other.

    Rows with equal order keep their place by role and text, so repeated rows
    are repeated turns. A null conversation id is a conversation of its own.
    """
    at = F.row_number().over(Window.partitionBy(conversation).orderBy(*order, role, text))
    key = lambda n: F.concat_ws("#", F.coalesce(F.concat(F.lit("c"), F.col(conversation).cast("string")), F.lit("none")), n)
    rows = turns.withColumn("_at", at)
    return rows.select(
        F.struct(conversation).alias("tree"), key(F.col("_at")).alias("id"), F.when(F.col("_at") > 1, key(F.col("_at") - 1)).alias("parent"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"), F.lit(1.0).alias("score"),
    )


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Rows (tree, leaf, rank, depth, id) of the ``keep`` best root-to-leaf paths of each tree.

    ``messages`` has tree, id (unique), parent (null: a root) and score. A path
    ranks by its mean score, then its length, then its leaf's id. A message
    whose parent is missing counts as a root.
    """
    known = messages.select(F.col("id").alias("parent"))
    nodes = messages.join(known.hint("merge"), "parent", "left_semi").select("id", "parent")
    links = messages.select("tree", "id", F.coalesce("score", F.lit(0.0)).alias("total")).join(nodes.hint("merge"), "id", "left").select(
        "tree", "id", F.col("parent").alias("up"), "total", F.lit(1).alias("depth")
    )
    rounds = [staged(links, "chat-links")]
    while rounds[-1].where("up IS NOT NULL").limit(1).count():
        above = rounds[-1].select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("depth").alias("_depth"))
        # Only messages that haven't reached their root go on.
        joined = rounds[-1].where("up IS NOT NULL").join(above.hint("merge"), "up", "left")
        further = joined.select(
            "tree", "id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
        )
        rounds.append(staged(further.unionByName(rounds[-1].where("up IS NULL")), "chat-links"))
    leaves = rounds[-1].join(nodes.select(F.col("parent").alias("id")).hint("merge"), "id", "left_anti")
    order = Window.partitionBy("tree").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "id")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    path = staged(chosen.select("tree", F.col("id").alias("leaf"), "rank", "depth", "id"), "chat-paths")
    for k in range(len(rounds) - 2, -1, -1):
        jump = rounds[k].where("up IS NOT NULL").select("id", F.col("up").alias("_to"))
        further = path.join(jump.hint("merge"), "id").select("tree", "leaf", "rank", (F.col("depth") - 2**k).alias("depth"), F.col("_to").alias("id"))
        path = staged(path.unionByName(further), "chat-paths")  # else each round would double the plan
    return path


def formatted_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """One conversation text for each chosen path: tree, rank, formatted, loss_spans.

    ``loss_spans`` are (start, end) code points of the assistant's texts in
    ``formatted``, as escaped there.
    """
    turns = best_paths(messages, keep).join(messages.select("id", "role", "text").hint("merge"), "id")
    lead = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    pieces = turns.withColumn("_text", escape(F.col("text"))).withColumn("_piece", F.concat(lead, "_text", F.lit(END)))
    past = Window.partitionBy("leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("_piece")).over(past), F.lit(0)) + F.length(lead)
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.length("_text")).alias("end")))
    rows = pieces.withColumn("_span", span).groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(F.struct("depth", "_piece", "_span"))).alias("_turns"))
    return rows.select(
        "tree", "rank", F.array_join(F.col("_turns._piece"), "").alias("formatted"), F.filter(F.col("_turns._span"), lambda s: s.isNotNull()).alias("loss_spans")
    )


def turns_of(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    text = lambda p: F.substr(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 1 - len(END))
    return F.transform(parts, lambda p: F.struct(F.url_decode(role(p)).alias("role"), unescape(text(p)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped span by span."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and digests what can be read back.

    Null texts and roles count as empty; rows without a turn come first.
    """
    done = formatted_paths(linear_replies(conversations, "conv_id", ["turn"], "role", "text"))
    read = done.select("tree.conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
