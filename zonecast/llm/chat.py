"""Chat training texts from reply trees.

Messages point to the message they answer. Self-joins on those pointers, each doubling the
stretch that a path covers, enumerate every path from a root to a leaf. The paths of a tree
are ranked by the mean score of their messages, and each chosen one becomes one conversation:
a text with marked turns and the spans of it that a model is trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.workspace import cut_lineage

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
#: Turns of this role are what a model learns to say.
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Every ``<|`` gets one backslash more between its two characters, so that no control string
    is left and ``unescape`` restores the text exactly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """``root``, ``leaf`` and ``path`` (ids from root to leaf) for each leaf of ``messages`` (``id``,
    ``parent``). A message whose parent is null or isn't in the table is a root. Messages that
    answer each other in a circle have no root and lie on no path."""
    links = messages.select("id", "parent").distinct()
    known = links.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    paths = cut_lineage(links.join(known.distinct(), "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("above"), F.array("id").alias("path")))
    left, before = paths.where("above is not null").count(), None
    while left and left != before:
        upper = paths.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("path").alias("upper"))
        paths = cut_lineage(paths.join(upper, "above", "left").select(
            "id", F.col("next").alias("above"), F.concat(F.coalesce("upper", F.slice("path", 1, 0)), "path").alias("path")))
        left, before = paths.where("above is not null").count(), left
    leaves = paths.where("above is null").join(links.select(F.col("parent").alias("id")), "id", "left_anti")
    return leaves.select(F.col("path")[0].alias("root"), F.col("id").alias("leaf"), "path")


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path of ``messages`` (``id``, ``parent``, ``role``, ``text``, ``score``): ``root``,
    ``leaf``, ``rank`` (from 1, best first), ``formatted`` and ``loss_spans``, the start and end of each
    trained turn's text in it, counted in characters.

    The best ``branches`` paths of a tree are chosen, ties by leaf id. A null score counts as 0,
    null roles and texts as empty. Ids name messages: of rows that share one, the least by
    parent, role and text counts. Other columns are ignored."""
    fields = ["parent", "role", "text", "score"]
    rows = cut_lineage(messages.where("id is not null").groupBy("id").agg(F.min(F.struct(*fields)).alias("m")).select("id", "m.*"))
    steps = root_to_leaf_paths(rows).select("root", "leaf", F.posexplode("path").alias("turn", "id"))
    ranked = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    chosen = (steps.join(rows.select("id", F.coalesce("score", F.lit(0)).alias("score")), "id").groupBy("root", "leaf")
              .agg(F.avg("score").alias("score")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= branches))

    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    turns = (steps.join(chosen.select("leaf", "rank"), "leaf").join(rows, "id")
             .select("root", "leaf", "rank", "turn", head.alias("head"), escape(text).alias("body"), (role == TRAINED_ROLE).alias("trained")))
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(Window.partitionBy("root", "leaf", "rank").orderBy("turn")) - len(END)
    span = F.when(F.col("trained"), F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    parts = turns.withColumn("end", end).groupBy("root", "leaf", "rank").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span")))).alias("turns"))
    return parts.select("root", "leaf", "rank", F.array_join("turns.piece", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def thread(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch: every row
    answers the one before it. Rows of equal turn go by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    message = lambda place: F.struct("conv_id", place.alias("place"))
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
            .select(message(F.col("place")).alias("id"), F.when(F.col("place") > 1, message(F.col("place") - 1)).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = part.substr(F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|im_start\|>")) - 1, F.lit(0))), turn)


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that a model is trained on, as it stood before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        formatted.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each conversation's formatted text: its number of turns and the
    SHA-256 of all turns, the length and SHA-256 of the trained text, and the text's own length.
    Two pipelines that agree on these train a model on the same words."""
    formatted = format_trees(thread(conversations))
    turns = read_turns(F.col("formatted"))
    read = formatted.select(F.col("root.conv_id").alias("conv_id"), "formatted", turns.alias("turns"),
                            read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
