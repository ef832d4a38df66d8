"""Turn reply trees into training conversations.

Messages name the message they reply to.  Repeated self-joins let every
message jump over twice as many ancestors each time, until it reaches the
root.  The paths that end in a leaf are ranked by score, and the same jumps
list the messages of each chosen one, which becomes one conversation with
marked turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutspark.llm.common import written

#: Control strings of the template, and those of a widespread chat format.
CONTROLS = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]")
CONTROL = re.compile("|".join(re.escape(x) for x in ("\\", *CONTROLS)))
TURN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)
LEARNED_ROLE = "assistant"  #: whose texts count towards the loss


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Messages of each root-to-leaf path: ``tree, leaf, rank, score, place, node``.

    ``messages`` holds ``tree, node, parent, score``, each node once.  Paths of a
    tree are ranked by summed score, ties to the smaller leaf, and ``best`` keeps
    the first of them.  A reply to a missing message starts a path of its own.
    Messages that reply into a circle have no root and are in no path.

    While paths are measured each message holds one pointer, and only chosen
    paths are listed, so work grows with a thread's length and not its square.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    parents = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    every = written(nodes.join(parents, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("above"), "score", F.lit(1).alias("length")
    ))
    # Messages that have reached their root are done; only the others jump on.
    done, climbing, jumps = every.where("above is null"), every.where("above is not null"), []
    left = climbing.count()
    while left:
        jumps.append(climbing.select("tree", "node", "above"))
        upper = done.unionByName(climbing).select(
            "tree", F.col("node").alias("above"), *[F.col(c).alias(f"upper_{c}") for c in ("above", "score", "length")]
        )
        climbed = written(climbing.join(upper, ["tree", "above"]).select(
            "tree", "node", F.col("upper_above").alias("above"),
            *[(F.col(c) + F.col(f"upper_{c}")).alias(c) for c in ("score", "length")],
        ))
        done, climbing = done.unionByName(climbed.where("above is null")), climbed.where("above is not null")
        # Every round reaches the root of some path; what is left when none does runs in circles.
        before, left = left, climbing.count()
        if left == before:
            break
    replied = nodes.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    leaves = done.drop("above").join(replied, ["tree", "node"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
    ranked = leaves.withColumn("rank", F.row_number().over(order))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    listed = ranked.select("tree", F.col("node").alias("leaf"), "rank", "score", F.col("length").alias("place"), "node")
    for level, jump in enumerate(jumps):
        # What is listed so far, and the same again from 2 ** level messages higher up.
        listed = written(listed)
        higher = listed.join(jump, ["tree", "node"]).select(
            "tree", "leaf", "rank", "score", (F.col("place") - 2**level).alias("place"), F.col("above").alias("node")
        )
        listed = listed.unionByName(higher)
    return listed


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation per path: ``tree, leaf, rank, score, formatted, loss_starts, loss_ends``.

    ``messages`` also holds ``role`` and ``text`` (null: empty).  ``best``
    keeps the best paths of each tree by summed score, ties to the smaller
    leaf.  The loss spans are character offsets into ``formatted``.
    """
    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        branches(messages, best).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy("tree", "leaf", "rank", "score")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    schema = (
        "tree long, leaf long, rank int, score double, formatted string, "
        "loss_starts array<long>, loss_ends array<long>"
    )
    return turns.mapInPandas(format_frames, schema)


def format_frames(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in frame.pop("turns")]
        yield frame.assign(
            formatted=[text for text, _ in made],
            loss_starts=[[a for a, _ in spans] for _, spans in made],
            loss_ends=[[b for _, b in spans] for _, spans in made],
        )


def escape(text: str) -> str:
    """Text in which no control string stands; ``unescape`` restores it."""
    return CONTROL.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.?)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans that count towards the loss."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"<s>[ROLE]{escape(role)}[/ROLE]", escape(text)
        if role == LEARNED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, "</s>"]
        length += len(head) + len(body) + 4
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def as_replies(conversations: DataFrame, score: Column | None = None) -> DataFrame:
    """Rows of plain conversations as messages that reply to the one before.

    Rows of one ``conv_id`` follow by turn; equal turns by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.withColumn("node", node).select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role", "text", (F.lit(1.0) if score is None else score).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the output."""
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return format_trees(as_replies(conversations), best=1).mapInPandas(digest_frames, schema)


def digest_frames(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for frame in frames:
        turns = [read_turns(text) for text in frame["formatted"]]
        loss = [
            "".join(unescape(text[a:b]) for a, b in zip(starts, ends, strict=True))
            for text, starts, ends in zip(frame["formatted"], frame["loss_starts"], frame["loss_ends"], strict=True)
        ]
        yield pd.DataFrame({
            "conv_id": frame["tree"],
            "n_turns": [len(x) for x in turns],
            "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in x)) for x in turns],
            "loss_chars": [len(x) for x in loss],
            "loss_sha256": [digest(x) for x in loss],
            "formatted_chars": [len(x) for x in frame["formatted"]],
        })
