"""Format conversations as training examples: one for every assistant reply.

Each assistant turn becomes an example of its own. Its context is everything
said before it in the conversation, and only the reply itself is trainable.
The context of a late reply contains that of every earlier one, so the formatted
conversation is stored once, turn by turn, and an example names the part of it
that it takes: the first ``context_chars`` characters and the reply after them.
Storage stays in proportion to the input even for a conversation of millions of
turns; ``example_texts`` writes examples out in full where a trainer needs that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` of a text, so that no text can hold a control string.

    ``<|`` with backslashes between the two characters gets one more, which makes this reversible.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), one row each.

    Returns conv_id, position (0, 1, ... in the order of turn), start (the
    number of formatted characters before it) and formatted. Turns with the same
    number follow each other by role and text; null numbers come first. A null
    role or text is an empty one. Rows without conv_id form one conversation.
    Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    formatted = F.concat(F.lit(OPEN), escape(role), F.lit("\n"), escape(text), F.lit(CLOSE + "\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.select("conv_id", "turn", "role", "text", formatted.alias("formatted")).select(
        "conv_id",
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        (F.sum(F.length("formatted").cast("long")).over(before) - F.length("formatted")).alias("start"),
        "formatted",
    )


def expand_replies(formatted: DataFrame) -> DataFrame:
    """One example for each assistant turn of ``format_turns``' result.

    Returns conv_id, position, context_chars, example_chars and the trainable
    range loss_start to loss_end, in characters of the formatted conversation.
    The markers around the reply are context, and so is its role.
    """
    head = f"{OPEN}{TRAINED_ROLE}\n"
    first = F.col("start") + len(head)
    end = F.col("start") + F.length("formatted")
    return formatted.where(F.col("formatted").startswith(head)).select(
        "conv_id",
        "position",
        F.col("start").alias("context_chars"),
        end.alias("example_chars"),
        first.alias("loss_start"),
        (end - len(CLOSE) - 1).alias("loss_end"),
    )


def example_texts(formatted: DataFrame, examples: DataFrame) -> DataFrame:
    """Write examples out in full: conv_id, position, text, and the trainable range within it.

    The result grows with the square of a conversation's length; choose the examples accordingly.
    """
    turns = formatted.select("conv_id", F.col("position").alias("turn"), "formatted")
    met = examples.join(turns, examples["conv_id"].eqNullSafe(turns["conv_id"]) & (turns["turn"] <= examples["position"]))
    told = met.groupBy(examples["conv_id"], "position", "loss_start", "loss_end").agg(
        F.array_sort(F.collect_list(F.struct("turn", "formatted"))).alias("turns")
    )
    text = F.array_join(F.transform("turns", lambda turn: turn["formatted"]), "")
    return told.select("conv_id", "position", text.alias("text"), "loss_start", "loss_end")


_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*)" + re.escape(CLOSE) + "\n", re.DOTALL)
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long"


def read_back(formatted: DataFrame, examples: DataFrame) -> DataFrame:
    """Digest every conversation from its formatted turns and examples.

    Returns per conversation the number of turns, the digest of ``role``, line
    end, ``text``, line end of each turn, and the number of characters and the
    digest of all trainable text, all of it unescaped. A conversation passes
    through its task turn by turn and is never held as a whole.
    """
    marked = formatted.join(
        examples.select(F.col("conv_id").alias("example_of"), F.col("position").alias("reply"), "loss_start", "loss_end"),
        F.col("conv_id").eqNullSafe(F.col("example_of")) & (F.col("position") == F.col("reply")),
        "left",
    )
    columns = ["conv_id", "position", "start", "formatted", "loss_start", "loss_end"]
    ordered = marked.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_digest, DIGESTS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in DIGESTS.split(", ")]
    open_id, state, done = None, None, []

    def close() -> None:
        if state:
            done.append((open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]))

    for batch in batches:
        for conv_id, position, start, formatted, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                close()
                open_id, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            role, text = (unescape(part) for part in _TURN.fullmatch(formatted).groups())
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[4] += len(formatted)
            if loss_start is not None:
                trained = unescape(formatted[loss_start - start : loss_end - start])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[5] += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
            done = []
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
