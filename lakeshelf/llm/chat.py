"""Chat transcripts from event logs: fold streamed pieces into messages, render them as training text.

An event belongs to a message of a conversation.  ``delta`` adds text to the
message, ``edit`` replaces what it says, ``regenerate`` discards it so that
later deltas write it anew.  Folding needs only a message's own events, so a
conversation with very many messages is spread over many tasks.

Messages are rendered as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break.  Wherever a text itself has ``<|``, backslashes
between both characters keep it apart from the marks; :func:`parse` undoes that.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

_MESSAGE = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def fold(events: DataFrame) -> DataFrame:
    """Final messages of logs with ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``.

    Returns ``conv_id``, ``seq`` (of the message's first event), ``message``,
    ``role`` (the last one given) and ``text``.  Events of a message that share
    a ``seq`` apply in the order regenerate, edit, delta, then by text.  Null
    texts and kinds count as empty text and delta; a message may end up empty.
    """
    kind = F.when(F.col("kind") == "regenerate", 0).when(F.col("kind") == "edit", 1).otherwise(2)
    last_reset = F.array_max(F.transform("log", lambda e: F.when(e.kind < 2, F.struct(e.seq, e.kind, e.text))))
    live = F.filter("log", lambda e: F.col("reset").isNull() | (F.struct(e.seq, e.kind, e.text) >= F.col("reset")))
    return (events.groupBy("conv_id", "message")
            .agg(F.array_sort(F.collect_list(F.struct("seq", kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role"))).alias("log"))
            .withColumn("reset", last_reset)
            .select("conv_id", F.array_min("log.seq").alias("seq"), "message",
                    F.get(F.reverse(F.filter("log.role", lambda r: r.isNotNull())), F.lit(0)).alias("role"),
                    F.array_join(F.transform(live, lambda e: F.when(e.kind > 0, e.text).otherwise("")), "").alias("text")))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """Add ``formatted`` to messages, and where its loss mask starts and ends.

    ``loss_start`` and ``loss_end`` count characters of ``formatted``; they
    enclose the text of messages of the role ``learned`` and are equal for
    others.  A conversation's training text is its messages' ``formatted`` in
    order of ``seq`` and ``message``.  Null roles count as empty, null texts too.
    """
    role = F.regexp_replace(F.regexp_replace(_escaped(F.coalesce("role", F.lit(""))), "%", "%25"), "\n", "%0A")
    text = _escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    length = F.when(F.col("role") == learned, F.length(text)).otherwise(0)
    return (messages.withColumn("formatted", F.concat(head, text, F.lit(END + "\n")))
            .withColumn("loss_start", F.length(head)).withColumn("loss_end", F.length(head) + length))


def unescape(text: str) -> str:
    """Undo the escaping of control strings in a rendered text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of the messages in a rendered text."""
    return [(unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)) for role, text in _MESSAGE.findall(formatted)]
