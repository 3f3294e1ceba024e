r"""Chat formatting with a checked round trip.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``, with a line feed after it.  The reader is a deterministic parser
for exactly that grammar.  Every turn is first written as it is and parsed
again; where the parser does not give back one turn with the same role and text,
the content is escaped: a backslash is put between ``<`` and ``|`` (behind any
that stand there), so no control string can come from content, and the
parser takes one such backslash away.  Only conflicting content is changed.

Everything is column expressions.  A conversation becomes one row, as it is one
training example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
START_PATTERN = r"<\|im_start\|>"
LINE_MARK = "<|line|>"  # a line feed inside a role


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _read(piece: Column) -> Column:
    """Role and text of what follows one start mark: up to the first line feed, then up to the end mark."""
    role = F.substring_index(piece, "\n", 1)
    body = F.substr(piece, F.length(role) + 2)
    text = F.substr(body, F.lit(1), F.length(body) - len(END) - 1)
    return F.struct(F.replace(_unescape(role), F.lit(LINE_MARK), F.lit("\n")).alias("role"),
                    _unescape(text).alias("text"),
                    (F.endswith(body, F.lit(END + "\n")) & ~F.contains(text, F.lit(END))).alias("whole"))


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text, whole) read back from formatted text, in order."""
    pieces = F.split(formatted, START_PATTERN)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), _read)


def format_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds (start, length) in code points of ``formatted`` for the
    text of every turn whose role is ``learn_from``.  Turns are ordered by turn
    number; ties by role, then text, and repeated rows each stay a turn.  A null
    role or text counts as empty, a null turn number comes first, and rows with
    a null id form one conversation.  Other columns are ignored; an empty table
    gives an empty result.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = _write(F.col("role"), F.col("text"))
    rows = rows.withColumn("parsed", parse_turns(plain))
    first = F.get("parsed", F.lit(0))
    same = (F.size("parsed") == 1) & (first["role"] == F.col("role")) & (
        first["text"] == F.col("text")) & first["whole"]
    rows = rows.withColumn("same", F.coalesce(same, F.lit(False)))
    safe_role = F.replace(_escape(F.col("role")), F.lit("\n"), F.lit(LINE_MARK))
    rows = rows.select("id", F.struct(
        "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(safe_role).alias("as_role"),
        F.when(F.col("same"), F.col("text")).otherwise(_escape(F.col("text"))).alias("as_text")).alias("t"))
    grouped = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    frame = len(START) + 1

    def place(acc: Column, t: Column) -> Column:
        begin = acc["at"] + frame + F.length(t["as_role"])
        span = F.struct(begin.alias("start"), F.length(t["as_text"]).alias("length"))
        return F.struct((begin + F.length(t["as_text"]) + len(END) + 1).alias("at"),
                        F.when(t["role"] == learn_from, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans")), place, lambda acc: acc["spans"])
    text_of = F.array_join(F.transform("turns", lambda t: _write(t["as_role"], t["as_text"])), "")
    return grouped.select(F.col("id").alias(conversation), text_of.alias("formatted"), spans.alias("loss_spans"))


def digest_formatted(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text alone.

    ``turns_sha256`` covers role, line feed, text and line feed of every parsed
    turn; ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the
    loss spans.
    """
    read = formatted.select(conversation, "formatted", parse_turns(F.col("formatted")).alias("turns"),
                            F.array_join(F.transform("loss_spans", lambda s: _unescape(
                                F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conversation, F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
