"""Chat training texts from records of different layouts.

A record's layout is recognised by a hash of its nested field paths, which selects a
declarative mapping to canonical turns: conversation, number, role and text. The turns are
written in one template, with control strings inside texts escaped, and a loss mask marks
the assistant's texts.

Defined cases: a null text is empty, and a null role is an empty role. Rows of one turn
number are ordered by role and text, and repeated rows are turns of their own. Columns
that no layout names are ignored if the others fit one; an unknown layout raises ValueError.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"

# Nested field paths of each known layout, with the SQL expression of its turns: an array
# of (turn, role, text). [] marks the elements of an array.
LAYOUTS = [
    (["conv_id", "role", "text", "turn"], "array(struct(turn, role, text))"),
    (["conv_id", "messages[].content", "messages[].role"],
     "transform(messages, (m, i) -> struct(i AS turn, m.role AS role, m.content AS text))"),
    (["conv_id", "conversations[].from", "conversations[].value"],
     "transform(conversations, (m, i) -> struct(i AS turn, "
     "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"),
    (["conv_id", "prompt", "response"],
     "array(struct(0 AS turn, 'user' AS role, prompt AS text), struct(1 AS turn, 'assistant' AS role, response AS text))"),
    (["conv_id", "input", "instruction", "output"],
     "array(struct(0 AS turn, 'user' AS role, concat_ws('\\n', instruction, nullif(input, '')) AS text), "
     "struct(1 AS turn, 'assistant' AS role, output AS text))"),
]


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """All paths to plain values, sorted: ``messages[].role`` for a field of an array's elements."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, T.StructType):
        dot = "." if prefix else ""
        return sorted(p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}{dot}{f.name}"))
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def select_mapping(schema: T.StructType) -> str:
    """The mapping for a table's layout, after dropping columns that no layout names if need be."""
    paths = field_paths(schema)
    if turns := MAPPINGS.get(fingerprint(paths)):
        return turns
    fitting = [known for known, _ in LAYOUTS if set(known) <= set(paths)]
    if not fitting:
        raise ValueError(f"no mapping for records with the fields {paths}")
    return MAPPINGS[fingerprint(max(fitting, key=len))]


def canonical_turns(*sources: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn of all sources, each of its own layout."""
    tables = [source.select("conv_id", F.explode(F.expr(select_mapping(source.schema))).alias("t"))
              .select("conv_id", F.col("t.turn").cast("long").alias("turn"), F.coalesce("t.role", F.lit("")).alias("role"),
                      F.coalesce("t.text", F.lit("")).alias("text")) for source in sources]
    turns = tables[0]
    for table in tables[1:]:
        turns = turns.unionByName(table)
    return turns


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, the ``formatted`` text and its ``loss_mask`` for every conversation.

    The mask lists (start, length) in characters of the assistant's texts in ``formatted``,
    without the marks around them. Roles are percent-encoded, so they hold no line end.
    """
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    piece = F.concat(head, escape(F.col("text")), F.lit(END + "\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = (turns.withColumn("piece", piece)
              .select("conv_id", F.row_number().over(order).alias("n"), "piece", F.length(head).alias("head"), "role",
                      F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("start")))
    spoken = F.when(F.col("role") == "assistant", F.struct(
        (F.col("start") + F.col("head")).cast("int").alias("start"),
        (F.length("piece") - F.col("head") - len(END) - 1).alias("length")))
    return pieces.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "piece"))), lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(spoken)).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, 2, F.size(parts))  # nothing stands before the first mark
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n\z", 1)).alias("text")))


def read_back(conversations: DataFrame) -> DataFrame:
    """Counts and digests of the turns, and of the text under the loss mask, read from the output."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss_mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"] + 1, m["length"]))), "")
    return (conversations.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
