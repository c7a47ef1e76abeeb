"""Conversations in various JSON layouts, turned into one chat format with a loss mask.

The layout of a record is told from a hash of its field names, nested ones included, which selects
how its fields become turns.  Fields that no layout uses, such as an id, do not count.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

_turn = "named_struct('role', {}, 'text', coalesce({}, ''))".format
_named = "case {0} when 'human' then 'user' when 'gpt' then 'assistant' else coalesce({0}, '') end".format
#: The fields a layout needs, those that the first of its turns may lack, the schema of the record ``r``
#: and its turns as an SQL expression.
LAYOUTS = [
    (["prompt", "response"], [], "prompt string, response string",
     f"array({_turn("'user'", 'r.prompt')}, {_turn("'assistant'", 'r.response')})"),
    (["instruction", "output"], [], "instruction string, output string",
     f"array({_turn("'user'", 'r.instruction')}, {_turn("'assistant'", 'r.output')})"),
    (["input", "instruction", "output"], [], "instruction string, input string, output string",
     f"array({_turn("'user'", "concat_ws('\n\n', r.instruction, nullif(r.input, ''))")}, {_turn("'assistant'", 'r.output')})"),
    (["messages"], ["messages.content", "messages.role"], "messages array<struct<role string, content string>>",
     f"transform(r.messages, m -> {_turn("coalesce(m.role, '')", 'm.content')})"),
    (["conversations"], ["conversations.from", "conversations.value"], "conversations array<struct<`from` string, value string>>",
     f"transform(r.conversations, m -> {_turn(_named('m.`from`'), 'm.value')})"),
]
#: Field paths that tell layouts apart.  ``system`` may come with each layout and then is the first turn.
KNOWN = sorted({"system", *[path for needed, more, *_ in LAYOUTS for path in needed + more]})
START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that steer a model, after their first character.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def field_paths(record: Column, only: list[str] | None = None) -> Column:
    """Names of a JSON object's fields, and of the fields of the first object in each array; of these,
    those in ``only`` if given."""
    names = F.json_object_keys(record)
    nested = F.transform(names, lambda n: F.transform(
        F.coalesce(F.json_object_keys(F.call_function("get_json_object", record, F.concat(F.lit("$."), n, F.lit("[0]")))),
                   F.array().cast("array<string>")), lambda inner: F.concat(n, F.lit("."), inner)))
    paths = F.concat(names, F.flatten(nested))
    return F.array_join(F.sort_array(F.filter(paths, lambda p: p.isin(only)) if only else paths), ",")


def escape(text: Column) -> Column:
    """Control strings with a backslash after their first character, or one more than before."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``, an array of role and text, from the JSON in ``record``.  It is null
    for what is not a JSON object and where the fields fit no layout, or more than one; null texts are empty."""
    layout = f"_{uuid.uuid4().hex}"  # a name that no record table has
    turns = "case"
    for needed, more, schema, expression in LAYOUTS:
        present = [needed + list(some) for n in range(len(more) + 1) for some in combinations(more, n)]
        for system in ([], ["system"]):
            hashes = ", ".join(f"xxhash64('{','.join(sorted(p + system))}')" for p in present)
            kind = f"{schema}, system string" if system else schema
            spoken = f"concat(array({_turn("'system'", 'r.system')}), {expression})" if system else expression
            turns += f" when {layout} in ({hashes}) then transform(array(from_json(record, '{kind}')), r -> {spoken})[0]"
    return (records.withColumn(layout, F.xxhash64(field_paths(F.col("record"), KNOWN)))
            .withColumn("turns", F.expr(turns + " end")).drop(layout))


def unknown_layouts(records: DataFrame) -> DataFrame:
    """(fields, records): how many records of each set of fields have no turns.  ``fields`` is null for
    what is not a JSON object."""
    return (canonical_turns(records).filter("turns is null").groupBy(field_paths(F.col("record")).alias("fields"))
            .agg(F.count("*").alias("records")))


def format_chat(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``segments``, pieces of text that make up the formatted chat in order,
    each with ``loss``: whether a model is to learn it.  That is the text of the assistant only.

    Control strings inside texts are escaped, so that none but the format's own are left.  Line
    breaks in a role become spaces.  No turns give no segments; null turns give null.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), escape(F.translate(t["role"], "\n", " ")), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END), F.lit(False)))))
    return conversations.withColumn("segments", segments)


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns, role and text, of a formatted chat."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    head = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substr(head(p), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + 2)).alias("text")))


def chat_digests(records: DataFrame) -> DataFrame:
    """One row per record (conv_id, record): sizes and digests of its formatted chat, read back."""
    chats = format_chat(canonical_turns(records)).select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
    turns = chats.select("conv_id", "formatted", learned_text(F.col("segments")).alias("learned"), read_turns(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
