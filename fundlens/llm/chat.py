"""Chat training examples from typed messages.

A message is a list of parts: text, or an image, audio clip or document that
the text surrounds.  Parts become text in order; an attachment becomes a
placeholder, and its reference and the number of tokens that a model will put
in its place are recorded.  Everything is built from Spark SQL functions.

An example reads ``<|turn|>role<|says|>content<|end|>`` for each turn.  Strings
that this or other common templates use for control are broken up in roles and
texts by a backslash after their first character, and put back on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What one attachment part stands for: pixels, seconds or pages make tokens.
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 14, 25, 768

#: A control string's first character, any backslashes, and the rest of it.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def attachment_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; one of unknown size counts as one."""
    patches = F.ceil(part.width / PATCH_PIXELS) * F.ceil(part.height / PATCH_PIXELS)
    size = (F.when(part.type == "image", patches)
            .when(part.type == "audio", F.ceil(part.seconds * TOKENS_PER_SECOND))
            .when(part.type == "document", F.lit(TOKENS_PER_PAGE).cast("long") * part.pages))
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part.type, F.lit("text")) == "text"


def flatten_parts(parts: Column) -> Column:
    """A message's parts as text, with a placeholder for each attachment."""
    return F.coalesce(F.array_join(F.transform(parts, lambda p: F.when(
        _is_text(p), escape(F.coalesce(p.text, F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(p.type, "[^a-z]", ""), F.lit("|>")))), ""), F.lit(""))


def format_chats(messages: DataFrame) -> DataFrame:
    """One training example for each conversation.

    ``messages`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and ``parts``
    (an array of ``PART``; null fields may be left null); other columns are
    ignored.  Returns ``conv_id``, ``formatted``, ``segments`` (the same text in
    pieces of ``text`` and ``loss``, true where a model should learn to write it:
    what the assistant says) and ``attachments`` (``turn``, ``type``, ``uri`` and
    ``tokens``, in order).

    A null or empty message is an empty turn, and a null role an empty role.
    Turns are ordered by number, nulls first, then by role and content, so
    repeated turns stay, next to each other.  Rows without a ``conv_id`` form one
    conversation.  An example is one row, so a task must be able to hold it.
    """
    content = flatten_parts(F.col("parts"))
    role = F.coalesce(F.col("role"), F.lit(""))
    files = F.transform(F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: ~_is_text(p)),
                        lambda p: F.struct(F.col("turn").alias("turn"), p.type.alias("type"), p.uri.alias("uri"),
                                           attachment_tokens(p).alias("tokens")))
    turns = messages.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), content.alias("content"),
        files.alias("files")).alias("said"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    segments = F.flatten(F.transform("said", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escape(t.role), F.lit(SAYS)).alias("text"), F.lit(False).alias("loss")),
        F.struct(t.content.alias("text"), (t.role == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (chats.select("conv_id", segments.alias("segments"),
                         F.flatten(F.transform("said", lambda t: t.files)).alias("attachments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"),
                    "segments", "attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text")))


def summarize_chats(chats: DataFrame) -> DataFrame:
    """Counts and checksums of formatted examples, read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and
    text, a line feed after either), ``loss_chars`` and ``loss_sha256`` (of all text
    to learn) and ``formatted_chars``.
    """
    turns = chats.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").alias("formatted_chars"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
        .alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def text_messages(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and plain ``text`` as messages of one part."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        [("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")]])
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))
