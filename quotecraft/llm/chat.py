r"""Chat formatting: conversations of typed content parts as one training text each.

A turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>``.  Its content
parts are visited in order: text is written as it is, and an image, audio clip or
document becomes a numbered placeholder such as ``<|image:1|>``, while its
reference and the number of tokens it stands for are recorded beside the text.

Every control string begins with ``<|``.  Inside texts and roles one backslash is
put between the two characters (and one more where there already are some), so
no text can open or close a turn, and taking one away restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PARTS = "array<struct<kind:string,text:string,reference:string,size:bigint>>"
# Units of size (pixels, milliseconds, characters) that one token stands for.
UNITS_PER_TOKEN = {"image": 28 * 28, "audio": 40, "document": 4}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A single text part, as plain chat tables need it."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("bigint").alias("size"))).cast(PARTS)


def _visited(parts: Column) -> Column:
    """Content and attachments of one turn; placeholders are numbered within the turn."""
    attached = F.filter(parts, lambda p: p["kind"].isin(*UNITS_PER_TOKEN))
    # Neighbouring texts are escaped as one, as a control string can lie across them.
    content = F.aggregate(
        parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open"), F.lit(0).alias("n")),
        lambda so_far, p: F.when(p["kind"].isin(*UNITS_PER_TOKEN), F.struct(
            F.concat(so_far["done"], escaped(so_far["open"]), F.lit("<|"), p["kind"], F.lit(":"), (so_far["n"] + 1).cast("string"),
                     F.lit("|>")).alias("done"), F.lit("").alias("open"), (so_far["n"] + 1).alias("n"))).otherwise(F.struct(
                so_far["done"].alias("done"), F.concat(so_far["open"], F.coalesce(p["text"], F.lit(""))).alias("open"), so_far["n"].alias("n"))),
        lambda so_far: F.concat(so_far["done"], escaped(so_far["open"])))
    units = F.create_map(*[F.lit(x) for pair in UNITS_PER_TOKEN.items() for x in pair])
    tokens = lambda p: F.greatest(F.lit(1), F.ceil(F.coalesce(p["size"], F.lit(0)) / units[p["kind"]])).cast("bigint")
    attachments = F.transform(attached, lambda p: F.struct(
        p["kind"].alias("kind"), p["reference"].alias("reference"), tokens(p).alias("tokens")))
    # A turn of one text part, the usual case, needs no walk.
    plain = (F.size(parts) == 1) & (parts[0]["kind"] == "text")
    return F.struct(F.when(plain, F.coalesce(escaped(parts[0]["text"]), F.lit(""))).otherwise(content).alias("content"),
                    attachments.alias("attachments"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the whole text; ``loss_spans`` gives start (from 1) and length, in
    characters, of each assistant turn's content, the part to learn from;
    ``attachments`` are all references in order, with their token counts.

    Turns are ordered by ``turn``, nulls first, and ties by role and content, so that
    repeated rows stay repeated turns.  Null roles, parts and texts are empty; parts of
    other kinds count as text.  A conversation becomes one value, so its turns meet in
    one row; different conversations don't.
    """
    visited = turns.withColumn("seen", _visited(F.coalesce("parts", F.array().cast(PARTS)))).select(
        "conv_id", F.struct("turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), F.col("seen.content").alias("content"),
                            F.col("seen.attachments").alias("attachments")).alias("turn"))
    one = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    head = lambda t: F.length(t["role"]) + len(START) + len(SEPARATOR)
    spans = F.aggregate(
        "turns", F.struct(F.lit(1).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + head(t) + F.length(t["content"]) + len(END)).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(F.struct(
                (done["at"] + head(t)).alias("start"), F.length(t["content"]).cast("bigint").alias("length")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(START), t["role"], F.lit(SEPARATOR), t["content"], F.lit(END))), "")
    return one.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"),
                      F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text: role and content, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring_index(p, SEPARATOR, 1)).alias("role"),
        unescaped(F.regexp_replace(p, r"(?s)^.*?<\|im_sep\|>|<\|im_end\|>$", "")).alias("content")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests read back from formatted conversations, to compare with their source."""
    turns = parsed_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int")))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted").select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), ""))
        .alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
