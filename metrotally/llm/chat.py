"""Format conversations of typed parts as training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document.  Each
type has a visitor that says what stands for the part in the text, and what
it refers to.  Turns are enclosed in control strings.  Such strings inside a
text get a backslash, and those with backslashes one more, so no text can
forge a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PART = "struct<type:string,text:string,uri:string,units:double>"
#: Placeholder and tokens a unit (image, second of audio, page) of each attachment type.
ATTACHMENTS = {"image": ("[IMAGE]", 576), "audio": ("[AUDIO]", 25), "document": ("[DOCUMENT]", 700)}
SAYS = "[SAYS]"
CONTEXT = ("[INST]", "[/INST]")
ANSWER = ("<s>", "</s>")
CONTROL = r"(/?s>|/?INST\]|(?:SAYS|IMAGE|AUDIO|DOCUMENT)\])"
TURN = r"(?s)(?:\[INST\]|<s>)(.*?)\[SAYS\](.*?)(?:\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, r"$1$2$3")


def visit(part: Column) -> Column:
    """What a part becomes: its text or placeholder, and an attachment's type, uri and tokens."""
    attachment = "struct<type:string,uri:string,tokens:bigint>"
    found = F.struct(
        F.coalesce(part["text"], F.lit("")).alias("text"), F.lit(None).cast(attachment).alias("attachment"))
    for kind, (placeholder, tokens) in ATTACHMENTS.items():
        expanded = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * tokens).cast("long")
        found = F.when(part["type"] == kind, F.struct(
            F.lit(placeholder).alias("text"),
            F.struct(F.lit(kind).alias("type"), part["uri"].alias("uri"), expanded.alias("tokens")).alias("attachment"),
        )).otherwise(found)
    return found


def written(visited: Column) -> Column:
    """The texts and placeholders of ``visited`` parts in a row.

    Texts without a placeholder between them are escaped together, so none of
    them can start a control string that the next one ends.
    """
    def add(state: Column, part: Column) -> Column:
        text = part["attachment"].isNull()
        return F.struct(
            F.when(text, state["done"]).otherwise(F.concat(state["done"], escape(state["open"]), part["text"])).alias("done"),
            F.when(text, F.concat(state["open"], part["text"])).otherwise("").alias("open"))

    several = F.aggregate(
        visited, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), add, lambda state: F.concat(state["done"], escape(state["open"])))
    single = F.get(visited, F.lit(0))
    return F.when((F.size(visited) == 1) & single["attachment"].isNull(), escape(single["text"])).otherwise(several)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted, loss_spans (start and end, in code
    points of ``formatted``, of every assistant text), attachments in the
    order of their placeholders, and attachment_tokens.  Turns are sorted by
    turn, equal ones by role and content, null first; repeated rows are turns
    of their own.  Null roles, texts and part lists count as empty; a part of
    unknown type is its text.  Rows without conv_id form one conversation.
    """
    seen = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visit)
    role = F.coalesce("role", F.lit(""))
    answer = role == "assistant"
    flat = turns.select(
        "conv_id", "turn", role.alias("role"), answer.alias("answer"),
        written(seen).alias("text"),
        F.filter(F.transform(seen, lambda v: v["attachment"]), lambda a: a.isNotNull()).alias("attachments"))
    marks = [F.when(F.col("answer"), a).otherwise(c) for a, c in zip(ANSWER, CONTEXT, strict=True)]
    head = F.concat(marks[0], escape(F.col("role")), F.lit(SAYS))
    pieces = flat.withColumn("piece", F.concat(head, "text", marks[1])).withColumn("head", F.char_length(head))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", F.to_json("attachments"))
    placed = pieces.withColumn("place", F.row_number().over(order)).withColumn(
        "end", F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("end") - F.char_length("piece") + F.col("head")
    span = F.struct(start.alias("start"), (start + F.char_length("text")).alias("end"))
    together = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", F.when(F.col("answer"), span).alias("span"), "attachments"))).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return together.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) as they were given."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was given, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of turns and loss text, read back from the output of ``format_conversations``."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans"))).select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def text_part(text: Column) -> Column:
    """A part list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("units")))
