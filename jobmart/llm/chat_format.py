"""Chat formatting: conversations of typed content parts become one training string each.

A turn holds an ordered list of parts: text, image, audio or document.  Text is written with
its control strings escaped, every other part becomes a placeholder, and an attachment record
keeps what the placeholder stands for and how many tokens it expands to.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,"
        "pages:int>")


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn, the placeholders, and the strings escaped inside texts.

    Every control string must have at least two characters and must not contain its own
    first character again; this is what makes the escape reversible.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    end: str = "<|end|>"
    placeholders: tuple[tuple[str, str], ...] = (
        ("image", "<|image|>"), ("audio", "<|audio|>"), ("document", "<|document|>"))
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    image_patch: int = 14
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def controls(self) -> list[str]:
        return [self.start, self.body, self.end, *(p for _, p in self.placeholders),
                *self.other_controls]

    def _pattern(self, escapes: str) -> str:
        # A control string, perhaps already escaped: its first character, backslashes, the rest.
        tails: dict[str, list[str]] = {}
        for c in self.controls():
            tails.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(f"(?<={re.escape(first)}){escapes}(?=\\\\*+(?:{'|'.join(rest)}))"
                        for first, rest in tails.items())

    def escape(self, text: Column) -> Column:
        """Put one backslash after the first character of each (escaped) control string."""
        return F.regexp_replace(text, self._pattern(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\"), "")


DEFAULT_TEMPLATE = ChatTemplate()


def text_part(text: Column) -> Column:
    """A list with one text part, for tables whose turns are plain text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def visit(part: Column, template: ChatTemplate) -> Column:
    """What an attachment writes: ``struct<mark, tokens>``, both null for text.

    ``tokens`` is how many tokens the placeholder expands to, one if its size is unknown.
    An unknown kind counts as text.
    """
    patch = template.image_patch
    sizes = {
        "image": F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch),
        "audio": F.ceil(part["seconds"] * template.audio_tokens_per_second),
        "document": part["pages"] * template.tokens_per_page}
    marks, tokens = F.lit(None).cast("string"), F.lit(None).cast("long")
    for kind, mark in template.placeholders:
        marks = F.when(part["kind"] == kind, F.lit(mark)).otherwise(marks)
        tokens = F.when(part["kind"] == kind,
                        F.coalesce(sizes[kind].cast("long"), F.lit(1))).otherwise(tokens)
    return F.struct(marks.alias("mark"), tokens.alias("tokens"))


def flatten_parts(parts: Column, template: ChatTemplate) -> Column:
    """A turn's parts as one string, placeholders in place.

    Text between two attachments is joined before it is escaped, so that a control string
    spread over several text parts is caught as well.
    """
    places = F.filter(F.transform(parts, lambda p, i: F.when(
        visit(p, template)["mark"].isNotNull(), i + 1)), lambda i: i.isNotNull())
    bounds = F.concat(F.array(F.lit(0)), places, F.array(F.size(parts) + 1))

    def stretch(bound: Column) -> Column:
        return F.transform(F.slice(bound, 2, F.size(bound) - 1), lambda stop, i: F.concat(
            template.escape(F.array_join(F.transform(
                F.slice(parts, F.element_at(bound, i + 1) + 1,
                        stop - F.element_at(bound, i + 1) - 1),
                lambda p: F.coalesce(p["text"], F.lit(""))), "")),
            F.coalesce(visit(F.get(parts, stop - 1), template)["mark"], F.lit(""))))

    return F.array_join(F.flatten(F.transform(F.array(bounds), stretch)), "")


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE,
                 loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``pieces``, ``formatted`` and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``).
    ``formatted`` is the training string.  ``pieces`` splits it into runs with one loss flag
    each (``struct<text, loss>``): only the text of ``loss_roles`` is trained on.
    ``attachments`` lists the placeholders in reading order, with turn position, reference
    and expanded token count.

    Turns are ordered by turn number, nulls first; equal numbers go by role, then by content,
    and repeated rows stay.  A null role or text is written as empty.  A null ``conv_id``
    groups with other nulls.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        flatten_parts(parts, template).alias("text"),
        F.filter(F.transform(parts, lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"),
            visit(p, template)["tokens"].alias("tokens"))),
            lambda a: a["tokens"].isNotNull()).alias("attached"))
    chats = said.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "attached"))).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.start), template.escape(t["role"]),
                          F.lit(template.body)).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), t["role"].isin(*loss_roles).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(
        t["attached"], lambda a: F.struct(i.alias("position"), a["kind"].alias("kind"),
                                          a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    out = chats.select("conv_id", pieces.alias("pieces"), attachments.alias("attachments"))
    return out.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "")
                      .alias("formatted"), "pieces", "attachments")


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns of a formatted string: ``array<struct<role, text>>``, controls unescaped.

    Placeholders stay in the text, where they mark the attachments' places.
    """
    chunks = F.split(formatted, re.escape(template.end), -1)
    turns = F.slice(chunks, 1, F.size(chunks) - 1)
    mark = re.escape(template.body)
    return F.transform(turns, lambda t: F.struct(
        template.unescape(F.element_at(F.split(
            F.substr(t, F.lit(len(template.start) + 1)), mark, 2), 1)).alias("role"),
        template.unescape(F.element_at(F.split(t, mark, 2), 2)).alias("text")))


def read_loss_text(pieces: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """All text under the loss mask, in order, controls unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]),
                                    lambda p: template.unescape(p["text"])), "")


def digest(chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Checksums per conversation, read back from the formatted output."""
    back = chats.select("conv_id", "formatted", "attachments",
                        read_turns(F.col("formatted"), template).alias("turns"),
                        read_loss_text(F.col("pieces"), template).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"))
