"""Conversations as training text with loss flags, from a declarative template and DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learned, and which role may follow which.

    ``controls`` are strings that a text may not contain as they are; each begins a mark of this or another
    common template.
    """

    before: str = "<|"
    after: str = "|>\n"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    follows: tuple[tuple[str, str], ...] = (
        ("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))
    final: str = "assistant"

    def escaped(self, text: Column) -> Column:
        """Each control string becomes ``&``, its number and ``;``, and ``&`` itself ``&amp;``."""
        start = F.replace(text, F.lit("&"), F.lit("&amp;"))
        return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(f"&{c[0]};")), enumerate(self.controls), start)

    def unescaped(self, text: Column) -> Column:
        plain = reduce(lambda t, c: F.replace(t, F.lit(f"&{c[0]};"), F.lit(c[1])), enumerate(self.controls), text)
        return F.replace(plain, F.lit("&amp;"), F.lit("&"))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): ``valid`` and ``segments``.

    ``segments`` are the pieces of the formatted text in order, each with its loss flag: for every turn a mark
    with the role, the escaped text and an end mark. ``valid`` is what the template's state machine says of the
    order of roles; conversations that break it are formatted all the same. Turns with equal numbers are ordered by
    role and text; null roles and texts count as empty; a null ``conv_id`` is a conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))
    moves = F.create_map(*[F.lit(x) for a, b in template.follows for x in (f"{a}>{b}", b)])
    state = F.aggregate("_turns", F.lit("start"), lambda at, t: F.coalesce(
        F.element_at(moves, F.concat(at, F.lit(">"), t["role"])), F.lit("broken")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    marked = F.transform("_turns", lambda t: F.array(
        segment(F.concat(F.lit(template.before), template.escaped(t["role"]), F.lit(template.after)), F.lit(False)),
        segment(template.escaped(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False))))
    return chats.select("conv_id", (state == template.final).alias("valid"), F.flatten(marked).alias("segments"))


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``learned`` (all text under the loss flags) from ``segments``."""
    head, marks = len(template.before), len(template.before) + len(template.after)

    def role(mark: Column) -> Column:
        return template.unescaped(F.substring(mark, F.lit(head + 1), F.length(mark) - marks))

    turns = F.transform(F.sequence(F.lit(1), F.size("segments"), F.lit(3)), lambda i: F.struct(
        role(F.element_at("segments", i)["text"]).alias("role"),
        template.unescaped(F.element_at("segments", i + 1)["text"]).alias("text")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"]))
    return formatted.withColumn("turns", turns).withColumn("learned", F.array_join(learned, ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted text."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    chars = F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.length(s["text"]))
    return read_back(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        chars.alias("formatted_chars"), "valid")
