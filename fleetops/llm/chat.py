"""Formatting conversations as training text with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A declarative chat format.

    A turn is ``opening role between text closing``.  ``control`` lists every
    string that must not occur inside a text; the three markers are part of
    it.  ``trained`` roles count towards the loss.  ``order`` maps
    (state, role) to the next state, which is the role itself; what it lacks
    is a fault in the order of turns.
    """

    opening: str = "<|im_start|>"
    between: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    control: tuple[str, ...] = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>",
                                "<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _inside(self, slashes: str) -> str:
        """Pattern for the first character of a control string cut by ``slashes``."""
        return "(" + "|".join(f"{re.escape(c[0])}(?={slashes}{re.escape(c[1:])})" for c in self.control) + ")"

    def escape(self, text: Column) -> Column:
        """Put one more backslash behind the first character of each control string."""
        return F.regexp_replace(text, self._inside(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape`` exactly."""
        return F.regexp_replace(text, self._inside(r"\\+") + r"\\", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``formatted``, ``segments`` and ``order_fault``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``segments`` are the parts of ``formatted`` in order, each with its
    ``loss`` flag; only texts of trained roles have it.  ``order_fault`` is the
    first turn (from 1) that the template's order of roles does not allow, or
    null.  A faulty conversation is formatted all the same.

    Turns are sorted by ``turn``, then role and text, nulls first; repeated
    rows stay.  Null roles and texts are empty.  A conversation's text is one
    value, so it must fit in a task.
    """
    t = template
    listed = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.flatten(F.transform("turns", lambda x: F.array(
        segment(F.concat(F.lit(t.opening), t.escape(x["role"]), F.lit(t.between)), F.lit(False)),
        segment(t.escape(x["text"]), x["role"].isin(*t.trained)),
        segment(F.lit(t.closing), F.lit(False)))))
    allowed = F.array(*[F.lit(f"{a} {b}") for a, after in t.order.items() for b in after])

    def step(state: Column, turn: Column) -> Column:
        """The machine stops in its first faulty turn; until then ``seen`` counts."""
        fine = state["fine"] & F.array_contains(allowed, F.concat(state["role"], F.lit(" "), turn["role"]))
        return F.struct(turn["role"].alias("role"), fine.alias("fine"),
                        (state["seen"] + fine.cast("int")).alias("seen"))

    start = F.struct(F.lit("start").alias("role"), F.lit(True).alias("fine"), F.lit(0).alias("seen"))
    fault = F.aggregate("turns", start, step, lambda s: F.when(~s["fine"], s["seen"] + 1))
    return (grouped.select("conv_id", parts.alias("segments"), fault.alias("order_fault"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_formatted(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation again, as (role, text) structs."""
    t = template
    turns = F.split(formatted, re.escape(t.closing))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda x: F.struct(
        t.unescape(F.substring_index(F.substring(x, len(t.opening) + 1, 2**31 - 1), t.between, 1)).alias("role"),
        t.unescape(F.element_at(F.split(x, re.escape(t.between), 2), 2)).alias("text")))
