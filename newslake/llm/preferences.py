"""Chat formatting for preference training.

A preferred and a rejected conversation usually share their first turns.  The longest
common run of turns is rendered once, as the prompt; what follows on each side becomes a
completion.  A mask marks the parts of a completion that the assistant wrote, which are
those a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
SPANS = "array<struct<start:int,end:int>>"
END = "<|end|>\n"


def _clean(text: Column) -> Column:
    """Text that cannot be mistaken for the template's own marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def render(turns: Column) -> Column:
    """All turns in the chat template."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _clean(t["text"]), F.lit(END))), "")


def assistant_spans(turns: Column) -> Column:
    """Where assistant texts and their end marks lie in the rendered turns, in code points."""

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_head(turn))
        end = start + F.char_length(_clean(turn["text"])) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda s: s["spans"])


def common_turns(a: Column, b: Column) -> Column:
    """Number of turns before the first difference in role or text; nulls equal each other."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs == 0, shorter).otherwise(differs - 1).cast("int")


def preference_examples(pairs: DataFrame, chosen_column: str = "chosen", rejected_column: str = "rejected") -> DataFrame:
    """One training example per pair of conversations.

    Both columns are arrays of (role, text) turns; a null conversation counts as one without
    turns.  Where one side continues the other, the shorter side's completion is empty; for
    equal conversations both are, and ``informative`` is false.  Rows and other columns stay;
    columns named like a result are replaced.

    Adds prompt_turns, prompt, chosen_completion, rejected_completion, the spans to learn
    from (chosen_mask, rejected_mask) and informative.
    """
    results = ("prompt_turns", "prompt", "chosen_completion", "chosen_mask", "rejected_completion", "rejected_mask", "informative")
    sides = {s: F.coalesce(F.col(c), F.array()).cast(TURNS) for s, c in (("_a", chosen_column), ("_b", rejected_column))}
    kept = [F.col(c) for c in pairs.columns if c not in results]
    rows = pairs.select(*kept, *(turns.alias(side) for side, turns in sides.items()))
    rows = rows.withColumn("prompt_turns", common_turns(F.col("_a"), F.col("_b")))

    def after(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))

    return rows.select(
        *kept,
        "prompt_turns",
        render(F.slice("_a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        render(after("_a")).alias("chosen_completion"),
        assistant_spans(after("_a")).alias("chosen_mask"),
        render(after("_b")).alias("rejected_completion"),
        assistant_spans(after("_b")).alias("rejected_mask"),
        ((F.size("_a") > F.col("prompt_turns")) | (F.size("_b") > F.col("prompt_turns"))).alias("informative"),
    )
