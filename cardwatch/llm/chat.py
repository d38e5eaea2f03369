"""Format conversations as training text and find each turn in it, whatever the template.

A template is any function from a list of turns to text. The conversation is rendered one turn longer each time, and
what a rendering adds to the one before is that turn's span. A probe character in place of a text shows where in the
span the text stands, which gives the loss mask. A rendering that changes what stood there before means that the
template rewrites history; such a conversation is marked, as spans found earlier no longer hold.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: (role, text) of each turn, in order.
Turns = Sequence[tuple[str, str]]
Template = Callable[[Turns], str]

#: A character that no template writes itself, used to find where a text stands.
PROBE = "﷐"
FORMATTED = ("formatted string, turns array<struct<start:int,text_start:int,text_end:int,end:int,role:string>>, "
             "rewritten_turn int")


def escape(text: str) -> str:
    """Mark the characters that control strings start with; a backslash precedes each of them."""
    return re.sub(r"([\\#<:])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def headed_turns(turns: Turns) -> str:
    """Each turn as ``### role: text</turn>`` on lines of its own. Only the template writes a bare ``#`` or ``<``."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


@dataclass
class Formatted:
    """The formatted text; per turn (start, text_start, text_end, end, role); and the first turn that a later one
    changed, or None."""

    text: str
    turns: list[tuple[int, int, int, int, str]]
    rewritten_turn: int | None


def common_length(a: str, b: str) -> int:
    """How many characters two texts share at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def format_turns(turns: Turns, template: Template = headed_turns) -> Formatted:
    """Render ever longer starts of a conversation and locate each turn.

    A text that the template drops, doubles or alters beyond what it does to a probe has the empty span where
    the probe stood. Once history is rewritten, only the text and the first changed turn are given.
    """
    before, found = template([]), []
    for n, (role, text) in enumerate(turns):
        after = template(turns[: n + 1])
        if not after.startswith(before):
            changed = common_length(before, after)
            first = next((k for k, turn in enumerate(found) if turn[3] > changed), n)
            return Formatted(template(turns), [], first)
        probed = template([*turns[:n], (role, PROBE)])
        at = probed.find(PROBE, len(before))
        rest = len(probed) - at - 1
        if at < 0:
            at = end = len(before)
        elif after[:at] == probed[:at] and after.endswith(probed[at + 1 :]) and len(after) - rest >= at:
            end = len(after) - rest
        else:
            end = at
        found.append((len(before), at, end, len(after), role))
        before = after
    return Formatted(before, found, None)


def formatted(turns: Column | str, template: Template = headed_turns) -> Column:
    """The formatted text, the places of its turns, and the first rewritten turn, for an array of (role, text)."""

    @pandas_udf(FORMATTED)
    def render(conversations: pd.Series) -> pd.DataFrame:
        done = [format_turns([(x["role"], x["text"]) for x in turns], template) for turns in conversations]
        names = ("start", "text_start", "text_end", "end", "role")
        return pd.DataFrame({"formatted": [x.text for x in done],
                             "turns": [[dict(zip(names, turn)) for turn in x.turns] for x in done],
                             "rewritten_turn": pd.array([x.rewritten_turn for x in done], dtype="Int32")})

    return render(turns)


def format_conversations(turns: DataFrame, template: Template = headed_turns) -> DataFrame:
    """One row per conversation, from rows (conv_id, turn, role, text): conv_id, formatted, turns, rewritten_turn.

    Rows of a conversation stand in order of turn, null first, then role and text; repeated rows are turns of their
    own. A null role or text counts as empty. A conversation is formatted as a whole by one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    done = whole.select("conv_id", formatted("turns", template).alias("done"))
    return done.select("conv_id", "done.formatted", "done.turns", "done.rewritten_turn")


def plain_text(formatted_text: Column) -> Column:
    """A part of the formatted text without its escapes."""
    return F.regexp_replace(formatted_text, r"(?s)\\(.)", "$1")


def summarise_training_text(conversations: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """Per formatted conversation what training sees, read back from the text: its turns and the text under the loss
    mask, which covers each text of ``learnt_role`` once."""

    def text_of(turn: Column) -> Column:
        return plain_text(F.substring("formatted", turn["text_start"] + 1, turn["text_end"] - turn["text_start"]))

    def head(turn: Column) -> Column:
        return plain_text(F.regexp_extract(F.substring(
            "formatted", turn["start"] + 1, turn["text_start"] - turn["start"]), r"(?s)^### (.*): $", 1))

    said = F.array_join(F.transform("turns", lambda x: F.concat(head(x), F.lit("\n"), text_of(x), F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda x: x["role"] == learnt_role), text_of), "")
    return (conversations.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"),
                                 learnt.alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    "formatted_chars"))
