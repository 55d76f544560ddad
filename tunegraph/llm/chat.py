r"""Chat transcripts as training text that a parser reads back exactly.

A turn is written as ``### Role: text </turn>`` and a line end. Text that holds such control
strings gets a backslash in front of them; a text that already has backslashes there gets one
more, so that removing one restores it. Each conversation is read back by a deterministic parser
and compared with its source. A text is escaped only where it would not come back unchanged.

The loss mask lists the character ranges of the assistant's texts.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"(\\*)(?:### ([^\s:]*):|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### [^\s:]*:|</turn>))")
_FORMATTED = "formatted string, loss array<struct<start:int,stop:int>>"
_READ = "turns array<struct<role:string,text:string>>, loss_text string"


def _name(role: str) -> str:
    """A role as one word with a capital; a role that starts with one has it spelt as a code."""
    code = quote(role, safe="")
    return f"%{ord(role[0]):02X}{code[1:]}" if "A" <= role[:1] <= "Z" else code[:1].upper() + code[1:]


def _role(name: str) -> str:
    return unquote(name[:1].lower() + name[1:])


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of turns whose texts are escaped as needed, and the range of each turn's text."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"### {_name(role)}: "
        spans.append((at + len(head), at + len(head) + len(text)))
        parts.append(f"{head}{text} </turn>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a transcript, unescaped; None where the text is not one."""
    turns, at, role = [], 0, None
    for m in _CONTROL.finditer(formatted):
        if m[1]:
            continue
        if role is None and m[2] is not None and m.start() == at and formatted[m.end():m.end() + 1] == " ":
            role, at = m[2], m.end() + 1
        elif role is not None and m[2] is None and formatted[m.start() - 1] == " " and m.start() > at \
                and formatted[m.end():m.end() + 1] == "\n":
            turns.append((_role(role), unescape(formatted[at:m.start() - 1])))
            role, at = None, m.end() + 1
        else:
            return None
    return turns if role is None and at == len(formatted) else None


def round_trip(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of ``turns`` and the range of each text, after it was read back unchanged."""
    shown = [(r, t if parse(render([(r, t)])[0]) == [(r, t)] else escape(t)) for r, t in turns]
    formatted, spans = render(shown)
    if parse(formatted) != turns:
        formatted, spans = render([(r, escape(t)) for r, t in turns])
        if parse(formatted) != turns:
            raise ValueError("a conversation does not survive formatting")
    return formatted, spans


def formatted_chats(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", learn: str = "assistant") -> DataFrame:
    """A row per conversation: its id, ``formatted`` and ``loss`` (ranges of ``learn``'s texts).

    Turns come by ``order_col``, nulls first, and by role and text where it ties; repeated rows
    are repeated turns. Null roles and texts are empty.
    """
    text = F.coalesce(text_col, F.lit(""))
    turn = F.struct(F.col(order_col).alias("at"), F.coalesce(role_col, F.lit("")).alias("role"), text.alias("text"))

    @F.pandas_udf(_FORMATTED)
    def write(chats: pd.Series) -> pd.DataFrame:
        out = []
        for chat in chats:
            said = [(t["role"], t["text"]) for t in chat]
            formatted, spans = round_trip(said)
            out.append((formatted, [{"start": a, "stop": b} for (r, _), (a, b) in zip(said, spans) if r == learn]))
        return pd.DataFrame(out, columns=["formatted", "loss"])

    return turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .select(id_col, write("turns").alias("t")).select(id_col, "t.*")


def read_back(formatted: Column, loss: Column) -> Column:
    """``turns`` parsed from a transcript, and ``loss_text``: the unescaped texts under its mask."""
    @F.pandas_udf(_READ)
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in parse(x) or ()] for x in texts],
            "loss_text": ["".join(unescape(x[s["start"]:s["stop"]]) for s in mask) for x, mask in zip(texts, masks)]})

    return read(formatted, loss)
