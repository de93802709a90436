"""Formats conversations for training and reads formatted text back.

Conversations of any length stream through a task message by message; a row of the result is
the formatted text of one message, so no conversation is ever held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.llm.chat_templates import MESSAGE_END, Controls, compile_template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
#: User turns stand in [INST], assistant turns in <s>; any other role is named before its turn.
TEMPLATE = (
    "{% for message in messages %}"
    "{% if message.role == 'assistant' %}<s>{% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% elif message.role == 'user' %}[INST]{{ message.text | escape }}[/INST]"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE][INST]{{ message.text | escape }}[/INST]"
    "{% endif %}{% endfor %}"
)
_TURN = re.compile(r"<s>(.*?)</s>|(?:\[ROLE\](.*?)\[/ROLE\])?\[INST\](.*?)\[/INST\]", re.S)
FORMATTED = "conv_id long, message long, formatted string, learnt array<struct<start:long,end:long>>"


def read_turns(formatted: str, controls: Controls = Controls(CONTROLS)) -> list[tuple[str, str]]:
    """``role, text`` of each turn in text that ``TEMPLATE`` formatted."""
    turns, at = [], 0
    for m in _TURN.finditer(formatted):
        if m.start() != at:
            break
        at = m.end()
        assistant, role, text = m.groups()
        turns.append(("assistant", controls.unescape(assistant)) if assistant is not None
                     else ("user" if role is None else controls.unescape(role), controls.unescape(text)))
    if at != len(formatted):
        raise ValueError(f"no turn at {at}")
    return turns


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c] for c in batch.columns))


def _frames(rows: Iterable[tuple], columns: list[str], letters_at: int) -> Iterator[pd.DataFrame]:
    """Rows in frames of a bounded number of letters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (len(row[letters_at]) if isinstance(row[letters_at], str) else 0)
        if size > 8 << 20:
            yield pd.DataFrame(held, columns=columns).astype({"conv_id": "Int64"})
            held, size = [], 0
    yield pd.DataFrame(held, columns=columns).astype({"conv_id": "Int64"})


def _known(value):
    return None if pd.isna(value) else int(value)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``conv_id, message, formatted, learnt``: the formatted text of each message, in order within its partition.

    ``turns`` has ``conv_id, turn, role, text``.  Rows are ordered by turn, then role and text,
    nulls first; repeated turns all stay.  Null texts and roles are empty; rows with a null
    ``conv_id`` form one conversation.  ``learnt`` are the spans of ``formatted`` that a model
    learns to write.  Text behind the last message joins that message.
    """
    render = None

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nonlocal render
        render = render or compile_template(template, Controls(controls))

        def messages() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: _known(r[0])):
                said = ({"role": r or "", "text": t or ""} for _, r, t in rows)
                ready, n, parts, spans, at = None, 0, [], [], 0
                for piece in render({"messages": said}):
                    if piece is MESSAGE_END:
                        if ready:
                            yield ready
                        ready = (conv_id, n, "".join(parts), spans)
                        n, parts, spans, at = n + 1, [], [], 0
                        continue
                    text, learnt = piece
                    if learnt:
                        spans.append({"start": at, "end": at + len(text)})
                    parts.append(text)
                    at += len(text)
                if ready:
                    shift = len(ready[2])
                    late = [{"start": s["start"] + shift, "end": s["end"] + shift} for s in spans]
                    yield (*ready[:2], ready[2] + "".join(parts), ready[3] + late)

        yield from _frames(messages(), ["conv_id", "message", "formatted", "learnt"], 2)

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")
            .mapInPandas(write, FORMATTED))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
           " formatted_chars long")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """One row for each formatted conversation, read back from its text: turns, what is learnt, and their digests."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        controls = Controls(CONTROLS)

        def conversations() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: _known(r[0])):
                all_turns, learnt = hashlib.sha256(), hashlib.sha256()
                turns = letters = total = 0
                for _, _, text, spans in rows:
                    total += len(text)
                    for role, said in read_turns(text, controls):
                        turns += 1
                        all_turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    for span in spans:
                        said = controls.unescape(text[span["start"]:span["end"]])
                        letters += len(said)
                        learnt.update(said.encode("utf-8", "surrogatepass"))
                yield conv_id, turns, all_turns.hexdigest(), letters, learnt.hexdigest(), total

        yield from _frames(conversations(), [c.split()[0] for c in DIGESTS.split(",")], 2)

    return formatted.mapInPandas(read, DIGESTS)
