"""Conversations as training text, with the span of every turn and a loss mask, for any chat template.

A template is a function from a list of (role, text) to a string, and nothing else is asked of
it. It renders each conversation's turns one prefix at a time. What a prefix adds to the one
before is its last turn's span. If it changes what was there before, the template rewrites
history, and no span of that part can be trusted. Where a turn's text lies in its span is
found by rendering the turn twice more with texts that differ from their first to their last letter.

Conversations are rendered in parts of PART turns, each behind the turn before it, so that
long ones spread over tasks. A template may look back one turn at the start of a part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.llm.turns import in_order, ordered_sha256

Turns = list[tuple[str, str]]
Span = tuple[int, int]

#: Turns rendered together.
PART = 32
#: Two texts without a letter, end or start in common.
PROBES = ("Xqx", "Zwz")
LOSS_ROLES = ("assistant",)
#: Code points of rendered text that a task holds before it hands them on.
BATCH_CHARS = 1 << 22
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FORMATTED = ("conv_id long, part long, formatted string, turn_spans array<struct<start: long, end: long>>, "
             "loss_spans array<struct<start: long, end: long>>, n_rewrites long")

END_MARK = "</turn>"
#: Where a backslash parts a control string that stands in a text.
CONTROL = re.compile(r"#(?=#)|<(?=/turn>)")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
MARKED_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without any of the template's control strings."""
    return CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def marked_turns(turns: Turns) -> str:
    """A template whose output can be read back: ``### role: text</turn>`` and a line feed per turn."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}{END_MARK}\n" for role, text in turns)


def read_marked_turns(formatted: str) -> Turns:
    """The turns from which ``marked_turns`` made a text."""
    return [(unescape(role), unescape(text)) for role, text in MARKED_TURN.findall(formatted)]


def text_span(render: Callable[[Turns], str], turns: Turns, end: int) -> Span:
    """Where the last turn's text lies in the rendering of ``turns``, which is ``end`` long."""
    one, two = (render([*turns[:-1], (turns[-1][0], probe)]) for probe in PROBES)
    after = len(os.path.commonprefix([one[::-1], two[::-1]]))
    return len(os.path.commonprefix([one, two])), end - after


def render_part(render: Callable[[Turns], str], before: Turns, turns: Turns,
                loss_roles: tuple[str, ...] = LOSS_ROLES) -> tuple[str, list[Span], list[Span], int]:
    """The text of ``turns`` behind ``before``, the spans of the turns and of the texts to learn, and the rewrites.

    Spans are offsets in code points. There are none when the template has rewritten earlier turns.
    """
    shown = render(before) if before else ""
    start, rewrites = len(shown), 0
    spans, loss = [], []
    for at, (role, _) in enumerate(turns, 1):
        prefix = [*before, *turns[:at]]
        longer = render(prefix)
        rewrites += not longer.startswith(shown)
        spans.append((len(shown) - start, len(longer) - start))
        if role in loss_roles:
            first, last = text_span(render, prefix, len(longer))
            loss.append((first - start, last - start))
        shown = longer
    return (shown[start:], [], [], rewrites) if rewrites else (shown[start:], spans, loss, 0)


def format_conversations(turns: DataFrame, render: Callable[[Turns], str] = marked_turns,
                         loss_roles: tuple[str, ...] = LOSS_ROLES) -> DataFrame:
    """All conversations rendered by a template, in parts of up to PART turns.

    turns has conv_id, turn, role and text; further columns are ignored. A conversation's turns are taken by
    turn, null first, then by role and text. Null roles and texts count as empty. An empty table gives no rows.

    Returns conv_id, part (ascending), formatted, turn_spans, loss_spans (the texts of ``loss_roles``; both as
    offsets in code points into ``formatted``) and n_rewrites: how many turns changed what stood before them.
    """
    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, parts, texts, spans, loss, rewrites = zip(*rows, strict=True)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.int64()), pa.array(texts, pa.string()),
                 *(pa.array([[{"start": a, "end": b} for a, b in part] for part in each], SPANS) for each in (spans, loss)),
                 pa.array(rewrites, pa.int64())],
                ["conv_id", "part", "formatted", "turn_spans", "loss_spans", "n_rewrites"])

        size = 0
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                said = list(zip(row["roles"], row["texts"], strict=True))
                rendered = render_part(render, said[:row["n_before"]], said[row["n_before"]:], loss_roles)
                rows.append((row["conv_id"], row["part"], *rendered))
                size += len(rendered[0])
                if size >= BATCH_CHARS:
                    yield flush()
                    size = 0
        if rows:
            yield flush()

    rows = in_order(turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))),
                    ["role", "text"])
    own = F.floor(F.col("place") / PART)
    # The last turn of a part is rendered in front of the next part too.
    parts = F.when((F.col("place") + 1) % PART == 0, F.array(own, own + 1)).otherwise(F.array(own))
    grouped = (rows.select("conv_id", F.explode(parts).alias("part"), F.struct("place", "role", "text").alias("said"), own.alias("own"))
               .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("said"),
                                               F.count_if(F.col("own") < F.col("part")).cast("int").alias("n_before"))
               .where(F.size("said") > F.col("n_before")))
    return grouped.select("conv_id", "part", "n_before", F.col("said.role").alias("roles"), F.col("said.text").alias("texts")
                          ).mapInArrow(render_all, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the texts to learn, read from what ``format_conversations`` made with ``marked_turns``.

    Returns conv_id, part, n_turns, turns (role and text, each with a line feed behind), loss and formatted_chars.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            turns = [read_marked_turns(row["formatted"]) for row in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("part"), pa.array(map(len, turns), pa.int64()),
                pa.array(["".join(f"{role}\n{text}\n" for role, text in each) for each in turns], pa.string()),
                pa.array(["".join(unescape(row["formatted"][span["start"]:span["end"]]) for span in row["loss_spans"])
                          for row in rows], pa.string()),
                pa.array([len(row["formatted"]) for row in rows], pa.int64())],
                ["conv_id", "part", "n_turns", "turns", "loss", "formatted_chars"])

    return formatted.select("conv_id", "part", "formatted", "loss_spans").mapInArrow(
        read, "conv_id long, part long, n_turns long, turns string, loss string, formatted_chars long")


def format_report(turns: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of the texts to learn, as read back from its training text."""
    digests = ordered_sha256(read_back(format_conversations(turns)), "conv_id", "part", "turns", "loss", sums=("n_turns", "formatted_chars"))
    return digests.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
