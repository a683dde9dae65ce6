"""Format conversations with a template that is only called, never inspected.

The template turns a list of messages into one string.  Rendering ever longer
prefixes of a conversation and comparing each output with the one before shows
where every turn lies, whatever the template does, and whether it changes text
that it had already written.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

Message = dict[str, str]
Template = Callable[[list[Message]], str]

START, END, ESCAPE = "<|im_start|>", "<|im_end|>", "<|"
WINDOW = 16
PROBES = "\ue000", "\ue001"


def escape(text: str) -> str:
    """Break up every ``<|`` so that no text holds a control string."""
    return text.replace("<\\", "<\\\\").replace(ESCAPE, "<\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return text.replace("<\\|", ESCAPE).replace("<\\\\", "<\\")


def marked_turns(messages: list[Message]) -> str:
    """The default template: every turn between a start and an end mark, its role on the first line."""
    return "".join(f"{START}{escape(m['role'])}\n{escape(m['text'])}{END}\n" for m in messages)


def rendered_turns(messages: Iterator[Message], template: Template, local: bool = False) -> Iterator[tuple[int, str, int, int]]:
    """What each turn adds to the output, as (kept, added, text_start, text_end).

    The output after a turn is the first ``kept`` characters of the output
    before it, then ``added``; ``kept`` falls short of the whole exactly where
    the template rewrites history.  text_start and text_end bound the turn's
    own text in ``added``; both are -1 where it can't be told from the rest.
    The text is found by rendering the turn twice more, with two different
    letters as its text: the outputs part exactly where the text begins.
    Every turn is rendered with all turns before it.  ``local`` promises that
    the template renders each turn alike whatever stands around it; then only
    the last WINDOW turns are rendered again for each new one, so a long
    conversation costs no more a turn than a short one.
    """
    recent: list[Message] = []
    before, offset = "", 0
    for message in messages:
        if local and len(recent) == WINDOW:
            recent = recent[WINDOW // 2 :]
            rendered = template(recent)
            offset += len(before) - len(rendered)
            before = rendered
        recent.append(message)
        after = template(recent)
        kept = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
        added = after[kept:]
        marked, other = (template([*recent[:-1], message | {"text": probe}]) for probe in PROBES)
        start = len(os.path.commonprefix([marked, other]))
        end = len(after) - (len(marked) - start - 1)
        whole = kept <= start <= end and after[:start] + after[end:] == marked[:start] + marked[start + 1 :]
        yield offset + kept, added, start - kept if whole else -1, end - kept if whole else -1
        before = after


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant", local: bool = False) -> DataFrame:
    """Render conversations and mark the text that a model learns from.

    Takes conv_id, turn, role and text; returns one row per turn: conv_id,
    position (from 0), kept, added (see ``rendered_turns``), text_start,
    text_end, and trained, true where that span is under the loss mask.
    Joining ``added`` in order gives the formatted conversation wherever
    ``kept`` always equals the length so far.  Null roles and texts count as
    empty.  Turns are ordered by turn (null first), role and text; repeated
    rows stay.  Rows with a null conv_id form one conversation.

    With the default template, or one declared ``local`` (see
    ``rendered_turns``), turns stream through a task one by one, so no
    conversation has to fit into memory.  Any other template gets the whole
    conversation so far at each turn, so a conversation must fit into memory
    and its time grows with the square of its length.
    """
    local = local or template is marked_turns
    fields = [("conv_id", pa.int64()), ("position", pa.int64()), ("kept", pa.int64()), ("added", pa.string())]
    fields += [("text_start", pa.int64()), ("text_end", pa.int64()), ("trained", pa.bool_())]
    schema = pa.schema(fields)

    def run(batches):
        for conv_id, messages in conversations(batches, "role", "text"):
            rows, roles = [], []

            def noted():
                for role, text in messages:
                    roles.append(role or "")
                    yield {"role": role or "", "text": text or ""}

            for position, (kept, added, start, end) in enumerate(rendered_turns(noted(), template, local)):
                rows.append((conv_id, position, kept, added, start, end, roles.pop() == trained_role and start >= 0))
                if len(rows) == 200:
                    yield as_batch(rows, schema)
                    rows = []
            if rows:
                yield as_batch(rows, schema)

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, from_arrow_schema(schema))


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def conversations(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Group a task's sorted rows by conv_id without gathering them."""
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("conv_id", *names))))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def checksums(formatted: DataFrame) -> DataFrame:
    """Check conversations that were formatted with the default template, from the output alone.

    Roles and texts are parsed out of the formatted turns.  Returns conv_id,
    n_turns, turns_sha256 (over role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (of all text under the loss mask) and
    formatted_chars.
    """
    fields = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    fields += [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    schema = pa.schema(fields)

    def run(batches):
        rows = []
        for conv_id, turns in conversations(batches, "kept", "added", "text_start", "text_end", "trained"):
            count, size, learned = 0, 0, 0
            all_turns, loss = hashlib.sha256(), hashlib.sha256()
            for kept, added, start, end, trained in turns:
                if kept != size or not (added.startswith(START) and added.endswith(END + "\n")):
                    raise ValueError(f"turn {count} of conversation {conv_id} is damaged")
                role, _, text = added[len(START) : -len(END) - 1].partition("\n")
                all_turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                if trained:
                    target = unescape(added[start:end])
                    loss.update(target.encode())
                    learned += len(target)
                count, size = count + 1, size + len(added)
            rows.append((conv_id, count, all_turns.hexdigest(), learned, loss.hexdigest(), size))
            if len(rows) == 1000:
                yield as_batch(rows, schema)
                rows = []
        if rows:
            yield as_batch(rows, schema)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, from_arrow_schema(schema))
