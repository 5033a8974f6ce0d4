"""Chat transcripts from event logs.

A chat service logs what happened, not what was finally said: answers arrive as streamed pieces,
users edit messages and ask for answers again. Events are partitioned by conversation, sorted by
sequence number and folded into the final messages, which are then rendered for training:

    ### user: What is Spark?</turn>
    ### assistant: An engine.</turn>

Control strings inside a text or role get a backslash, so the rendering reads back exactly.

Events (`kind`): `message` starts message number `message` with a role and text; `delta` appends to
it; `edit` replaces its text; `regenerate` empties it and removes all later messages. Deltas and edits
of a message that never started start it. Null texts and roles count as empty; unknown kinds are an error.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
HEAD, MIDDLE, END = "### ", ": ", "</turn>\n"
_CONTROL, _ROLE_CONTROL = re.compile(r"\\|### |</turn>"), re.compile(r"\\|### |: |</turn>")
_ESCAPED = re.compile(r"\\(\\|### |: |</turn>)")
_ROLE = r"(?:[^\\#:<]++|\\(?:\\|### |: |</turn>)|#(?!## )|:(?! )|<(?!/turn>))*+"
_TEXT = r"(?:[^\\#<]++|\\(?:\\|### |</turn>)|#(?!## )|<(?!/turn>))*+"
_TURN = re.compile(rf"### ({_ROLE}): ({_TEXT})</turn>\n")


def escape(text: str, control: re.Pattern[str] = _CONTROL) -> str:
    return control.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold(events: Iterable[tuple[str, int, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final (role, text) messages of one conversation from its (kind, message, role, text) events in order."""
    messages: dict[int, tuple[str, list[str]]] = {}
    for kind, number, role, text in events:
        if kind == "message" or number not in messages:
            messages[number] = role or "", []
        if kind == "regenerate":
            messages = {k: v for k, v in messages.items() if k <= number}
            messages[number] = messages[number][0], []
        elif kind == "edit":
            messages[number] = messages[number][0], [text or ""]
        elif kind in ("message", "delta"):
            messages[number][1].append(text or "")
        else:
            raise ValueError(f"unknown event kind {kind!r}")
    return [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items())]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript, and the spans of assistant text (escaped, in code points) that carry training loss."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{HEAD}{escape(role, _ROLE_CONTROL)}{MIDDLE}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}{END}")
        at += len(out[-1])
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that `render` wrote."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """conv_id, formatted, loss_spans from rows of (conv_id, seq, kind, message, role, text).

    Conversations are dealt over the cluster and sorted on disk if need be; a task holds one at a
    time. Equal sequence numbers are ordered by message, kind and text. No events give no rows.
    """

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, masks, size = [], [], [], 0
        for conv_id, own in _by_conversation(batches):
            formatted, spans = render(fold(own))
            ids.append(conv_id)
            texts.append(formatted)
            masks.append([{"start": a, "end": b} for a, b in spans])
            size += len(formatted)
            if size > 4_000_000:
                yield _rows(ids, texts, masks)
                ids, texts, masks, size = [], [], [], 0
        if ids:
            yield _rows(ids, texts, masks)

    ordered = events.select("conv_id", "seq", "kind", "message", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
    return ordered.mapInArrow(conversations, SCHEMA)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    current: int | None = None
    own: list[tuple] = []
    for batch in batches:
        for conv_id, *event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "message", "role", "text")), strict=True):
            if own and conv_id != current:
                yield current, own
                own = []
            current = conv_id
            own.append(tuple(event))
    if own:
        yield current, own


def _rows(ids: list, texts: list, masks: list) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(masks, span)], names=["conv_id", "formatted", "loss_spans"])


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """What each transcript says when it is read back: turns, text under the loss mask, and their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans")), strict=True):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((conv_id, len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), sha(loss), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows, strict=True))], names=[c.split()[0] for c in DIGESTS.split(", ")])

    return formatted.mapInArrow(read, DIGESTS)
