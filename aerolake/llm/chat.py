"""Chat formatting: conversations as single training texts, assembled by columns of bytes.

A turn is written as ``<turn>role``, a line feed, its text and ``</turn>`` with a
line feed.  Inside roles and texts, ``\\`` becomes ``\\s`` and ``<`` becomes ``\\l``
(and a line feed inside a role ``\\n``), so a text can hold any control string, or an
escaped one, and is read back exactly.

A batch of turns is formatted without touching single strings: the length of each piece
gives its offset in the output, the offsets give every byte its place, and headers and
contents are scattered into one preallocated buffer, which becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import Texts

OPEN, BREAK, CLOSE = b"<turn>", b"\n", b"</turn>\n"
ESCAPE = ord("\\")
CODES = {ord("\\"): ord("s"), ord("<"): ord("l")}
ROLE_CODES = CODES | {ord("\n"): ord("n")}
LEARNT_ROLE = "assistant"
#: Text that is formatted at once; a longer conversation is formatted alone.
PART_BYTES = 2_000_000


def _escapes(codes: dict[int, int]) -> np.ndarray:
    """Code that follows the escape sign for each byte, or 0 for bytes written as they are."""
    table = np.zeros(256, np.uint8)
    table[list(codes)] = list(codes.values())
    return table


TEXT_ESCAPES, ROLE_ESCAPES = _escapes(CODES), _escapes(ROLE_CODES)


def _scatter(out: np.ndarray, texts: Texts, codes: np.ndarray, starts: np.ndarray) -> None:
    """Write each text, escaped, to ``out`` from its start."""
    grown = np.arange(len(codes)) + np.cumsum(codes > 0) - (codes > 0)
    places = grown + np.repeat(starts - np.concatenate((grown, [0]))[texts.offsets[:-1]], texts.sizes)
    escaped = codes > 0
    out[places] = np.where(escaped, np.uint8(ESCAPE), texts.raw)
    out[places[escaped] + 1] = codes[escaped]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns, the offset of each turn, and where each text starts; the last offset is the end."""
    roles, texts = Texts(roles), Texts(texts)
    role_codes, text_codes = ROLE_ESCAPES[roles.raw], TEXT_ESCAPES[texts.raw]
    role_sizes = roles.sizes + roles.per_text(role_codes > 0)
    text_sizes = texts.sizes + texts.per_text(text_codes > 0)
    fixed = len(OPEN) + len(BREAK) + len(CLOSE)
    offsets = np.concatenate(([0], np.cumsum(role_sizes + text_sizes + fixed)))
    text_starts = offsets[:-1] + len(OPEN) + role_sizes + len(BREAK)
    out = np.empty(offsets[-1], np.uint8)
    for piece, starts in ((OPEN, offsets[:-1]), (BREAK, text_starts - len(BREAK)), (CLOSE, offsets[1:] - len(CLOSE))):
        out[starts[:, None] + np.arange(len(piece))] = np.frombuffer(piece, np.uint8)
    _scatter(out, roles, role_codes, offsets[:-1] + len(OPEN))
    _scatter(out, texts, text_codes, text_starts)
    return out, offsets, text_starts


def _conversations(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations, whose turns stand together and in order."""
    turns = turns.combine_chunks()
    column = {name: turns[name].chunk(0) for name in turns.column_names}
    ids = column["conv_id"]
    first = np.concatenate(([True], _changes(ids)))
    starts = np.flatnonzero(first)
    out, offsets, text_starts = assemble(column["role"], column["text"])
    ends = np.concatenate((offsets[:-1][starts], offsets[-1:]))
    formatted = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])
    learnt = np.array([role == LEARNT_ROLE.encode() for role in column["role"].to_pylist()])
    owner = np.cumsum(first) - 1
    lists = np.concatenate(([0], np.cumsum(np.bincount(owner[learnt], minlength=len(starts))))).astype(np.int32)
    spans = [pa.ListArray.from_arrays(lists, pa.array((places - ends[owner])[learnt]))
             for places in (text_starts, offsets[1:] - len(CLOSE))]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), formatted, *spans],
                                      ["conv_id", "formatted", "loss_starts", "loss_ends"])


def _changes(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first differs from the one before; nulls are equal."""
    known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    return (values[1:] != values[:-1]) | (known[1:] != known[:-1])


def _parts(batches: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut whole conversations into parts of about ``PART_BYTES`` of text, or a single one."""
    turns = pa.Table.from_batches(batches).combine_chunks()
    if not turns.num_rows:
        return
    ends = [*(np.flatnonzero(_changes(turns["conv_id"].chunk(0))) + 1).tolist(), turns.num_rows]
    sizes = np.cumsum(pc.binary_length(turns["text"]).to_numpy())
    start = 0
    for end, following in zip(ends, [*ends[1:], None]):
        if following is None or sizes[following - 1] - (sizes[start - 1] if start else 0) > PART_BYTES:
            yield turns.slice(start, end - start)
            start = end


def formatted(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_starts, loss_ends)``, one row per conversation.

    The loss mask covers the bytes from each ``loss_starts`` to the ``loss_ends`` beside it (UTF-8
    offsets into ``formatted``): the escaped text of every assistant turn.  Turns are ordered by
    ``turn`` (nulls first), then role and text; repeated rows are repeated turns.  A null role or
    text counts as empty.  Other columns are left out.
    """

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            joined = pa.Table.from_batches([*held[-1:], batch])["conv_id"].combine_chunks()
            skipped = len(joined) - batch.num_rows
            changes = _changes(joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined)
            last = int(np.flatnonzero(changes)[-1]) + 1 - skipped if changes.any() else None
            if last is None or last < 0:
                held.append(batch)  # the conversation goes on
                continue
            whole = [*held, *([batch.slice(0, last)] if last else [])]
            yield from map(_conversations, _parts(whole))
            held = [batch.slice(last)]
        if held:
            yield from map(_conversations, _parts(held))

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn"),
                                 *(F.coalesce(c, F.lit("")).cast("binary").alias(c) for c in ("role", "text")))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>"))


def unescape(text: str) -> str:
    return text.replace("\\n", "\n").replace("\\l", "<").replace("\\s", "\\")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = text.split(CLOSE.decode())[:-1]
    return [tuple(map(unescape, turn[len(OPEN):].split("\n", 1))) for turn in turns]


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its loss mask alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (characters and hash of the unescaped text under the loss mask)
    and ``formatted_chars``.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                raw = text.encode()
                learnt = "".join(unescape(raw[a:b].decode()) for a, b in zip(row["loss_starts"], row["loss_ends"]))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return conversations.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
