"""Turn chat records of many layouts into one training format.

Records come as JSON text. The layout of a record is found by its schema fingerprint: a hash
of the sorted paths of its nested fields. ``LAYOUTS`` names, for each known set of paths, how
roles and texts are read; a new layout is a new entry there, not new code. A record of an
unknown layout, or none, gives null and its fingerprint, so that it can be looked up.

Every turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Texts may
hold these control strings themselves: each ``<|`` in a text gets a backslash between its two
characters, and one more if there are some already, so no text can end its own turn and
``read_chat`` gets back exactly what was written. The loss mask lists where the texts of the
assistant's turns lie, in characters. Null roles and texts are empty.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Field paths of each layout, and its turns: a list to walk, or fixed roles with their fields.
LAYOUTS = [
    (("messages[].content", "messages[].role"), {"each": "messages", "role": "role", "text": "content"}),
    (("conversations[].from", "conversations[].value"), {"each": "conversations", "role": "from", "text": "value"}),
    (("prompt", "response"), {"turns": [("user", ["prompt"]), ("assistant", ["response"])]}),
    (("completion", "prompt"), {"turns": [("user", ["prompt"]), ("assistant", ["completion"])]}),
    (("instruction", "output"), {"turns": [("user", ["instruction"]), ("assistant", ["output"])]}),
    (("input", "instruction", "output"), {"turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]}),
    (("prompt", "response", "system"), {"turns": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]}),
]
ROLES = {"human": "user", "gpt": "assistant"}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields that hold no further fields."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_BY_FINGERPRINT = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None for an unknown layout."""
    mapping = _BY_FINGERPRINT.get(fingerprint(field_paths(record)))
    if mapping is None:
        return None
    said = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x, ensure_ascii=False)
    if "each" in mapping:
        turns = [(said(m.get(mapping["role"])), said(m.get(mapping["text"]))) for m in record[mapping["each"]]]
        return [(ROLES.get(role, role), text) for role, text in turns]
    return [(role, "\n\n".join(filter(None, (said(record[f]) for f in fields)))) for role, fields in mapping["turns"]]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_chat(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the ranges under the loss mask."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace('%', '%25').replace('\n', '%0A'))}\n"
        body = escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text[: -len(END) - 1])))
    return turns


def format_chats(records: DataFrame) -> DataFrame:
    """Per row of ``records`` (``conv_id``, ``record``): ``layout``, ``formatted`` and ``loss_mask``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for i in range(batch.num_rows):  # a conversation may be long: one row at a time
                record = json.loads(batch.column("record")[i].as_py() or "null")
                turns = canonical_turns(record) if isinstance(record, dict) else None
                formatted, mask = write_chat(turns) if turns is not None else (None, None)
                ranges = None if mask is None else [{"start": a, "end": b} for a, b in mask]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").slice(i, 1), pa.array([fingerprint(field_paths(record))]), pa.array([formatted], pa.string()), pa.array([ranges], kind)],
                    ["conv_id", "layout", "formatted", "loss_mask"],
                )

    return records.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("record").cast("string").alias("record")).mapInArrow(
        run, "conv_id long, layout string, formatted string, loss_mask array<struct<start:bigint,end:bigint>>"
    )


def records_from_turns(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are put in order of ``turn``, ties by role and text; repeated rows stay. A conversation is one
    training text, so its turns meet in one task.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages")), {"ignoreNullFields": "false"}).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader gets from formatted conversations: all turns, and the text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, mask in zip(*(batch.column(c) for c in ("conv_id", "formatted", "loss_mask"))):
                text = text.as_py() or ""
                turns = read_chat(text)
                learned = "".join(unescape(text[m["start"] : m["end"]]) for m in mask.as_py() or [])
                said = hashlib.sha256()
                for turn in turns:
                    said.update("".join(f"{x}\n" for x in turn).encode())
                rows.append((conv_id.as_py(), len(turns), said.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
