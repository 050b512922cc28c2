"""Turn chat records of many layouts into one marked-up training text.

Datasets hold chats as prompt and completion, as instruction and output, or as lists
of messages with differing field names.  A record's fingerprint, a hash of the paths
of all its fields, selects the declared layout that says where its turns are, so no
code is written per dataset.  The turns are then written with control strings around
them; a control string that occurs inside a text is escaped, and ``read_turns`` gives
back exactly what was written.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame

from enrichkit.llm.texts import map_texts

START, END = "<|im_start|>", "<|im_end|>"

# Strings that common chat templates treat as control marks.
CONTROL_STRINGS = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>"]

# A control string, or one that already holds backslashes after its first character.
_CONTROL = re.compile("|".join(rf"(?<={re.escape(s[0])})\\*(?={re.escape(s[1:])})"
                               for s in CONTROL_STRINGS))


def as_text(value: object) -> str:
    return "" if value is None else str(value)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, field) for records with one field per turn.  ``messages``
    names a list field whose items hold a role and a text; ``roles`` renames roles.
    Fields in ``optional`` may be absent.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        if self.messages:
            return {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        return {path for _, path in self.turns}

    def read(self, record: dict) -> list[tuple[str, str]]:
        """(role, text) of every turn; a null role or text reads as empty."""
        if self.messages:
            turns = [(as_text(item.get(self.role)), as_text(item.get(self.text)))
                     for item in record[self.messages]]
            return [(self.roles.get(role, role), text) for role, text in turns]
        return [(role, as_text(record[path])) for role, path in self.turns if path in record]


LAYOUTS = (
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion")),
           optional=("system",)),
    Layout("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"),
                           ("assistant", "output")), optional=("system", "input")),
    Layout("messages", messages="messages"),
    Layout("conversations", messages="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields in a parsed JSON value; list items share one path."""
    if isinstance(value, dict) and value:
        for name, item in value.items():
            yield from field_paths(item, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for item in value:
            yield from field_paths(item, f"{path}[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def layouts_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, Layout]:
    """Each layout under the fingerprint of every choice of its optional fields."""
    found = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for absent in combinations(layout.optional, n):
                found[fingerprint(layout.paths() - set(absent))] = layout
    return found


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][1:], text)


def format_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The marked-up text, and the spans (code points) that training loss covers."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.encode('unicode_escape').decode())}\n"
        body = escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    turns = []
    for turn in formatted.split(f"{END}\n")[:-1]:
        role, _, text = turn[len(START):].partition("\n")
        turns.append((unescape(role).encode().decode("unicode_escape"), unescape(text)))
    return turns


def format_chats(df: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` to rows with a JSON ``record``.

    A record that is null, no JSON object, or of no declared layout keeps its row with
    nulls in the three columns.
    """
    known = layouts_by_fingerprint(layouts)

    def compute(records: list) -> tuple[list, list, list]:
        names, texts, spans = [], [], []
        for source in records:
            try:
                value = json.loads(source) if source else None
            except ValueError:
                value = None
            layout = known.get(fingerprint(set(field_paths(value)))) if isinstance(value, dict) else None
            formatted = format_turns(layout.read(value)) if layout else (None, None)
            names.append(layout and layout.name)
            texts.append(formatted[0])
            spans.append(formatted[1])
        return names, texts, spans

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return map_texts(df, record, compute, {"layout": pa.string(), "formatted": pa.string(),
                                           "loss_spans": pa.list_(span)}, keep)
