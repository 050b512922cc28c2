"""Chats of every layout read back exactly, whatever their texts hold."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from enrichkit.llm import chat_format as cf

# Made-up turns; pieces of control strings make clashes likely.
PIECES = [*cf.CONTROL_STRINGS, "\\", "<", "[", "s>", "INST]", "\n", "é", " a"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb\\"]), TEXT), max_size=4))
def test_turns_read_back(turns):
    formatted, spans = cf.format_turns(turns)
    assert cf.read_turns(formatted) == turns
    loss = [cf.unescape(formatted[span["start"]:span["end"]]) for span in spans]
    assert loss == [text for role, text in turns if role == "assistant"]


@given(TEXT)
def test_escaped_text_holds_no_control_string(text):
    assert not any(control in cf.escape(text) for control in cf.CONTROL_STRINGS)
    assert cf.unescape(cf.escape(text)) == text


def test_layouts(spark):
    # Made-up records of each layout and of none.
    records = {
        "prompt": {"prompt": "q", "completion": "a"},
        "instruction": {"instruction": "q", "input": None, "output": "a"},
        "messages": {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        "conversations": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        "unknown": {"question": "q"}, "list": [1], "number": 5,
    }
    rows = [(name, json.dumps(record)) for name, record in records.items()] + [("null", None), ("cut", "{")]
    df = spark.createDataFrame(rows, "formatted string, record string").withColumnRenamed("formatted", "name")
    found = {row.name: row for row in cf.format_chats(df).collect()}
    assert len(found) == len(rows)
    for name in ("prompt", "messages", "conversations"):
        assert found[name].layout == name
        assert cf.read_turns(found[name].formatted) == [("user", "q"), ("assistant", "a")]
    assert cf.read_turns(found["instruction"].formatted) == [("user", "q"), ("user", ""), ("assistant", "a")]
    assert all(found[name].formatted is None for name in ("unknown", "list", "number", "null", "cut"))
