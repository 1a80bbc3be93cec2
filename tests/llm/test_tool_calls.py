from __future__ import annotations

import json

from quotewise.llm.tool_calls import link_tool_calls

MESSAGES = "conv_id long, turn long, text string, tool_calls string, tool_call_id string, name string"
TOOLS = "tool string, parameter string, type string, required boolean"


def call(call_id, name="look", **arguments):
    return {"id": call_id, "name": name, "arguments": arguments}


def test_links_orders_and_checks_made_up_calls(spark):
    messages = [
        (1, 0, None, json.dumps([call("a", city="x", days=2), call("b", days="two")]), None, "n"),
        (1, 1, "sunny", None, "a", "n"),
        (1, 2, "late copy", None, "a", "n"),
        (1, 3, "?", None, "b", "n"),
        (1, 4, "lost", None, "zz", "n"),
        # c needs d, which is only called later; e and f need each other
        (2, 0, "", json.dumps([call("c", city="$d")]), None, "n"),
        (2, 1, "", json.dumps([call("d", city="$unknown"), call("e", city="$f"), call("f", city="$e")]), None, "n"),
        (2, 2, "1", None, "c", "n"),
        (2, 3, "2", None, "d", "n"),
        (3, 0, "", "not json", None, "n"),
        (3, 1, "", json.dumps([call("g", name="other", z=1, a={"y": 1, "b": [1, 2]}), call(None, city="q")]), None, "n"),
        (None, 0, "", None, None, "n"),
    ]
    tools = [("look", "city", "string", True), ("look", "days", "integer", False)]
    linked = link_tool_calls(spark.createDataFrame(messages, MESSAGES), spark.createDataFrame(tools, TOOLS))
    rows = linked.collect()
    got = {(r["conv_id"], r["call_id"]): r for r in rows}
    assert len(rows) == len(got) == 9
    assert got[1, "a"]["json"] == '{"arguments":{"city":"x","days":2},"id":"a","name":"look","result":"sunny"}'
    assert {k: r["faults"] for k, r in got.items()} == {
        (1, "a"): [],
        (1, "b"): ["missing argument city", "wrong type of argument days"],
        (1, "zz"): ["result without a call"],
        (2, "c"): [],
        (2, "d"): [],
        (2, "e"): ["no result", "calls need each other"],
        (2, "f"): ["no result", "calls need each other"],
        (3, "g"): ["no result", "unknown tool"],
        (3, None): ["call without an id", "no result"],
    }
    order = sorted((r["step"], r["depth"], r["call_id"]) for r in rows if r["conv_id"] == 2 and not r["faults"])
    assert [o[2] for o in order] == ["d", "c"]
    assert '"arguments":{"a":{"b":[1,2],"y":1},"z":1}' in got[3, "g"]["json"]


def test_empty_tables(spark):
    messages = spark.createDataFrame([(1, 0, "", json.dumps([call("a")]), None, "")], MESSAGES)
    tools = spark.createDataFrame([], TOOLS)
    assert link_tool_calls(messages.limit(0), tools).collect() == []
    assert [r["faults"] for r in link_tool_calls(messages, tools).collect()] == [["no result", "unknown tool"]]
