"""Tool calls in these tests are made up."""

from __future__ import annotations

import json

import pytest

from millrace.llm.tool_calls import link_tool_calls, unlinked_turns

CALLS = "conv_id long, call_id string, turn long, tool string, arguments string, needs array<string>, content string"
RESULTS = "conv_id long, call_id string, turn long, content string"
PARAMETERS = [("find", "q", "STRING", True), ("find", "n", "BIGINT", False)]


@pytest.fixture(scope="module")
def parameters(spark):
    return spark.createDataFrame(PARAMETERS, "tool string, name string, type string, required boolean")


def test_calls_are_linked_ordered_and_checked(spark, parameters):
    calls = [
        (1, "c", 1, "find", '{"n": 2, "q": "é \\" x"}', ["b"], "clash"),
        (1, "b", 2, "find", '{"q": 5, "z": {"b": 1, "a": [true, null]}}', ["a", "gone"], None),
        (1, "a", 3, "find", '{"n": 1}', [], None),
        (1, "a", 9, "find", '{"q": "later copy"}', [], None),
        (1, "x", 4, "find", "no json", ["y"], None),
        (1, "y", 5, None, None, ["x"], None),
        (2, "a", 1, "find", '{"q": ""}', None, None),
        (None, "a", 1, "find", "{}", [], None),
    ]
    results = [(1, "a", 6, "second"), (1, "a", 4, "first"), (1, "nobody", 1, "lost"), (2, "a", 2, None)]
    found = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), parameters).collect()}
    assert {k: r["level"] for k, r in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "x"): None, (1, "y"): None, (2, "a"): 0}
    assert {k: r["errors"] for k, r in found.items()} == {
        (1, "a"): ["missing q"], (1, "b"): ["type of q", "unknown z"], (1, "c"): [],
        (1, "x"): ["arguments are no object", "missing q"], (1, "y"): ["arguments are no object"], (2, "a"): [],
    }
    assert found[1, "a"]["message"] == '{"arguments":{"n":1},"id":"a","name":"find","result":"first"}'
    body = {"arguments": {"q": 5, "z": {"a": [True, None], "b": 1}}, "id": "b", "name": "find", "result": None}
    assert found[1, "b"]["message"] == json.dumps(body, separators=(",", ":"), sort_keys=True)
    assert found[2, "a"]["answered"] and not found[1, "b"]["answered"]


def test_no_calls(spark, parameters):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), parameters).count() == 0


def test_text_behind_the_arguments_is_an_error(spark, parameters):
    calls = [(1, str(i), i, "find", text, [], None) for i, text in enumerate(['{"q": "a"} ', '{"q": "a"} trailing', '{"q": "a"}{}', '["q"]'])]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), parameters)
    assert {r["call_id"] for r in found.collect() if "arguments are no object" not in r["errors"]} == {"0"}


def test_turns_left_out_are_reported(spark):
    calls = [(1, "a", 1), (1, "a", 3), (1, None, 5), (None, "a", 6), (2, "a", 1)]
    results = [(1, "a", 2), (1, "a", 4), (1, "b", 7), (1, None, 8), (2, "a", 2)]
    shape = "conv_id long, call_id string, turn long"
    found = unlinked_turns(spark.createDataFrame(calls, shape), spark.createDataFrame(results, shape))
    assert {r["turn"]: r["problem"] for r in found.collect()} == {
        3: "repeated call", 5: "call without id", 6: "call without id", 4: "repeated result", 7: "result without call", 8: "result without call"}
