"""Linking, ordering and checking of tool calls made up for the test."""

from staylens.llm.tool_calls import link_tool_calls

CALLS = "conv_id bigint, call_id string, turn int, name string, arguments string, after_id string, level string"
TOOLS = [("find", "q", "string", True), ("find", "n", "number", False), ("list", "a", "array", False), ("now", None, None, None)]


def linked(spark, calls, results=()):
    frame = spark.createDataFrame([(*c, "x") for c in calls], CALLS)
    answers = spark.createDataFrame(list(results), "conv_id bigint, call_id string, turn int, content string")
    tools = spark.createDataFrame(TOOLS, "name string, parameter string, type string, required boolean")
    return {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(frame, answers, tools).collect()}


def test_calls_meet_their_results(spark):
    rows = linked(
        spark,
        [
            (1, "a", 3, "find", '{ "q": "x y", "n": 1.50 }', None),
            (1, "a", 5, "find", '{"q": "later copy"}', None),
            (2, "a", 1, "now", "{}", None),
            (None, "a", 1, "now", "{}", None),
            (1, None, 1, "now", "{}", None),
        ],
        [(1, "a", 6, "second"), (1, "a", 4, "first"), (1, "zz", 4, "no call"), (None, None, 1, "x")],
    )
    assert set(rows) == {(1, "a"), (2, "a")}
    assert rows[1, "a"]["record"] == '{"arguments":{"n":1.5,"q":"x y"},"id":"a","name":"find","result":"first"}'
    assert (rows[1, "a"]["answered"], rows[2, "a"]["answered"]) == (True, False)
    assert rows[1, "a"]["errors"] == rows[2, "a"]["errors"] == []


def test_arguments_are_checked(spark):
    texts = {
        "ok": '{"q": "", "n": 3}',
        "missing": '{"n": 1}',
        "type": '{"q": 1, "n": "1"}',
        "unknown": '{"q": "a", "z": {"b": 1, "a": [1]}}',
        "broken": '{"q": ',
        "list": "[1]",
        "null": None,
    }
    rows = linked(spark, [(1, k, 0, "find", v, None) for k, v in texts.items()] + [(1, "tool", 0, "fly", "{}", None)])
    assert {k: r["errors"] for (_, k), r in rows.items()} == {
        "ok": [],
        "missing": ["missing q"],
        "type": ["type n", "type q"],
        "unknown": ["unknown z"],
        "broken": ["arguments"],
        "list": ["arguments"],
        "null": ["arguments"],
        "tool": ["tool"],
    }
    assert '"z":{"a":[1],"b":1}' in rows[1, "unknown"]["record"]


def test_levels_follow_chains_and_find_circles(spark):
    chain = [(1, f"c{i}", 100 - i, "now", "{}", f"c{i - 1}" if i else None) for i in range(40)]
    others = [
        (2, "c1", 0, "now", "{}", "c0"),
        (2, "c2", 0, "now", "{}", "c1"),
        (3, "a", 0, "now", "{}", "b"),
        (3, "b", 0, "now", "{}", "a"),
        (3, "c", 0, "now", "{}", "b"),
        (3, "d", 0, "now", "{}", "d"),
    ]
    rows = linked(spark, chain + others)
    assert [rows[1, f"c{i}"]["level"] for i in range(40)] == list(range(40))
    assert (rows[2, "c1"]["level"], rows[2, "c1"]["errors"]) == (0, ["after"])
    assert (rows[2, "c2"]["level"], rows[2, "c2"]["errors"]) == (1, [])
    assert all(rows[3, k]["level"] is None and rows[3, k]["errors"] == ["circle"] for k in "abcd")


def test_empty_tables(spark):
    assert linked(spark, []) == {}
