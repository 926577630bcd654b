import json

from shelfwatch.llm.tool_calls import format_chats

# Chats and tools made up for the test.
MESSAGES = "conv_id long, turn int, role string, text string, call_id string, name string, arguments string, waits_for string, json string"
TOOLS = "name string, parameters array<struct<name:string,type:string,required:boolean>>"
CITY = [("city", "string", True), ("days", "number", False)]


def call(turn, call_id, arguments='{"city":"Oslo"}', waits_for=None, conv=1, name="weather"):
    return (conv, turn, "assistant", None, call_id, name, arguments, waits_for, "x")


def result(turn, call_id, conv=1):
    return (conv, turn, "tool", f"answer to {call_id}", call_id, None, None, None, None)


def formatted(spark, rows):
    tools = spark.createDataFrame([("weather", CITY), ("clock", [])], TOOLS)
    return sorted(format_chats(spark.createDataFrame(rows, MESSAGES), tools).collect(), key=lambda r: (r.conv_id or 0, tuple(r.place)))


def test_messages_follow_what_they_wait_for(spark):
    rows = [(1, 0, "user", "é hi", None, None, None, None, None), call(1, "c", waits_for="b"), result(2, "c"), call(3, "b", waits_for="a"),
            call(4, "a"), result(5, "b"), result(6, "a"), (1, 7, "assistant", "done", None, None, None, None, None)]
    out = formatted(spark, rows)
    order = [json.loads(r.json).get("id", "") + ("!" if "result" in r.json else "") for r in out]
    at = {(r.call_id, r.place.result): i for i, r in enumerate(out)}
    assert at["a", 0] < at["a", 1] < at["b", 0] < at["b", 1] < at["c", 0] < at["c", 1], order
    assert out[0].json == '{"content":"é hi","role":"user"}' and all(r.faults == [] for r in out)


def test_faults(spark):
    rows = [
        call(0, "ok", '{ "days": 2.5, "city": "Oslo" }'), result(1, "ok"), call(2, "bad", '{"town":1,"days":"2"}'), result(3, "bad"),
        call(4, "open"), result(5, "lost"), call(6, "x", waits_for="y"), call(7, "y", waits_for="x"), result(8, "x"), result(8, "y"),
        call(9, "list", "[1]"), result(10, "list"), call(11, "other", "{}", name="nothing"), result(12, "other"), (None,) * 9,
        call(13, "ok", conv=2), result(14, "ok", conv=2), result(14, "ok", conv=2),
    ]
    out = formatted(spark, rows)
    assert len(out) == len(rows)
    faults = {(r.conv_id, r.turn, r.call_id): r.faults for r in out}
    assert faults[1, 0, "ok"] == [] and faults[2, 14, "ok"] == []
    assert faults[1, 2, "bad"] == ["missing city", "type of days", "unknown town"]
    assert faults[1, 4, "open"] == ["no result"] and faults[1, 5, "lost"] == ["no call"]
    assert faults[1, 6, "x"] == ["circular"] == faults[1, 8, "y"]
    assert faults[1, 9, "list"] == ["not an object"] and faults[1, 11, "other"] == ["unknown tool"]
    first = next(r for r in out if r.call_id == "ok" and r.turn == 0)
    assert first.json == '{"arguments":{"city":"Oslo","days":2.5},"id":"ok","name":"weather","role":"assistant"}'
    assert formatted(spark, []) == []


def test_arguments_that_are_not_json_are_kept_as_a_string(spark):
    # Broken on purpose.
    broken = '{"city": "Os\\lo\n'
    sent, answer = formatted(spark, [call(0, "a", broken), result(1, "a")])
    assert json.loads(sent.json)["arguments"] == broken and sent.faults == ["not an object"]
    assert "arguments" not in json.loads(answer.json)
