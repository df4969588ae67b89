"""All chat turns and tools in this module are synthetic test data."""

import json
import random

from aerotally.llm.tool_calls import MESSAGE_COLUMN_TYPES, link_tool_calls
from tests.llm.support import table
from tests.support import rows

LOG_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_COLUMN_TYPES.items()
)
TOOLS = [
    ("add", json.dumps({"properties": {"x": {"type": "integer"}}, "required": ["x"]})),
    ("free", None),
] * 2


def make_tool_call(call_id, *dependencies, name="add", arguments='{"x": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "after": list(dependencies),
    }


def make_assistant_message(*tool_calls, text=None):
    return "assistant", text, list(tool_calls), None


def result(call_id, text="done"):
    return "tool", text, None, call_id


def make_conversation_logs(session, *conversations):
    records = [
        (conv_id, turn, *message)
        for conv_id, log in enumerate(conversations)
        for turn, message in enumerate(log)
    ]
    linked_df = link_tool_calls(
        table(session, records * 2, LOG_SCHEMA),
        table(session, TOOLS, "name string, parameters string"),
    )
    linked_rows = linked_df.orderBy("position").collect()
    logs = [
        [row for row in linked_rows if row.conv_id == conv_id]
        for conv_id in range(len(conversations))
    ]
    assert all([row.position for row in log] == list(range(len(log))) for log in logs)
    return logs


def test_orders_validates_and_serialises_conversations(either_way):
    non_canonical_json = '{ "z": [1.50, {"b": null, "a": "\\u00e9\\n"}],\n "x": 2.0 }'
    valid_messages = [
        ("user", "Hi", None, None),
        result("a"),
        make_assistant_message(
            make_tool_call("b", "a"), make_tool_call("a", arguments=non_canonical_json)
        ),
        result("b"),
    ]
    invalid_messages = [
        make_assistant_message(
            make_tool_call("a", "gone"),
            make_tool_call("a"),
            make_tool_call(None),
            make_tool_call("b", name="lost"),
            make_tool_call("c", arguments='{"x": 1} x'),
            text="So",
        ),
        make_assistant_message(
            make_tool_call("d", arguments='{"x": "1"}'),
            make_tool_call("e", name="free", arguments="[]"),
        ),
        *[result(call_id) for call_id in ("a", "a", "b", "c", "d", "z", None)],
    ]
    cyclic_messages = [
        make_assistant_message(
            make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c", "c")
        ),
        *map(result, "abc"),
    ]
    valid_log, invalid_log, cyclic_log = make_conversation_logs(
        either_way, valid_messages, invalid_messages, cyclic_messages
    )
    assert [row.json for row in valid_log] == [
        '{"content":"Hi","role":"user"}',
        '{"arguments":{"x":2,"z":[1.5,{"a":"é\\n","b":null}]},"name":"add","role":"assistant","tool_call_id":"a"}',
        '{"content":"done","name":"add","role":"tool","tool_call_id":"a"}',
        '{"arguments":{"x":1},"name":"add","role":"assistant","tool_call_id":"b"}',
        '{"content":"done","name":"add","role":"tool","tool_call_id":"b"}',
    ]
    assert not any(row.problems for row in valid_log)
    assert [(row.call_id, *row.problems) for row in invalid_log if row.problems] == [
        ("a", "unknown_dependency"),
        ("a", "repeated_result"),
        ("a", "repeated_id"),
        (None, "missing_id"),
        ("b", "unknown_tool"),
        ("c", "bad_json"),
        ("d", "$.x: type"),
        ("e", "no_result"),
        ("z", "no_call"),
        (None, "no_call"),
    ]
    assert sorted(
        row.call_id for row in cyclic_log if row.problems == ["circular_dependency"]
    ) == ["b", "c"]


def test_shuffled_calls_are_sorted_topologically(spark):
    rng = random.Random(1)
    graphs = []
    conversations = []
    for _ in range(30):
        graphs.append(
            {
                str(node): [
                    str(dependency) for dependency in range(node) if rng.random() < 0.4
                ]
                for node in range(7)
            }
        )
        messages = [
            make_assistant_message(make_tool_call(node, *dependencies))
            for node, dependencies in graphs[-1].items()
        ] + list(map(result, graphs[-1]))
        conversations.append(rng.sample(messages, len(messages)))
    chain_messages = [
        message
        for step in range(1, 2000)
        for message in (
            make_assistant_message(make_tool_call(str(step), str(step - 1))),
            result(str(step)),
        )
    ]
    *graph_logs, chain_log = make_conversation_logs(
        spark, *conversations, chain_messages
    )
    assert [row.call_id for row in chain_log] == [
        str(step) for step in range(1, 2000) for _ in range(2)
    ]
    for graph, log in zip(graphs, graph_logs):
        call_order = [row.call_id for row in log[::2]]
        assert [(row.kind, row.call_id) for row in log] == [
            (kind, node) for node in call_order for kind in ("call", "result")
        ]
        assert all(
            call_order.index(dependency) < call_order.index(node)
            for node in graph
            for dependency in graph[node]
        )
        assert not any(row.problems for row in log)


def test_orders_text_messages_with_null_and_tied_turns(spark):
    long_text = "é" * 1_000_000
    turns = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, None, None, None),
        (1, 3, "user", long_text),
        (None, 0, "user", "x"),
    ]
    messages_df = table(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    tools_df = table(spark, [], "name string, parameters string")
    contents = [
        json.loads(json_line)["content"]
        for _, json_line in rows(
            link_tool_calls(messages_df, tools_df), "position", "json"
        )
    ]
    assert (contents[0], sorted(contents[1:3]), contents[3:]) == (
        "",
        ["a", "b"],
        [long_text],
    )
    assert rows(link_tool_calls(messages_df.limit(0), tools_df)) == []
