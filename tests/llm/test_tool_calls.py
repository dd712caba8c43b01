import json
import random

import pytest
from pyspark.sql import functions as F

from spendlens.llm.tool_calls import call_steps, canonical_numbers, fits, fits_schema, link_tool_calls

SCHEMAS = {"add": {"properties": {"a": {"type": "number"}, "b": {"type": "integer"}}, "required": ["a"]}}
# Made-up tool calls for the test.
CALLS = [
    (1, 5, "z", "add", '{"b": 2, "a": 1.50}', ["y"]), (1, 6, "y", "add", '{"a":1}', ["x", "x"]), (1, 7, "x", "add", '{"a":1}', []),
    (1, 8, "x", "add", '{"a":"again"}', []), (1, 9, "p", "add", '{"a":1}', ["q"]), (1, 9, "q", "add", '{"a":1}', ["p"]),
    (2, 1, "x", "add", '{"a":"1"}', None), (2, 2, "m", "add", '{"b":1}', []), (2, 2, "n", "add", '{"a":1,"c":1}', []),
    (2, 2, "o", "other", '{"a":1}', []), (2, 2, "b", "add", '{"a":1', []), (2, 2, "w", "add", '{"a":1}', []),
    (2, 2, "l", "add", '{"a":1}', ["lost"]), (None, 1, "x", "add", "{}", []), (3, 1, None, "add", "{}", []), (3, None, "u", None, None, []),
]
RESULTS = [(1, 9, "z", "3.5"), (1, 10, "z", "late"), (1, 9, "y", None), (1, 1, "x", "é \"q\""), (4, 1, "x", "nobody asked"), (2, 3, None, "x")]


def test_links_steps_and_statuses(spark):
    calls = spark.createDataFrame([(*c, 1) for c in CALLS],
                                  "conv_id long, turn long, call_id string, tool string, arguments string, after array<string>, step int")
    results = spark.createDataFrame([(*r, 1) for r in RESULTS], "conv_id long, turn long, call_id string, content string, status int")
    rows = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(calls, results, SCHEMAS).collect()}
    assert {k: (r["step"], r["status"]) for k, r in rows.items()} == {
        (1, "x"): (0, "ok"), (1, "y"): (1, "ok"), (1, "z"): (2, "ok"), (1, "p"): (None, "circular"), (1, "q"): (None, "circular"),
        (2, "x"): (0, "bad arguments"), (2, "m"): (0, "bad arguments"), (2, "n"): (0, "bad arguments"), (2, "o"): (0, "bad arguments"),
        (2, "b"): (0, "bad arguments"), (2, "w"): (0, "no result"), (2, "l"): (None, "circular"), (3, "u"): (0, "bad arguments"),
        (4, "x"): (None, "no call"),
    }
    assert rows[1, "z"]["message"] == '{"arguments":{"a":1.5,"b":2},"id":"z","name":"add","result":"3.5"}'
    assert json.loads(rows[1, "x"]["message"])["result"] == 'é "q"'
    assert link_tool_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_arguments_of_every_type(spark):
    address = {"type": "object", "properties": {"city": {"type": "string"}, "codes": {"type": "array", "items": {"type": "integer"}}},
               "required": ["city"]}
    schema = {"t": {"type": "object", "required": ["x.y"], "properties": {
        "x.y": {"type": "integer", "description": "a number"}, "it's": {"type": ["string", "null"]}, "list": {"type": "array"},
        "map": {"type": "object", "additionalProperties": True}, "unit": {"enum": ["km", 100, None, {"b": 1, "a": [2.0]}]},
        "homes": {"type": "array", "items": address}}}}
    # Made-up arguments, and whether they suit the tool.
    cases = {
        '{"x.y":1}': True, '{"x.y":1.0}': True, '{"x.y":1e2}': True, '{"x.y":1.5}': False, '{"x.y":"1"}': False, '{"x":{"y":1}}': False,
        '{"x.y":null}': False, '[1]': False, 'null': False, '': False, '{}': False, '{"x.y":1,"z":1}': False,
        '{"x.y":1,"it\'s":"a"}': True, '{"x.y":1,"it\'s":null}': True, '{"x.y":1,"it\'s":2}': False,
        '{"x.y":1,"list":[1,"a"]}': True, '{"x.y":1,"list":[]}': True, '{"x.y":1,"list":{}}': False,
        '{"x.y":1,"map":{"a":[1]}}': True, '{"x.y":1,"map":{}}': True, '{"x.y":1,"map":[1]}': False,
        '{"x.y":1,"unit":"km"}': True, '{"x.y":1,"unit":1e2}': True, '{"x.y":1,"unit":null}': True, '{"x.y":1,"unit":"100"}': False,
        '{"x.y":1,"unit":{"a":[2],"b":1}}': True, '{"x.y":1,"unit":{"a":[3],"b":1}}': False,
        '{"x.y":1,"homes":[]}': True, '{"x.y":1,"homes":[{"city":"a","codes":[1,2.0]},{"city":"b"}]}': True,
        '{"x.y":1,"homes":[{"city":"a"},{"codes":[]}]}': False, '{"x.y":1,"homes":[{"city":"a","codes":[1,"2"]}]}': False,
        '{"x.y":1,"homes":[{"city":"a","street":"b"}]}': False, '{"x.y":1,"homes":["a"]}': False,
    }
    rows = spark.createDataFrame([("t", a) for a in cases], "tool string, arguments string")
    assert {r[0]: r[1] for r in rows.select("arguments", fits_schema(F.col("tool"), F.col("arguments"), schema)).collect()} == cases
    with pytest.raises(ValueError, match="minimum"):
        fits(F.col("value"), {"type": "integer", "minimum": 1})


def test_numbers_have_one_form(spark):
    cases = {
        "100": "100", "100.0": "100", "1e2": "100", "1.0E2": "100", "-0": "0", "0.0": "0", "-1.50": "-1.5", "0.001": "0.001",
        "1.0E-6": "0.000001", "1E-7": "1e-7", "1.25e-10": "1.25e-10", "1e20": "100000000000000000000", "1e21": "1e+21",
        "123456789012345678901234": "1.23456789012345678901234e+23", "12.034": "12.034", "10.5": "10.5",
        '{"a 1.0":[1.0,-2.50,"3.0 \\" 4.0 \\\\"],"b":true,"c":null}': '{"a 1.0":[1,-2.5,"3.0 \\" 4.0 \\\\"],"b":true,"c":null}',
        '"' + '\\n1.0' * 50_000 + '"': '"' + '\\n1.0' * 50_000 + '"',
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", canonical_numbers(F.col("text"))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def plain_steps(after):
    """The same steps, found call by call."""
    steps, changed = {}, True
    while changed:
        changed = False
        for call, needs in after.items():
            if call not in steps and all(n in steps for n in needs):
                steps[call] = max((steps[n] + 1 for n in needs), default=0)
                changed = True
    return steps


def test_steps_of_any_graph(spark):
    rng, graphs = random.Random(5), {}
    for conv in range(60):  # made-up calls that wait for up to three others, forwards, backwards or missing
        n, back = rng.randint(1, 25), rng.random() < 0.6
        graphs[conv] = {str(i): [str(rng.randrange(i) if back and i else rng.randrange(n + 1)) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))]
                        if i or not back else [] for i in range(n)}
    graphs[60] = {str(i): [str(i - 1)] * (i > 0) for i in range(1000)}  # one long chain
    graphs[61] = {str(i): [str((i + 1) % 7)] for i in range(7)} | {"out": ["3"], "free": []}  # a circle, and who waits for it
    rows = [(conv, call, needs) for conv, graph in graphs.items() for call, needs in graph.items()]
    found = call_steps(spark.createDataFrame(rows, "conv_id long, call_id string, after array<string>")).collect()
    want = {(conv, call): step for conv, graph in graphs.items() for call, step in plain_steps(graph).items()}
    assert len(found) == len(want) and {(r.conv_id, r.call_id): r.step for r in found} == want
