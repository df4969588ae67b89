import json
import random

from aerotally.llm.json_schema import find_schema_violations
from tests.llm.support import table
from tests.support import rows


def violations(spark, cases):
    records = [
        (case_id, json.dumps(value), json.dumps(schema))
        for case_id, (value, schema, *_) in enumerate(cases)
    ]
    return rows(
        find_schema_violations(
            table(spark, records, "number int, value string, schema string"), ["number"]
        )
    )


def assert_violations(spark, cases):
    expected = [
        (case_id, violation)
        for case_id, (*_, case_violations) in enumerate(cases)
        for violation in case_violations
    ]
    assert violations(spark, cases) == expected


def test_validates_core_keywords_at_any_depth(spark):
    nested_schema = {
        "properties": {
            "a": {
                "items": {
                    "properties": {"b": {"maximum": 1}},
                    "additionalProperties": False,
                }
            }
        }
    }
    cases = [
        (
            {"a": [{"b": 1}, {"b": 2, "c": 0}]},
            nested_schema,
            ["$.a[1].b: maximum", "$.a[1].c: not allowed"],
        ),
        ({"a": None}, {"type": "object", "required": ["a", "b"]}, ["$.b: required"]),
        (1.5, {"type": "integer", "minimum": 2}, ["$: minimum", "$: type"]),
        (2.0, {"type": "integer", "enum": [1, 2], "const": 2, "minLength": 9}, []),
        (
            "2",
            {"type": ["number", "null"], "enum": [2], "minimum": 5, "required": ["a"]},
            ["$: enum", "$: type"],
        ),
        (None, {"type": ["number", "null"], "enum": [None]}, []),
        ({"a": None}, {"properties": {"a": {"type": "string"}}}, ["$.a: type"]),
        ("𐍈𐍈", {"minLength": 3, "maxLength": 2}, ["$: minLength"]),
        (
            [True],
            {"minItems": 2, "items": {"type": "boolean", "const": False}},
            ["$: minItems", "$[0]: const"],
        ),
        ([], True, []),
    ]
    assert_violations(spark, cases)


def test_validates_numeric_pattern_and_collection_keywords(spark):
    cases = [
        (
            0.3,
            {"multipleOf": 0.1, "exclusiveMinimum": 0, "exclusiveMaximum": 0.3},
            ["$: exclusiveMaximum"],
        ),
        (
            7,
            {"multipleOf": 2, "exclusiveMinimum": 7, "pattern": "x"},
            ["$: exclusiveMinimum", "$: multipleOf"],
        ),
        (1, {"minimum": 0, "exclusiveMinimum": True, "multipleOf": 0}, []),
        ("7", {"multipleOf": 2}, []),
        ("flight AB12", {"pattern": "[A-Z]{2}[0-9]+$"}, []),
        ("ab12", {"pattern": "^[A-Z]"}, ["$: pattern"]),
        ("(", {"pattern": "("}, ["$: pattern"]),
        (
            [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        ([1, "1", True, None], {"uniqueItems": True}, []),
        (
            [1, 2, 3],
            {"prefixItems": [True, {"type": "string"}], "items": False},
            ["$[1]: type", "$[2]: not allowed"],
        ),
        ({"a": 1}, {"minProperties": 2, "maxProperties": 1}, ["$: minProperties"]),
    ]
    assert_violations(spark, cases)


def test_validates_refs_and_combinators(spark):
    recursive_schema = {"properties": {"km": {"minimum": 0}, "next": {"$ref": "#"}}}
    nullable_schema = {"anyOf": [{"$ref": "#/$defs/a~1b%20c"}, {"type": "null"}]}
    schema_with_defs = {
        "$defs": {"a/b c": {"type": "string"}},
        "additionalProperties": nullable_schema,
    }
    cases = [
        ({"km": 1, "next": {"km": -1}}, recursive_schema, ["$.next.km: minimum"]),
        ({"x": "text", "y": None, "z": 1}, schema_with_defs, ["$.z: anyOf"]),
        (
            [1, 2],
            {"prefixItems": [{"const": 1}], "items": {"$ref": "#/prefixItems/0"}},
            ["$[1]: const"],
        ),
        (1, {"$ref": "#/$defs/lost"}, ["$: $ref"]),
        (1, {"$ref": "other.json"}, ["$: $ref"]),
        (1, {"$ref": "#"}, ["$: $ref"]),
        (
            2,
            {"oneOf": [{"type": "integer"}, {"minimum": 0}], "not": {"const": 2}},
            ["$: not", "$: oneOf"],
        ),
        (2, {"allOf": [{"type": "integer"}, {"minimum": 3}]}, ["$: minimum"]),
    ]
    assert_violations(spark, cases)


def accepts(schema, value):
    """Return whether a numeric value is valid against a single-keyword schema."""
    [(keyword, operand)] = schema.items()
    if keyword == "enum":
        return value in operand
    if keyword == "not":
        return not accepts(operand, value)
    num_matches = sum(accepts(subschema, value) for subschema in operand)
    return {
        "allOf": num_matches == len(operand),
        "anyOf": num_matches > 0,
        "oneOf": num_matches == 1,
    }[keyword]


def test_nested_combinators_match_recursive_reference(spark):
    rng = random.Random(3)

    def random_schema(depth):
        keyword = (
            rng.choice(["enum", "not", "allOf", "anyOf", "oneOf"]) if depth else "enum"
        )
        if keyword == "enum":
            return {keyword: rng.sample(range(4), 2)}
        return {
            keyword: (
                random_schema(depth - 1)
                if keyword == "not"
                else [random_schema(depth - 1) for _ in range(3)]
            )
        }

    cases = [(rng.randrange(4), random_schema(3)) for _ in range(400)]
    invalid_case_ids = {
        case_id
        for case_id, (value, schema) in enumerate(cases)
        if not accepts(schema, value)
    }
    assert {case_id for case_id, _ in violations(spark, cases)} == invalid_case_ids
