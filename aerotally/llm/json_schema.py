"""Validate JSON values against per-row JSON Schemas using only DataFrame operations.

The following keywords and the boolean schemas true and false are supported at any depth. Other keywords are ignored.

- Any value: type, enum, const, allOf, anyOf, oneOf, not, and $ref within the same schema.
- Numbers: minimum, maximum, exclusiveMinimum, exclusiveMaximum, multipleOf.
- Strings: minLength, maxLength, pattern.
- Arrays: minItems, maxItems, uniqueItems, prefixItems, items.
- Objects: minProperties, maxProperties, required, properties, additionalProperties.

Validation is breadth-first, one nesting level per pass. A check under a combinator (anyOf, oneOf or not) carries the
combinator ID in ``choice`` and its subschema index in ``option``. Combinators are then evaluated bottom-up by
counting failed subschemas.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    exists,
    explode,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    map_entries,
    map_keys,
    parse_json,
    posexplode,
    regexp_like,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
)

from aerotally.functions.json import json_type
from aerotally.operators.lineage import measure, stage
from aerotally.operators.reshape import union_all

# Minimum and maximum number of subschemas that a value must match for each combinator.
COMBINATOR_BOUNDS = {"anyOf": (1, None), "oneOf": (1, 1), "not": (0, 0)}


def find_schema_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Validate each row's JSON ``value`` against its ``schema``, returning ``key_columns`` and one row per ``violation``.

    Violations are formatted as ``<path>: <keyword>``, and a failed combinator counts as one violation. An invalid
    regex pattern always fails validation, as does an unresolvable or circular reference.
    """
    level_df = df.select(
        struct(*key_columns).alias("key"),
        when(col("schema").contains("$ref"), col("schema")).alias("root"),
        lit("").alias("trail"),
        lit("$").alias("path"),
        "value",
        "schema",
        lit(None).cast("string").alias("choice"),
        lit(0).alias("option"),
        _empty_refs().alias("followed"),
    )
    validate = _build_validator()
    violation_dfs = []
    combinator_dfs = []
    while True:
        validated = measure(
            validate(level_df),
            stage,
            children=F.sum(size("children")),
            choices=F.sum(size("choices")),
        )
        violation_dfs.append(
            validated.frame.select(
                "key", "choice", "option", explode("violations").alias("violation")
            )
        )
        if validated.metrics["choices"]:
            combinator_dfs.append(
                validated.frame.select("key", "choice", "option", inline("choices"))
            )
        if not validated.metrics["children"]:
            break
        children_df = validated.frame.select(
            "key", "root", "trail", posexplode("children").alias("number", "child")
        )
        level_df = children_df.select(
            "key", "root", concat_ws(".", "trail", "number").alias("trail"), "child.*"
        )
    violations_df = union_all(violation_dfs)
    for combinators_df in reversed(combinator_dfs):
        violations_df = violations_df.union(
            stage(_find_failed_combinators(combinators_df, violations_df))
        )
    return violations_df.where(isnull("choice")).select("key.*", "violation")


def _build_validator() -> Callable[[DataFrame], DataFrame]:
    """Build a transform that computes each check's ``violations``, combinators (``choices``) and ``children``.

    The expressions are large, so they are built once and reused across passes.
    """
    value = col("value")
    parsed_columns = {name: parse_json(name) for name in ("value", "schema")}
    derived_columns = {
        "kind": json_type(value),
        "members": _members(value),
        "elements": _as_variant_array(value),
        "target": _resolve_ref(),
    }
    result_columns = [
        _keyword_violations().alias("violations"),
        _combinator_checks().alias("choices"),
        _child_checks().alias("children"),
    ]
    passthrough_columns = ["key", "root", "trail", "choice", "option"]
    return (
        lambda df: df.withColumns(parsed_columns)
        .withColumns(derived_columns)
        .select(*passthrough_columns, *result_columns)
    )


def _find_failed_combinators(
    combinators_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    failure_counts_df = (
        violations_df.dropna(subset="choice")
        .groupBy("key", "choice")
        .agg(count_distinct("option"))
    )
    num_passed = col("options") - coalesce("failed", lit(0))
    joined_df = combinators_df.join(
        failure_counts_df.toDF("key", "name", "failed"), ["key", "name"], "left"
    )
    return joined_df.where(
        (num_passed < col("least")) | (num_passed > col("most"))
    ).select(violations_df.columns)


def _keyword_violations() -> Column:
    value, value_type = col("value"), col("kind")
    number = when(value_type == "number", value.try_cast("double"))
    text = when(value_type == "string", value.try_cast("string"))
    num_items = array_size("elements")
    allowed_types = coalesce(
        _get_keyword("type", "array<string>"),
        split(_get_keyword("type", "string"), ","),
    )
    remainders = [
        try_mod(value.try_cast(dtype), _get_keyword("multipleOf", dtype))
        for dtype in ("decimal(38, 18)", "double")
    ]
    num_distinct = array_size(
        array_distinct(transform("elements", lambda element: to_json(element)))
    )
    failure_conditions = {
        "not allowed": to_json("schema") == "false",
        "$ref": _get_keyword("$ref").isNotNull() & isnull("target"),
        "type": ~arrays_overlap(
            allowed_types,
            F.array(value_type, when(number % 1 == 0, "integer").otherwise(value_type)),
        ),
        "enum": ~exists(
            _as_variant_array(_get_keyword("enum")),
            lambda allowed: to_json(allowed) == to_json(value),
        ),
        "const": to_json(_get_keyword("const")) != to_json(value),
        "exclusiveMinimum": _get_numeric_limit("exclusiveMinimum") >= number,
        "exclusiveMaximum": _get_numeric_limit("exclusiveMaximum") <= number,
        "multipleOf": (value_type == "number") & (coalesce(*remainders) != 0),
        "pattern": _violates_pattern(text, _get_keyword("pattern", "string")),
        "uniqueItems": when(
            _get_keyword("uniqueItems", "boolean"), num_distinct < num_items
        ),
    }
    range_checks = {
        ("minimum", "maximum"): number,
        ("minLength", "maxLength"): length(text),
        ("minItems", "maxItems"): num_items,
        ("minProperties", "maxProperties"): array_size(map_keys("members")),
    }
    for (min_keyword, max_keyword), actual in range_checks.items():
        failure_conditions |= {
            min_keyword: actual < _get_numeric_limit(min_keyword),
            max_keyword: actual > _get_numeric_limit(max_keyword),
        }
    value_violations = F.array(
        *[
            when(condition, _format_violation(name))
            for name, condition in failure_conditions.items()
        ]
    )
    missing_properties = array_except(
        _get_keyword("required", "array<string>"), map_keys("members")
    )
    required_violations = transform(
        missing_properties,
        lambda name: concat("path", lit("."), name, lit(": required")),
    )
    return array_compact(_concat_arrays(value_violations, required_violations))


def _combinator_checks() -> Column:
    def build_combinator(
        keyword: str, min_matches: int, max_matches: int | None
    ) -> Column:
        return struct(
            _combinator_id(keyword).alias("name"),
            array_size(_get_subschemas(keyword)).alias("options"),
            lit(min_matches).alias("least"),
            lit(max_matches).cast("int").alias("most"),
            _format_violation(keyword).alias("violation"),
        )

    combinators = F.array(
        *[
            build_combinator(keyword, *bounds)
            for keyword, bounds in COMBINATOR_BOUNDS.items()
        ]
    )
    return F.filter(combinators, lambda combinator: combinator["options"] > 0)


def _child_checks() -> Column:
    """Build the next level's checks: object members, array elements, and the value itself against subschemas and refs."""

    def build_check(schema: Column, **overrides: Column) -> Column:
        inherited = {
            name: col(name) for name in ("path", "choice", "option", "followed")
        }
        fields = (
            inherited
            | {"value": to_json("value"), "schema": to_json(schema)}
            | overrides
        )
        return when(
            schema.isNotNull(),
            struct(*[field.alias(name) for name, field in fields.items()]),
        )

    def build_member_check(entry: Column) -> Column:
        property_schema = try_element_at(
            _members(_get_keyword("properties")), entry["key"]
        )
        schema = coalesce(property_schema, _get_keyword("additionalProperties"))
        path = concat_ws(".", "path", entry["key"])
        return build_check(
            schema, path=path, value=to_json(entry["value"]), followed=_empty_refs()
        )

    def build_element_check(value: Column, index: Column) -> Column:
        schema = coalesce(
            get(_as_variant_array(_get_keyword("prefixItems")), index),
            _get_keyword("items"),
        )
        path = format_string("%s[%d]", "path", index)
        return build_check(
            schema, path=path, value=to_json(value), followed=_empty_refs()
        )

    def build_subschema_checks(keyword: str) -> Column:
        combinator_id = _combinator_id(keyword)
        return transform(
            _get_subschemas(keyword),
            lambda schema, index: build_check(
                schema, choice=combinator_id, option=index
            ),
        )

    checks = _concat_arrays(
        transform(map_entries("members"), build_member_check),
        transform("elements", build_element_check),
        F.array(
            build_check(
                col("target"),
                followed=array_append("followed", _get_keyword("$ref", "string")),
            )
        ),
        transform(_get_subschemas("allOf"), lambda schema: build_check(schema)),
        *map(build_subschema_checks, COMBINATOR_BOUNDS),
    )
    return array_compact(checks)


def _resolve_ref() -> Column:
    """Resolve the ``$ref`` JSON Pointer (RFC 6901) to a schema, or null if it was already visited for this value."""

    def resolve_token(node: Column, token: Column) -> Column:
        name = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        return coalesce(
            try_element_at(_members(node), name),
            get(_as_variant_array(node), name.try_cast("int")),
        )

    reference = _get_keyword("$ref", "string")
    tokens = split(try_url_decode(replace(reference, lit("+"), lit("%2B"))), "/")
    path_tokens = F.filter(tokens, lambda token, index: index > 0)
    is_unvisited_local_ref = (get(tokens, 0) == "#") & ~array_contains(
        "followed", reference
    )
    return when(
        is_unvisited_local_ref,
        aggregate(path_tokens, parse_json("root"), resolve_token),
    )


def _violates_pattern(text: Column, pattern: Column) -> Column:
    """Check whether ``text`` fails to match. The regex is test-compiled first, as an invalid one would fail the job."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    null_guard = when(isnull(pattern) | isnull(text), False)
    return null_guard.when(isnull(compiled), True).otherwise(
        ~regexp_like(text, pattern)
    )


def _get_keyword(name: str, dtype: str = "variant") -> Column:
    return try_variant_get("schema", f"$['{name}']", dtype)


def _get_numeric_limit(keyword: str) -> Column:
    """Return the keyword's value, or null if it is not numeric. Older JSON Schema drafts use booleans for some limits."""
    return to_json(_get_keyword(keyword)).try_cast("double")


def _get_subschemas(keyword: str) -> Column:
    return (
        array_compact(F.array(_get_keyword(keyword)))
        if keyword == "not"
        else _as_variant_array(_get_keyword(keyword))
    )


def _combinator_id(keyword: str) -> Column:
    return concat("trail", lit(keyword))


def _format_violation(keyword: str) -> Column:
    return concat("path", lit(f": {keyword}"))


def _members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_variant_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _empty_refs() -> Column:
    return F.array().cast("array<string>")


def _concat_arrays(*arrays: Column) -> Column:
    return concat(*[coalesce(array, F.array()) for array in arrays])
