"""Column expressions that validate tool call arguments against JSON Schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, object]

# Patterns that identify a type by its serialized JSON prefix. Integers need a full match.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0)?$",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "required",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def flag_violation(condition: Column, violation: str) -> Column:
    """Return an array containing ``violation`` if ``condition`` is true, else an empty array."""
    return F.when(condition, F.array(F.lit(violation))).otherwise(F.array())


def _has_type(value: Column, *types: str) -> Column:
    return F.to_json(value).rlike("|".join(_TYPE_PATTERNS[name] for name in types))


def _field_violations(value: Column, schema: Schema, path: str) -> list[Column]:
    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    violations = [
        flag_violation(
            ~F.map_contains_key(fields, name), f"missing_argument:{path}.{name}"
        )
        for name in schema.get("required", ())
    ]
    for name, subschema in properties.items():
        violations.append(
            schema_violations(
                F.try_element_at(fields, F.lit(name)), subschema, f"{path}.{name}"
            )
        )

    extra_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    additional = schema.get("additionalProperties", True)
    if additional is False:
        violations.append(
            flag_violation(F.size(extra_values) > 0, f"unexpected_argument:{path}")
        )
    elif additional is not True:
        violations.append(_element_violations(extra_values, additional, f"{path}.*"))
    return violations


def _element_violations(values: Column, schema: Schema, path: str) -> Column:
    nested_violations = F.transform(
        values, lambda value: schema_violations(value, schema, path)
    )
    return F.coalesce(F.flatten(nested_violations), F.array())


def schema_violations(value: Column, schema: Schema, path: str) -> Column:
    """Return a variant's schema violations as ``<violation>:<path>`` strings (empty if null).

    Unsupported keywords raise ``ValueError`` immediately rather than being silently ignored.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"The schema of {path} uses keywords that are not checked: {unsupported}"
        )
    violations = [F.array().cast("array<string>")]
    if types := schema.get("type"):
        types = [types] if isinstance(types, str) else types
        violations.append(
            flag_violation(~_has_type(value, *types), f"wrong_type:{path}")
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        violations.append(
            flag_violation(~F.to_json(value).isin(allowed), f"not_allowed:{path}")
        )
    if schema.keys() & {"minimum", "maximum"}:
        number = F.when(_has_type(value, "number"), value.try_cast("double"))
        bounds = float(schema.get("minimum", "-inf")), float(
            schema.get("maximum", "inf")
        )
        violations.append(
            flag_violation(~number.between(*bounds), f"out_of_range:{path}")
        )
    if "items" in schema:
        items = value.try_cast("array<variant>")
        violations.append(_element_violations(items, schema["items"], f"{path}[]"))
    if schema.keys() & {"required", "properties", "additionalProperties"}:
        violations += _field_violations(value, schema, path)
    return F.concat(*violations)


def call_violations(
    tool_name: Column, arguments: Column, tool_schemas: Mapping[str, Schema]
) -> Column:
    """Return a tool call's violations. ``arguments`` is a variant that is null if malformed."""
    violations = F.when(F.isnull(arguments), F.array(F.lit("malformed_arguments")))
    for tool, schema in tool_schemas.items():
        violations = violations.when(
            tool_name == tool, schema_violations(arguments, schema, tool)
        )
    return violations.otherwise(F.array(F.lit("unknown_tool")))
