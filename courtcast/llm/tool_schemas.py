"""Validate JSON values against a JSON Schema using Spark SQL expressions over VARIANT."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    when,
)

# Patterns that identify each type by the first character of its canonical JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}

# Maps each limit keyword to the JSON type it applies to and whether it is a lower bound.
_LIMITS = {
    "minimum": ("number", True),
    "maximum": ("number", False),
    "minLength": ("string", True),
    "maxLength": ("string", False),
    "minItems": ("array", True),
    "maxItems": ("array", False),
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return the distinct ``schema`` violations of a VARIANT as ``path:keyword`` strings.

    A missing value has no violations. Unsupported keywords raise instead of being silently ignored.
    """
    if (
        unsupported := schema.keys()
        - _SUPPORTED_KEYWORDS
        - _LIMITS.keys()
        - _ANNOTATIONS
    ):
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    top_level = [
        when(is_violated, lit(f"{path}:{keyword}"))
        for keyword, is_violated in _iter_keyword_checks(value, schema)
    ]
    violations = concat(
        array(*top_level).cast("array<string>"),
        *_iter_nested_violations(value, schema, path),
    )
    return array_distinct(array_compact(violations))


def _iter_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield each keyword that applies directly to the value, with its violation condition."""
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~array_max(array(*(_has_type(value, name) for name in types)))
    if "enum" in schema:
        allowed = (to_json(parse_json(lit(json.dumps(v)))) for v in schema["enum"])
        yield "enum", ~to_json(value).isin(*allowed)
    if "pattern" in schema:
        yield "pattern", ~_cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    measures = {
        "number": lambda: _cast_if_type(value, "number", "double"),
        "string": lambda: length(_cast_if_type(value, "string", "string")),
        "array": lambda: array_size(_cast_if_type(value, "array", "array<variant>")),
    }
    for keyword, (json_type, is_lower_bound) in _LIMITS.items():
        if keyword in schema:
            measure = measures[json_type]()
            limit = schema[keyword]
            yield keyword, measure < limit if is_lower_bound else measure > limit
    for name in schema.get("required", []):
        yield f"required:{name}", ~map_contains_key(_cast_to_map(value), name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", array_size(
            _get_additional_properties(value, schema)
        ) > 0


def _iter_nested_violations(
    value: Column, schema: Mapping, path: str
) -> Iterator[Column]:
    """Yield the violations in the value's object properties and array items."""

    def validate_items(values: Column, subschema: Mapping, item_path: str) -> Column:
        violations = transform(
            values, lambda item: find_schema_violations(item, subschema, item_path)
        )
        return coalesce(flatten(violations), array())

    for name, subschema in schema.get("properties", {}).items():
        yield find_schema_violations(
            _cast_to_map(value)[name], subschema, f"{path}.{name}"
        )
    if isinstance(subschema := schema.get("additionalProperties"), Mapping):
        yield validate_items(
            _get_additional_properties(value, schema), subschema, f"{path}.*"
        )
    if "items" in schema:
        yield validate_items(
            _cast_if_type(value, "array", "array<variant>"),
            schema["items"],
            f"{path}[]",
        )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return to_json(value).rlike(_TYPE_PATTERNS[json_type])


def _cast_if_type(value: Column, json_type: str, sql_type: str) -> Column:
    """Cast values of ``json_type``, else return null. A plain cast coerces strings to numbers."""
    return when(_has_type(value, json_type), value.try_cast(sql_type))


def _cast_to_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_additional_properties(value: Column, schema: Mapping) -> Column:
    declared = list(schema.get("properties", {}))
    return map_values(
        map_filter(_cast_to_map(value), lambda name, _: ~name.isin(declared))
    )
