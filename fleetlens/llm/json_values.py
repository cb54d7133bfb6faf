"""Strict parsing, schema validation and canonical serialization of JSON tool arguments."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal

# The JSON Schema types, and the keywords that bound a number or a length.
TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
MAX_DEPTH = 100

Schema = Mapping | bool


def parse(text: str) -> object:
    """Parse JSON text, converting whole numbers to integers.

    Raises ``ValueError`` for malformed JSON, and also for duplicate keys, non-finite numbers, unpaired
    surrogates and nesting beyond ``MAX_DEPTH``, none of which has a canonical form.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    _validate_nested_values(value, MAX_DEPTH)
    return value


def canonical(value: object) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that large integers keep all their digits."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float):
        normalized = Decimal(repr(value + 0.0)).normalize()
        return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")
    return (
        json.encoder.encode_basestring(value)
        if isinstance(value, str)
        else json.dumps(value)
    )


def require_supported(schema: Schema) -> None:
    """Raise ``ValueError`` for unknown types and for keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := (
        schema.keys() - VALIDATED_KEYWORDS - BOUNDS.keys() - ANNOTATIONS
    ) | (set(_allowed_types(schema)) - TYPES.keys()):
        raise ValueError(
            f"not supported in a tool's schema: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        require_supported(subschema)


def iter_violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding the path and keyword of each violation."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    checks = {
        "type": any(type(value) in TYPES[name] for name in _allowed_types(schema))
    }
    for keyword, (json_type, compare) in BOUNDS.items():
        if keyword in schema and type(value) in TYPES[json_type]:
            checks[keyword] = compare(
                value if json_type == "number" else len(value), schema[keyword]
            )
    if "enum" in schema:
        checks["enum"] = canonical(value) in map(canonical, schema["enum"])
    if "const" in schema:
        checks["const"] = canonical(value) == canonical(schema["const"])
    if "pattern" in schema and isinstance(value, str):
        checks["pattern"] = re.search(schema["pattern"], value) is not None
    if "anyOf" in schema:
        checks["anyOf"] = not all(
            any(iter_violations(value, option)) for option in schema["anyOf"]
        )
    yield from (
        f"{path}: {keyword}" for keyword, passed in checks.items() if not passed
    )

    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _allowed_types(schema: Mapping) -> list[str]:
    type_names = schema.get("type", list(TYPES))
    return [type_names] if isinstance(type_names, str) else type_names


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError("a number is not finite")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _validate_nested_values(value: object, remaining_depth: int) -> None:
    if isinstance(value, str):
        value.encode()
    elif isinstance(value, list | dict):
        if not remaining_depth:
            raise ValueError("nested too deeply")
        for child in [*value, *value.values()] if isinstance(value, dict) else value:
            _validate_nested_values(child, remaining_depth - 1)
