"""Parse a chat message into canonical JSON events, with tool calls validated and in dependency order."""

import json
from collections.abc import Mapping
from heapq import heappop, heappush
from typing import NamedTuple

CALL_ROLE = "tool_call"
RESULT_ROLE = "tool"

# Python types allowed for each JSON Schema type, after integral floats are converted to int.
_JSON_TYPES = {
    "null": [type(None)],
    "boolean": [bool],
    "integer": [int],
    "number": [int, float],
    "string": [str],
    "array": [list],
    "object": [dict],
}
_LIMIT_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_COMBINATORS = {"allOf": all, "anyOf": any, "oneOf": lambda matches: sum(matches) == 1}
_KEYWORDS = {
    "type",
    "enum",
    "const",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_SUPPORTED_KEYWORDS = _KEYWORDS.union(
    {"$ref", "$defs"}, _COMBINATORS, _ANNOTATIONS, *_LIMIT_KEYWORDS.values()
)


class TranscriptEvent(NamedTuple):
    """A single event in a transcript.

    Attributes:
        kind: "message", "call" or "result".
        needs: Ids of the call's dependencies that are not in the same message.
    """

    kind: str
    json: str
    problems: list[str]
    call_id: str | None = None
    needs: tuple[str, ...] = ()


def canonical_json(value: object) -> str:
    """Serialise to compact JSON with sorted keys and unescaped non-ASCII characters."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema_supported(schema: Mapping | bool, root: Mapping | None = None) -> None:
    """Raise ``ValueError`` for JSON Schema features that ``conforms_to_schema`` cannot enforce."""
    if isinstance(schema, bool):
        return
    root = root or schema
    if unsupported := (set(schema) - _SUPPORTED_KEYWORDS) | set(
        _get_type_names(schema)
    ).difference(_JSON_TYPES):
        raise ValueError(
            f"unsupported schema keywords or types: {', '.join(sorted(unsupported))}"
        )
    if _resolve_ref(schema, root) is None:
        raise ValueError(f"{schema['$ref']} is not among the schema's own $defs")
    named_schemas = (
        subschema
        for key in ("properties", "$defs")
        for subschema in schema.get(key, {}).values()
    )
    combinator_schemas = (
        subschema for key in _COMBINATORS for subschema in schema.get(key, ())
    )
    other_schemas = (
        schema.get("items", True),
        schema.get("additionalProperties", True),
    )
    for subschema in (*named_schemas, *combinator_schemas, *other_schemas):
        check_schema_supported(subschema, root)


def conforms_to_schema(
    value: object, schema: Mapping | bool, root: Mapping | None = None
) -> bool:
    """Return whether a parsed JSON value is valid under a JSON Schema or subschema of ``root``."""
    if isinstance(schema, bool):
        return schema
    root = root or schema
    if not (
        _satisfies_constraints(value, schema)
        and conforms_to_schema(value, _resolve_ref(schema, root), root)
    ):
        return False
    for key, combinator in _COMBINATORS.items():
        if key in schema and not combinator(
            conforms_to_schema(value, subschema, root) for subschema in schema[key]
        ):
            return False
    if isinstance(value, list):
        return all(
            conforms_to_schema(item, schema.get("items", True), root) for item in value
        )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        has_required = all(name in value for name in schema.get("required", ()))
        return has_required and all(
            conforms_to_schema(v, properties.get(k, additional_schema), root)
            for k, v in value.items()
        )
    return True


def _get_type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_JSON_TYPES))
    return [names] if isinstance(names, str) else names


def _resolve_ref(schema: Mapping, root: Mapping) -> Mapping | bool | None:
    if "$ref" not in schema:
        return True
    return root.get("$defs", {}).get(schema["$ref"].removeprefix("#/$defs/"))


def _satisfies_constraints(value: object, schema: Mapping) -> bool:
    """Check type, enum, const and min/max constraints without recursing into nested values."""
    if not any(type(value) in _JSON_TYPES[name] for name in _get_type_names(schema)):
        return False
    if "enum" in schema and not _matches_enum(value, schema["enum"]):
        return False
    if "const" in schema and not _matches_enum(value, [schema["const"]]):
        return False
    if type(value) not in _LIMIT_KEYWORDS:
        return True
    size = len(value) if isinstance(value, (str, list)) else value
    minimum, maximum = (
        schema.get(keyword, size) for keyword in _LIMIT_KEYWORDS[type(value)]
    )
    return minimum <= size <= maximum


def _matches_enum(value: object, choices: list) -> bool:
    """Test membership using JSON equality, where 1 equals 1.0 but not true."""
    return canonical_json(value) in map(
        canonical_json, _parse_strict_json(json.dumps(choices))
    )


def parse_message(
    role: str | None, text: str | None, tools: Mapping[str, Mapping]
) -> list[TranscriptEvent]:
    """Parse a message into events. A malformed call or result is returned as a plain message."""
    problems = [] if role is not None else ["missing_role"]
    try:
        if role == CALL_ROLE:
            return _parse_calls(_parse_strict_json(text), tools)
        if role == RESULT_ROLE:
            return [_parse_result(_parse_strict_json(text))]
    except (ValueError, RecursionError):
        problems = ["malformed"]
    return [
        TranscriptEvent(
            "message", canonical_json({"role": role, "content": text or ""}), problems
        )
    ]


def _number(numeral: str) -> int | float:
    value = float(numeral)
    return int(value) if value.is_integer() else value


def _parse_strict_json(text: str | None) -> object:
    """Parse JSON, rejecting values that cannot be reserialised, such as NaN and lone surrogates."""
    value = json.loads(text or "", parse_float=_number)
    canonical_json(value).encode()
    return value


def _parse_result(result: object) -> TranscriptEvent:
    match result:
        case {"tool_call_id": str(call_id)}:
            entry = {
                "role": RESULT_ROLE,
                "tool_call_id": call_id,
                "content": result.get("content"),
            }
            return TranscriptEvent("result", canonical_json(entry), [], call_id)
    raise ValueError("a result needs the id of its call")


def _parse_call(call: object) -> dict:
    match call:
        case {"id": str(call_id), "name": str(name)}:
            dependencies = call.get("depends_on", [])
            arguments = call.get("arguments", {})
            if isinstance(dependencies, list) and all(
                isinstance(dep_id, str) for dep_id in dependencies
            ):
                base_fields = {"role": CALL_ROLE, "id": call_id, "name": name}
                return base_fields | {
                    "arguments": _decode_arguments(arguments),
                    "depends_on": sorted(set(dependencies)),
                }
    raise ValueError("a call needs an id and a name, and may depend on a list of ids")


def _decode_arguments(arguments: object) -> object:
    """Decode arguments logged as a JSON string, as is common. Return anything else unchanged."""
    try:
        return (
            _parse_strict_json(arguments) if isinstance(arguments, str) else arguments
        )
    except ValueError:
        return arguments


def _parse_calls(
    payload: object, tools: Mapping[str, Mapping]
) -> list[TranscriptEvent]:
    calls = list(
        map(
            _parse_call, payload if isinstance(payload, list) and payload else [payload]
        )
    )
    order = _topological_sort(calls)
    blocked_indices = set(range(len(calls))).difference(order)
    local_ids = {call["id"] for call in calls}

    events = []
    for index in order + sorted(blocked_indices):
        call, problems = calls[index], (
            ["dependency_cycle"] if index in blocked_indices else []
        )
        if call["name"] not in tools:
            problems.append("unknown_tool")
        elif not conforms_to_schema(call["arguments"], tools[call["name"]]):
            problems.append("invalid_arguments")
        external_deps = tuple(
            dep_id for dep_id in call["depends_on"] if dep_id not in local_ids
        )
        events.append(
            TranscriptEvent(
                "call", canonical_json(call), problems, call["id"], external_deps
            )
        )
    return events


def _topological_sort(calls: list[dict]) -> list[int]:
    """Sort call indices by Kahn's algorithm, earliest ready first. Omit calls blocked by a cycle."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degree = [0] * len(calls)
    dependents = [[] for _ in calls]
    for index, call in enumerate(calls):
        for dep_id in index_by_id.keys() & call["depends_on"]:
            in_degree[index] += 1
            dependents[index_by_id[dep_id]].append(index)

    order = []
    ready = [index for index, count in enumerate(in_degree) if not count]
    while ready:
        order.append(heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heappush(ready, dependent)
    return order
