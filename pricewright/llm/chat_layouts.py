"""Normalize chat, instruction and prompt records from various JSON layouts into canonical turns.

The nested field paths of a record are hashed into a schema fingerprint. The first record with a new
fingerprint is matched against the declared layouts, and the result is cached for later records. To
support another format, declare a ``ChatLayout``; no new parser is needed.

Paths use dot notation for nested fields, and ``[]`` selects every element of a list.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from xxhash import xxh64_hexdigest

from pricewright.llm.corpus import flat_map

_MAX_CACHED_SCHEMAS = 10_000
_TURNS_SCHEMA = (
    "conv_id long, sequence long, position int, role string, text string,"
    " layout string, schema_fingerprint string"
)


@dataclass(frozen=True)
class TurnSpec:
    """Specifies how to extract one turn from a record, or from each element at the path ``each``.

    The text is the concatenation of the values at the ``texts`` paths. The role is read from
    ``role_path`` if set, and is ``role`` otherwise. An ``optional`` turn is skipped if it has no text.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class ChatLayout:
    """Parsing rules for records with all ``required`` paths; ``roles`` maps to canonical roles."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), role="system", optional=True)

DEFAULT_LAYOUTS = (
    ChatLayout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM_TURN, TurnSpec(("content",), role_path="role", each="messages[]")),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations[]")),
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    ChatLayout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
    ),
    ChatLayout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            TurnSpec(("context", "question"), "user"),
            TurnSpec(("answer",), "assistant"),
        ),
    ),
    ChatLayout(
        "logged_message",
        ("message.author.role", "message.content.parts"),
        (TurnSpec(("message.content.parts[]",), role_path="message.author.role"),),
    ),
    ChatLayout("turn", ("role", "text"), (TurnSpec(("text",), role_path="role"),)),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column into one row per turn, with its ``role`` and ``text``.

    A record contains all or part of a conversation: ``conv_id`` identifies the conversation and
    ``sequence`` orders the record within it. Both are passed through, even if null, along with the
    turn's ``position`` in its record, the name of the first matching ``layout``, and the
    ``schema_fingerprint``. Other columns are ignored.

    A null or missing text or role becomes an empty string, and duplicate records produce duplicate
    turns. A record that is null, is invalid JSON or matches no layout produces one row with a null
    ``layout``, so that unknown schemas can be counted by fingerprint.
    """
    layout_cache: dict[str, ChatLayout | None] = {}

    def parse_record(
        conv_id: int | None, sequence: int | None, raw_json: str | None
    ) -> Iterator[tuple]:
        try:
            record = json.loads(raw_json or "null")
            paths = set(iter_field_paths(record))
        except (ValueError, RecursionError):
            record, paths = None, set()
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _MAX_CACHED_SCHEMAS:
                layout_cache.clear()
            matches = (
                layout for layout in layouts if paths.issuperset(layout.required)
            )
            layout_cache[fingerprint] = next(matches, None)
        if layout := layout_cache[fingerprint]:
            for position, turn in enumerate(_extract_turns(record, layout)):
                yield conv_id, sequence, position, *turn, layout.name, fingerprint
        else:
            yield conv_id, sequence, None, None, None, None, fingerprint

    return flat_map(
        records.select("conv_id", "sequence", "record"), parse_record, _TURNS_SCHEMA
    )


def iter_field_paths(value, path: str = "") -> Iterator[str]:
    """Yield the path of every field in a parsed JSON value, regardless of the field's value."""
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from iter_field_paths(element, f"{path}[]")


def _extract_turns(record, layout: ChatLayout) -> Iterator[tuple[str, str]]:
    for spec in layout.turns:
        for node in _get_values_at_path(record, spec.each):
            role = (
                _extract_text(node, (spec.role_path,)) if spec.role_path else spec.role
            )
            text = _extract_text(node, spec.texts)
            if text or not spec.optional:
                yield layout.roles.get(role, role), text


def _get_values_at_path(value, path: str) -> list:
    nodes = [value]
    for segment in filter(None, path.split(".")):
        nodes = [
            node.get(segment.removesuffix("[]"))
            for node in nodes
            if isinstance(node, dict)
        ]
        if segment.endswith("[]"):
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def _extract_text(node, paths: Sequence[str]) -> str:
    values = (value for path in paths for value in _get_values_at_path(node, path))
    parts = (str(value) for value in values if isinstance(value, str | int | float))
    # JSON allows lone surrogates, which cannot be encoded as UTF-8.
    return "\n\n".join(filter(None, parts)).encode(errors="replace").decode()
