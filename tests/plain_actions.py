"""Pure-Python reference implementation that validates and applies update actions sequentially."""

import json
import re

from reelindex.catalogue import FILM_MODEL

FIELDS = FILM_MODEL.schema.names


def parse_strict_json(text):
    """Parse text into a dict, or return None if it is not a single valid JSON object without duplicate keys."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "",
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def find_undeclared_fields(doc):
    undeclared = {("", key) for key in doc if key not in FIELDS}
    for field in FILM_MODEL.lists:
        members = doc[field] if isinstance(doc.get(field), list) else []
        keys = {key for member in members if isinstance(member, dict) for key in member}
        undeclared |= {(field, key) for key in keys - {"id", "name"}}
    return undeclared


def rating(value):
    """Parse a raw rating and return its input format and numeric value."""
    if value is None or value == "":
        return "missing", None
    if type(value) in (int, float):
        return "number", float(value)
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        return "text", float(value)
    return "invalid", None


def _is_valid_field_value(field, value):
    def is_valid_member(member):
        return isinstance(member, dict) and all(
            isinstance(member.get(key), str) for key in ("id", "name")
        )

    if field == "imdb_rating":
        return rating(value)[0] != "invalid"
    if field in FILM_MODEL.lists:
        return isinstance(value, list) and all(map(is_valid_member, value))
    if field.endswith("_names"):
        return isinstance(value, list) and all(isinstance(name, str) for name in value)
    return isinstance(value, str) or (field == "description" and value is None)


def status(text):
    doc = parse_strict_json(text)
    if doc is None:
        return "malformed"
    if find_undeclared_fields(doc):
        return "unknown_field"
    return (
        "ok"
        if all(_is_valid_field_value(field, value) for field, value in doc.items())
        else "bad_value"
    )


def deduplicate_and_sort(actions):
    """Return the actions deduplicated and sorted by ``action_id``."""
    return [
        action
        for _, action in sorted(
            {action["action_id"]: action for action in actions}.items()
        )
    ]


def accepted(actions):
    return [
        action
        for action in deduplicate_and_sort(actions)
        if status(action["doc"]) == "ok"
    ]


def apply_actions(documents, actions):
    documents_by_id = {document["id"]: dict(document) for document in documents}
    for action in accepted(actions):
        document = documents_by_id.setdefault(action["doc_id"], dict.fromkeys(FIELDS))
        document.update(parse_strict_json(action["doc"]), id=action["doc_id"])
        document["imdb_rating"] = rating(document["imdb_rating"])[1]
    return list(documents_by_id.values())
