"""Reading manifest texts (YAML or JSON) as trees, and trees as leaves.

These run inside Spark tasks on one text at a time.  Everything that is done
with a document afterwards works on its leaves, as column expressions (see
``functions/leaves.py``).

Scalars are typed JSON-style only: integers, decimals and exponents become
numbers, ``true``/``false`` booleans and ``null``/empty values null; every
other plain scalar (``yes``, ``010``, dates, ``1:30``) stays a string.
"""

from __future__ import annotations

import json
import math
import re

import yaml

Loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

INT = re.compile(r"-?(?:0|[1-9][0-9]*)")
FLOAT = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?")
WORDS = {"": None, "null": None, "true": True, "false": False}
TAG = "tag:yaml.org,2002:"
MOST_NESTED = 10_000  # maps and lists within each other in a YAML text
MOST_SEGMENTS = 20_000_000  # of all paths in one document, each path counting for 40 more


class Whole(str):
    """An integer with too many digits to be worth converting."""


def whole(text: str) -> int | Whole:
    return int(text) if len(text) < 1000 else Whole(text)


class DocumentError(ValueError):
    """A document or merge that cannot be processed; the row gets the text."""


def plain_decimal(x: float) -> str:
    """Shortest round-trip digits, positional, at least one fractional digit."""
    if math.isnan(x) or math.isinf(x):
        return repr(x)
    text = repr(float(x))
    if "e" not in text and "E" not in text:
        return text if "." in text else text + ".0"
    mantissa, exp = text.lower().split("e")
    exp = int(exp)
    sign = ""
    if mantissa.startswith("-"):
        sign, mantissa = "-", mantissa[1:]
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0") or "0"
    point = len(whole) + exp
    if digits == "0":
        return sign + "0.0"
    lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
    point -= lead_zeros
    if point <= 0:
        out = "0." + "0" * (-point) + digits
    elif point >= len(digits):
        out = digits + "0" * (point - len(digits)) + ".0"
    else:
        out = digits[:point] + "." + digits[point:]
    return sign + out


def kind_of(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, Whole)):
        return "int"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "empty_map" if not value else "map"
    if isinstance(value, list):
        return "empty_list" if not value else "list"
    return "string"


def text_of(value) -> str | None:
    """Scalar as text: strings unchanged, numbers plain, booleans lower case.

    Containers are written as compact JSON.
    """
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return plain_decimal(value)
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return str(value)


def scalar(event: yaml.ScalarEvent):
    """The value of a YAML scalar. Quoted ones are strings, whatever they look like."""
    text, tag = event.value, event.tag
    if tag in ("!", TAG + "str") or tag is None and not event.implicit[0]:
        return text
    if tag not in (None, TAG + "int", TAG + "float", TAG + "bool", TAG + "null"):
        raise DocumentError(f"unknown tag {tag}")
    if text in WORDS:
        return WORDS[text]
    return whole(text) if INT.fullmatch(text) else float(text) if FLOAT.fullmatch(text) else text


def yaml_documents(text: str) -> list:
    """The trees of a YAML text, built from the parser's events so that no nesting is too deep."""
    documents, open_nodes, anchors = [], [], {}

    def place(value) -> None:
        if not open_nodes:
            documents.append(value)
            return
        node, key = open_nodes[-1]
        if isinstance(node, list):
            node.append(value)
        elif key is not None:
            node[key] = value
            open_nodes[-1][1] = None
        elif isinstance(value, (dict, list)):
            raise DocumentError("a key is a map or list")
        else:
            open_nodes[-1][1] = "null" if value is None else text_of(value)

    for event in yaml.parse(text, Loader=Loader):
        if isinstance(event, yaml.CollectionEndEvent):
            open_nodes.pop()
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise DocumentError(f"unknown anchor {event.anchor}")
            place(anchors[event.anchor])
        elif isinstance(event, yaml.NodeEvent):
            value = (scalar(event) if isinstance(event, yaml.ScalarEvent)
                     else {} if isinstance(event, yaml.MappingStartEvent) else [])
            if event.anchor:
                anchors[event.anchor] = value
            place(value)
            if isinstance(value, (dict, list)):
                open_nodes.append([value, None])
                if len(open_nodes) > MOST_NESTED:
                    raise DocumentError(f"more than {MOST_NESTED} maps and lists within each other")
    return documents


def documents(text: str) -> list:
    """The documents of a JSON or YAML text. JSON escapes of half a character are no text."""
    try:
        tree = json.loads(text, parse_constant=str, parse_int=whole)
        if "\\u" in text:
            json.dumps(tree, ensure_ascii=False).encode()
        return [tree]
    except (ValueError, RecursionError):
        return yaml_documents(text)


def load_document(text: str | None) -> tuple[str, str | None, object]:
    """Parse YAML (or JSON) text: (status, error, tree).

    status is 'missing' for null text, 'invalid' when the text does not
    parse or holds other than exactly one document, 'not_a_map' when the
    document is not a mapping, else 'ok'.
    """
    if text is None:
        return "missing", "template text is missing", None
    try:
        found = documents(text)
        if len(found) != 1:
            return "invalid", f"expected exactly one document, found {len(found)}", None
        tree = found[0]
    except (yaml.YAMLError, DocumentError, RecursionError, TypeError, ValueError) as exc:
        message = str(exc).strip() or type(exc).__name__
        return "invalid", f"cannot parse document: {message}", None
    if not isinstance(tree, dict):
        return "not_a_map", f"document is a {kind_of(tree)}, not a map", None
    return "ok", None, tree


def leaves(tree, under: str | None = None) -> list[dict]:
    """Every scalar, empty map and empty list, with its place; only those beneath the key ``under`` if given.

    ``path`` has map keys and list positions as text, ``pattern`` the same
    with '*' for positions.  ``head`` writes the keys up to the first list,
    each after its length, so that one head begins with another just if the
    keys do; ``listed`` says whether a list follows.
    """
    out: list[dict] = []
    stack = [(tree if under is None else {under: tree[under]} if under in tree else {}, [], [], "", False)]
    segments = 0
    while stack:
        node, path, pattern, head, listed = stack.pop()
        segments += len(path) + 40
        if segments > MOST_SEGMENTS:
            raise DocumentError("document is too large or contains itself")
        if isinstance(node, dict) and node:
            for k in reversed(node):
                stack.append((node[k], path + [k], pattern + [k], head if listed else f"{head}{len(k)}:{k}", listed))
        elif isinstance(node, list) and node:
            for i in range(len(node) - 1, -1, -1):
                stack.append((node[i], path + [str(i)], pattern + ["*"], head, True))
        else:
            kind = kind_of(node)
            value = None if kind in ("empty_map", "empty_list") else text_of(node)
            out.append({"path": path, "pattern": pattern, "head": head, "listed": listed, "kind": kind, "value": value})
    return out
