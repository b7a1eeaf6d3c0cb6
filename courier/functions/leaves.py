"""Documents as arrays of leaves, read and changed by Spark SQL expressions.

A leaf is a scalar, an empty map or an empty list with its path (see
``functions/documents.py:leaves``).  Looking up a place, replacing a value or
merging a patch filters and extends the array, so no tree is built, no depth
is too great and numbers keep the form in which they were read.

The functions take the names of array columns and write out one SQL text
each, which Spark parses much faster than it builds nested lambdas from Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF = ("struct<path: array<string>, pattern: array<string>, head: string, listed: boolean, "
        "kind: string, value: string>")


def head_of(*keys: str) -> str:
    """Keys as ``documents.leaves`` writes them."""
    return "".join(f"{len(k)}:{k}" for k in keys)


def _head(path: str) -> str:
    return f"array_join(transform({path}, k -> concat(length(k), ':', k)), '')"


def at(leaves: str, *keys: str) -> Column:
    """The leaves at or beneath the place that ``keys`` name."""
    return F.expr(f"filter({leaves}, x -> startswith(x.head, '{head_of(*keys)}'))")


def _kind(own: str, head: str) -> str:
    first = f"get({own}, 0)"
    return (f"CASE WHEN {first} IS NULL THEN 'absent' WHEN {first}.head <> {head} THEN 'map' "
            f"WHEN {first}.listed THEN 'list' ELSE {first}.kind END")


def kind_at(own: str, *keys: str) -> Column:
    """What stands at ``keys``: absent, map, list, or the kind of the leaf there. ``own`` holds its leaves."""
    return F.expr(_kind(own, f"'{head_of(*keys)}'"))


def is_map(kind: Column) -> Column:
    return kind.isin("map", "empty_map")


def _text(leaf: str) -> str:
    """A leaf as text: a scalar's value, or an empty map or list as JSON."""
    return f"CASE {leaf}.kind WHEN 'empty_map' THEN '{{}}' WHEN 'empty_list' THEN '[]' ELSE {leaf}.value END"


def _quoted(text: str) -> str:
    json = f"to_json(struct({text} AS v))"
    return f"substr({json}, 6, length({json}) - 6)"


def _json(own: str, depth: int | str) -> str:
    """The map or list ``depth`` segments down as compact JSON, from its leaves ``own`` in order.

    Each leaf opens what the one before was not in, and closes what the next one is not in.
    """
    shared = lambda a, b: f"cast(array_position(zip_with({a}.path, {b}.path, (p, q) -> p <=> q), false) AS int) - 1"
    is_list = "get(x.path, j) <> get(x.pattern, j)"
    known = f"if(i = 0, {depth} - 1, {shared(f'get({own}, i - 1)', 'x')})"  # the last segment whose holder is open
    left = f"if(i = size({own}) - 1, {depth}, {shared('x', f'get({own}, i + 1)')} + 1)"
    return f"""array_join(transform({own}, (x, i) -> concat(
        array_join(transform(filter(sequence({depth}, size(x.path)), j -> j >= {known} AND j < size(x.path)), j -> concat(
            CASE WHEN j = {known} THEN ',' WHEN {is_list} THEN '[' ELSE '{{' END,
            CASE WHEN {is_list} THEN '' ELSE concat({_quoted('get(x.path, j)')}, ':') END)), ''),
        CASE x.kind WHEN 'string' THEN {_quoted('x.value')} WHEN 'null' THEN 'null' ELSE {_text('x')} END,
        array_join(transform(filter(sequence(size(x.path), {depth}), j -> j >= {left} AND j < size(x.path)),
                             j -> if({is_list}, ']', '}}')), ''))), '')"""


def texts_at(places: dict[str, list[str]]) -> Column:
    """What stands at each place (its leaves and its keys) as text: null for null or nothing, a map or list as compact JSON."""
    rows = ", ".join(f"struct({own} AS own, {len(keys)} AS depth, '{head_of(*keys)}' AS head)" for own, keys in places.items())
    return F.expr(f"""transform(array({rows}), place -> CASE WHEN {_kind('place.own', 'place.head')} IN ('map', 'list')
        THEN {_json('place.own', 'place.depth')} ELSE {_text('get(place.own, 0)')} END)""")


def elements_at(own: str, *keys: str) -> Column:
    """The elements of the list at ``keys`` as texts; null if no list stands there."""
    depth = len(keys)
    position = f"cast(get(e.path, {depth}) AS int)"
    item = f"if(size(get(item, 0).path) = {depth + 1}, {_text('get(item, 0)')}, {_json('item', depth + 1)})"
    nested = (f"flatten(transform(sequence(0, array_max(transform({own}, e -> {position}))), "
              f"n -> transform(array(filter({own}, e -> {position} = n)), item -> {item})))")
    return F.expr(f"""CASE {_kind(own, f"'{head_of(*keys)}'")} WHEN 'empty_list' THEN cast(array() AS array<string>)
        WHEN 'list' THEN if(exists({own}, e -> size(e.path) > {depth + 1}), {nested}, transform({own}, e -> {_text('e')})) END""")


def _plain_decimal(x: str) -> str:
    """A finite double in plain decimal: its shortest exact digits, at least one of them after the point."""
    form = lambda digits: f"format_string('%.{digits}e', {x})"
    exact = lambda digits: f"try_cast({form(digits)} AS double) = {x}"
    return f"""get(transform(array(CASE WHEN {exact(14)} THEN {form(14)} WHEN {exact(15)} THEN {form(15)} ELSE {form(16)} END),
        f -> concat(if(startswith(f, '-'), '-', ''), get(transform(array(struct(
            regexp_replace(regexp_replace(f, 'e.*|[.-]', ''), '(?<=.)0+$', '') AS digits,
            try_cast(get(split(f, 'e'), 1) AS int) + 1 AS point)),
          n -> CASE WHEN n.point <= 0 THEN concat('0.', repeat('0', -n.point), n.digits)
                    WHEN n.point >= length(n.digits) THEN concat(n.digits, repeat('0', n.point - length(n.digits)), '.0')
                    ELSE concat(substr(n.digits, 1, n.point), '.', substr(n.digits, n.point + 1)) END), 0))), 0)"""


def plain_decimal(double: str) -> Column:
    return F.expr(_plain_decimal(double))


def patch_of(assignments: str) -> Column:
    """Assignments (path, kind, value or double_value or items), no path beneath another, as a patch for ``merged``."""
    return F.expr(f"""transform({assignments}, s -> struct(
        s.path AS path, {_head('s.path')} AS head, s.kind AS kind,
        if(s.kind = 'double', {_plain_decimal('s.double_value')}, s.value) AS value, s.items AS items))""")


def merged(base: str, patch: str) -> Column:
    """The leaves of ``base`` after a patch: maps merge, lists are joined, otherwise the patch wins."""
    leaf = lambda path, pattern, listed, kind, value: (
        f"struct({path} AS path, {pattern} AS pattern, p.head AS head, {listed} AS listed, {kind} AS kind, "
        f"cast({value} AS string) AS value)")
    length = (f"coalesce(array_max(transform(filter({base}, x -> x.listed AND x.head = p.head), "
              f"x -> cast(get(x.path, size(p.path)) AS int))) + 1, 0)")
    item = leaf(f"concat(p.path, array(cast({length} + i AS string)))", "concat(p.path, array('*'))", "true",
                "if(item IS NULL, 'null', 'string')", "item")
    return F.expr(f"""concat(
        filter({base}, x -> NOT exists({patch}, p -> if(startswith(x.head, p.head),
            NOT (p.kind = 'list' AND x.listed AND x.head = p.head), startswith(p.head, x.head)))),
        flatten(transform({patch}, p -> CASE
            WHEN p.kind <> 'list' THEN array({leaf('p.path', 'p.path', 'false', 'p.kind', 'p.value')})
            WHEN size(p.items) = 0 AND {length} = 0 THEN array({leaf('p.path', 'p.path', 'false', "'empty_list'", 'NULL')})
            ELSE transform(p.items, (item, i) -> {item}) END)))""")


def merge_error(base: str, patch: str, max_depth: int) -> Column:
    """Why ``merged`` must not be used: a null value in the patch, or maps that overlap too deep. Else null."""
    start = _head(f"slice(p.path, 1, {max_depth})")
    return F.expr(f"""CASE
        WHEN exists({patch}, p -> p.kind <> 'list' AND p.value IS NULL) THEN
            concat('patch value is null: ', array_join(get(filter({patch}, p -> p.kind <> 'list' AND p.value IS NULL), 0).path, '.'))
        WHEN exists({patch}, p -> size(p.path) > {max_depth} AND exists({base}, x -> startswith(x.head, {start})
            AND (x.head <> {start} OR (x.kind = 'empty_map' AND NOT x.listed)))) THEN
            'merge reaches deeper than {max_depth} nested maps' END""")
