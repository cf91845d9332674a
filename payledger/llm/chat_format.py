"""Renders conversations as training texts through templates compiled from a small, safe language.

A template is text with two kinds of tags::

    {{ expression }}                       puts a value in
    {% for x in list %} ... {% end %}      repeats
    {% if expression %} ... {% else %} ... {% end %}
    {% generation %} ... {% end %}         marks what a model should learn to write

An expression is a string in single quotes, a name, a field (``x.text``), two
values compared with ``==`` or ``!=``, or values joined by ``~``; a filter
follows a bar (``x.text | escape``). Nothing else can be reached: no calls, no
attributes of Python objects. The text is parsed into a syntax tree, parts that
do not depend on the data are folded to constants, and the rest becomes nested
Python closures that append to a list of pieces.

``escape`` makes control strings in texts harmless: the first character of each
is put behind an ESC, and an ESC becomes ESC and a full stop. So no turn can
end itself or open another, a control string of the template never follows an
ESC, and ``unescape`` gives the text back exactly.

Defined results: a null text or role is empty; a null turn comes first; equal
turns are ordered by role and text; rows with a null conv_id form one
conversation; an empty table gives no conversations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESC = "\x1b"
#: Strings that the default template gives a meaning.
CONTROL = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")

TURNS = (
    "{% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% end %}{% else %}{{ m.text | escape }}{% end %}"
    "<|end|>\n{% end %}"
)

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_VALUE = re.compile(r"\s*(?:'([^']*)'|([a-z_]\w*)(?:\.([a-z_]\w*))?)((?:\s*\|\s*[a-z_]\w*)*)\s*", re.I)

Scope = dict[str, object]
Value = Callable[[Scope], object]


class TemplateError(ValueError):
    """The template is not in the language."""


def escaper(control: tuple[str, ...] = CONTROL) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """(escape, unescape) for texts that may hold ``control`` strings."""
    special = re.compile("|".join([re.escape(ESC), *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control)]))
    return (lambda text: special.sub(lambda found: ESC + (found[0] if found[0] != ESC else "."), text),
            lambda text: re.sub(f"{ESC}(.)", lambda found: found[1] if found[1] != "." else ESC, text))


@dataclass(frozen=True)
class Node:
    """A part of the syntax tree: text, put, for, if or generation."""

    kind: str
    value: object = None
    body: tuple[Node, ...] = ()
    other: tuple[Node, ...] = ()


@dataclass(frozen=True)
class Expression:
    """``parts`` joined, or compared when ``sign`` is == or !=; a part is (constant, name, field, filters)."""

    parts: tuple[tuple[str | None, str | None, str | None, tuple[str, ...]], ...]
    sign: str = "~"


def _expression(source: str) -> Expression:
    parts, signs, at = [], [], 0
    while True:
        found = _VALUE.match(source, at)
        if not found:
            raise TemplateError(f"not an expression: {source!r}")
        parts.append((found[1], found[2], found[3], tuple(re.findall(r"\w+", found[4]))))
        at = found.end()
        if at == len(source):
            break
        sign = next((s for s in ("==", "!=", "~") if source.startswith(s, at)), None)
        if sign is None:
            raise TemplateError(f"not an expression: {source!r}")
        signs.append(sign)
        at += len(sign)
    if set(signs) - {"~"} and len(signs) > 1:
        raise TemplateError(f"compare two values only: {source!r}")
    return Expression(tuple(parts), signs[0] if signs else "~")


def parse(template: str) -> tuple[Node, ...]:
    """The syntax tree of a template."""
    stack: list[tuple[str, object, list[Node], list[Node] | None]] = [("", None, [], None)]

    def add(node: Node) -> None:
        body, other = stack[-1][2:]
        (body if other is None else other).append(node)

    at = 0
    for tag in _TAG.finditer(template):
        if tag.start() > at:
            add(Node("text", template[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            add(Node("put", _expression(tag[1])))
            continue
        words = tag[2].split()
        if words[:1] == ["for"] and len(words) == 4 and words[2] == "in":
            stack.append(("for", (words[1], _expression(words[3])), [], None))
        elif words[:1] == ["if"]:
            stack.append(("if", _expression(tag[2].split("if", 1)[1]), [], None))
        elif words == ["generation"]:
            stack.append(("generation", None, [], None))
        elif words == ["else"] and stack[-1][0] == "if" and stack[-1][3] is None:
            stack[-1] = (*stack[-1][:3], [])
        elif words == ["end"] and len(stack) > 1:
            kind, value, body, other = stack.pop()
            add(Node(kind, value, tuple(body), tuple(other or ())))
        else:
            raise TemplateError(f"unexpected tag: {tag[0]}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} has no end")
    if at < len(template):
        add(Node("text", template[at:]))
    return tuple(stack[0][2])


def fold(nodes: tuple[Node, ...], filters: dict[str, Callable[[str], str]]) -> tuple[Node, ...]:
    """The same tree with everything that is constant worked out and neighbouring texts joined."""
    out: list[Node] = []
    for node in nodes:
        if node.kind in ("put", "if") and all(part[1] is None for part in node.value.parts):
            value = _value(node.value, filters)({})
            new = (Node("text", str(value)),) if node.kind == "put" else fold(node.body if value else node.other, filters)
        else:
            new = (Node(node.kind, node.value, fold(node.body, filters), fold(node.other, filters)),)
        for one in new:
            if one.kind == "text" and out and out[-1].kind == "text":
                one = Node("text", out.pop().value + one.value)
            if one != Node("text", ""):
                out.append(one)
    return tuple(out)


def _value(expression: Expression, filters: dict[str, Callable[[str], str]]) -> Value:
    def one(part: tuple) -> Value:
        constant, name, field, names = part
        unknown = set(names) - set(filters)
        if unknown:
            raise TemplateError(f"unknown filter: {', '.join(sorted(unknown))}")
        steps = [filters[n] for n in names]

        def get(scope: Scope) -> object:
            if constant is not None:
                value: object = constant
            elif name not in scope:
                raise TemplateError(f"unknown name: {name}")
            else:
                value = scope[name] if field is None else scope[name].get(field)
            value = "" if value is None else value
            for step in steps:
                value = step(str(value))
            return value

        return get

    values = [one(part) for part in expression.parts]
    if expression.sign == "==":
        return lambda scope: values[0](scope) == values[1](scope)
    if expression.sign == "!=":
        return lambda scope: values[0](scope) != values[1](scope)
    return values[0] if len(values) == 1 else lambda scope: "".join(str(v(scope)) for v in values)


@dataclass
class _Output:
    pieces: list[str]
    spans: list[tuple[int, int]]
    size: int = 0

    def put(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _compiled(nodes: tuple[Node, ...], filters: dict[str, Callable[[str], str]]) -> Callable[[Scope, _Output], None]:
    def step(node: Node) -> Callable[[Scope, _Output], None]:
        if node.kind == "text":
            return lambda scope, out, text=node.value: out.put(text)
        if node.kind == "put":
            value = _value(node.value, filters)
            return lambda scope, out: out.put(str(value(scope)))
        body = _compiled(node.body, filters)
        if node.kind == "if":
            value, other = _value(node.value, filters), _compiled(node.other, filters)
            return lambda scope, out: (body if value(scope) else other)(scope, out)
        if node.kind == "for":
            name, items = node.value[0], _value(node.value[1], filters)

            def repeat(scope: Scope, out: _Output) -> None:
                for item in items(scope):
                    body({**scope, name: item}, out)

            return repeat

        def generation(scope: Scope, out: _Output) -> None:
            start = out.size
            body(scope, out)
            out.spans.append((start, out.size))

        return generation

    steps = [step(node) for node in nodes]

    def run(scope: Scope, out: _Output) -> None:
        for one in steps:
            one(scope, out)

    return run


def compile_template(template: str, control: tuple[str, ...] = CONTROL) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to (text, spans to learn, in characters)."""
    filters = {"escape": escaper(control)[0], "upper": str.upper, "lower": str.lower, "trim": str.strip}
    run = _compiled(fold(parse(template), filters), filters)

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output([], [])
        run({"messages": messages}, out)
        return "".join(out.pieces), out.spans

    return render


def read_turns(text: str, control: tuple[str, ...] = CONTROL) -> list[tuple[str, str]]:
    """(role, text) of each turn in a text that the template TURNS made."""
    plain = escaper(control)[1]
    found = re.findall(rf"(?<!{ESC})<\|turn\|>(.*?)(?<!{ESC})<\|text\|>(.*?)(?<!{ESC})<\|end\|>\n", text, re.S)
    return [(plain(role), plain(said)) for role, said in found]


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted``, and ``spans`` to learn (start and end in characters).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are sorted
    by Spark and rendered one conversation after the other.
    """
    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    )

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, current, messages, ready = compile_template(template), None, [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            spans = [[{"start": a, "end": b} for a, b in row[2]] for row in rows]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "spans"],
            )

        for batch in batches:
            for key, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if messages and key != current:
                    ready.append((current, *render(messages)))
                    messages = []
                    if len(ready) == 1000:
                        yield batch_of(ready)
                        ready = []
                current = key
                messages.append({"role": role, "text": text})
        if messages:
            ready.append((current, *render(messages)))
        if ready:
            yield batch_of(ready)

    return ordered.mapInArrow(render_all, "conv_id long, formatted string, spans array<struct<start:long,end:long>>")
