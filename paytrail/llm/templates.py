"""A small sandboxed template language for chat formats.

``compile_template`` parses a template into a syntax tree, folds what is constant and
builds one Python closure per node. Templates can only read the values they are given:
there are no calls, no imports and no attribute access, only mapping keys.

    {% for turn in turns %}### {{ turn.role | upper }}
    {% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}
    {% else %}{{ turn.text }}{% endif %}{% endfor %}

Expressions have strings, whole numbers, ``true``, ``false``, ``none``, names, ``a.b``,
``~`` (joins as text), ``==``, ``!=``, ``and``, ``or``, ``not``, brackets and filters
(``x | name``). Inside a loop, ``first``, ``last`` and ``index`` (from 0) tell the place.
Text rendered between ``generation`` marks is reported as spans of the output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(
    r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.()]))"
)
_CONSTANTS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is malformed or uses something the language does not have."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Op:
    """An operator or filter with its operands."""

    name: str
    args: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class If:
    test: object
    body: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class _Writer:
    """Rendered parts, their total length and the spans marked as generated."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _text(value: object) -> str:
    return "" if value is None else str(value)


_OPS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: _text(a) + _text(b),
    "not": lambda a: not a,
    ".": lambda a, key: a.get(key) if isinstance(a, Mapping) else None,
}
FILTERS: dict[str, Callable[[object], object]] = {
    "lower": lambda x: _text(x).lower(),
    "upper": lambda x: _text(x).upper(),
    "trim": lambda x: _text(x).strip(),
}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.tokens: list[tuple[str, object]] = []
        self.filters = filters
        place = 0
        while source[place:].strip():
            found = _TOKENS.match(source, place)
            if not found:
                raise TemplateError(f"unexpected text in an expression: {source[place:]!r}")
            text, number, name, sign = found.groups()
            if text is not None:
                value = re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S)
                self.tokens.append(("const", value))
            elif number is not None:
                self.tokens.append(("const", int(number)))
            else:
                self.tokens.append(("word", name) if name else ("sign", sign))
            place = found.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "const" and self.tokens[0][1] in values:
            return str(self.tokens.pop(0)[1])
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "word":
            raise TemplateError("a name is missing")
        return str(self.tokens.pop(0)[1])

    def parse(self) -> object:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in an expression")
        return tree

    def either(self) -> object:
        tree = self.both()
        while self.take("or"):
            tree = Op("or", (tree, self.both()))
        return tree

    def both(self) -> object:
        tree = self.negation()
        while self.take("and"):
            tree = Op("and", (tree, self.negation()))
        return tree

    def negation(self) -> object:
        if self.take("not"):
            return Op("not", (self.negation(),))
        tree = self.joined()
        if sign := self.take("==", "!="):
            return Op(sign, (tree, self.joined()))
        return tree

    def joined(self) -> object:
        tree = self.filtered()
        while self.take("~"):
            tree = Op("~", (tree, self.filtered()))
        return tree

    def filtered(self) -> object:
        tree = self.value()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"there is no filter {name!r}")
            tree = Op(f"|{name}", (tree,))
        return tree

    def value(self) -> object:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
        elif self.tokens and self.tokens[0][0] == "const":
            tree = Const(self.tokens.pop(0)[1])
        else:
            name = self.name()
            tree = Const(_CONSTANTS[name]) if name in _CONSTANTS else Name(name)
        while self.take("."):
            tree = Op(".", (tree, Const(self.name())))
        return tree


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> tuple:
    """The template's syntax tree: a tuple of statement nodes."""
    parts: list[tuple[str, str]] = []
    place = 0
    for found in _PARTS.finditer(source):
        parts.append(("text", source[place : found.start()]))
        parts.append(("value", found[1]) if found[1] is not None else ("tag", found[2].strip()))
        place = found.end()
    parts.append(("text", source[place:]))
    parts.reverse()

    def block(*ends: str) -> tuple[tuple, str]:
        nodes: list[object] = []
        while parts:
            kind, text = parts.pop()
            if kind == "text":
                nodes.append(Output(Const(text)))
            elif kind == "value":
                nodes.append(Output(_Expression(text, filters).parse()))
            elif text.split(None, 1)[:1] and text.split(None, 1)[0] in ends:
                return tuple(nodes), text
            else:
                nodes.append(statement(text))
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return tuple(nodes), ""

    def condition(text: str) -> If:
        test = _Expression(text, filters).parse()
        body, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return If(test, body, (condition(end[4:]),))
        return If(test, body, block("endif")[0] if end == "else" else ())

    def statement(text: str) -> object:
        if loop := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", text, re.DOTALL):
            return For(loop[1], _Expression(loop[2], filters).parse(), block("endfor")[0])
        if text.startswith("if "):
            return condition(text[3:])
        if text == "generation":
            return Generation(block("endgeneration")[0])
        raise TemplateError(f"unknown statement {text!r}")

    return block()[0]


def fold(node: object, filters: Mapping[str, Callable] = FILTERS) -> object:
    """The same tree with constant expressions, branches and texts worked out."""
    if isinstance(node, tuple):
        nodes: list[object] = []
        for child in node:
            child = fold(child, filters)
            for part in child if isinstance(child, tuple) else (child,):
                last = nodes[-1] if nodes else None
                if not (isinstance(part, Output) and isinstance(part.value, Const)):
                    nodes.append(part)
                elif isinstance(last, Output) and isinstance(last.value, Const):
                    nodes[-1] = Output(Const(_text(last.value.value) + _text(part.value.value)))
                elif _text(part.value.value):
                    nodes.append(part)
        return tuple(nodes)
    if isinstance(node, Op):
        args = tuple(fold(a, filters) for a in node.args)
        if all(isinstance(a, Const) for a in args):
            return Const(_evaluator(Op(node.name, args), filters)({}))
        return Op(node.name, args)
    if isinstance(node, Output):
        return Output(fold(node.value, filters))
    if isinstance(node, If):
        test = fold(node.test, filters)
        if isinstance(test, Const):
            return fold(node.body if test.value else node.other, filters)
        return If(test, fold(node.body, filters), fold(node.other, filters))
    if isinstance(node, For):
        return For(node.name, fold(node.items, filters), fold(node.body, filters))
    if isinstance(node, Generation):
        return Generation(fold(node.body, filters))
    return node


def _evaluator(node: object, filters: Mapping[str, Callable]) -> Callable[[Mapping], object]:
    if isinstance(node, Const):
        value = node.value
        return lambda scope: value
    if isinstance(node, Name):
        name = node.name
        return lambda scope: scope.get(name)
    args = [_evaluator(a, filters) for a in node.args]
    if node.name in ("and", "or"):
        left, right = args
        if node.name == "and":
            return lambda scope: left(scope) and right(scope)
        return lambda scope: left(scope) or right(scope)
    apply = filters[node.name[1:]] if node.name[0] == "|" else _OPS[node.name]
    if len(args) == 1:
        only = args[0]
        return lambda scope: apply(only(scope))
    left, right = args
    return lambda scope: apply(left(scope), right(scope))


def _renderer(nodes: tuple, filters: Mapping[str, Callable]) -> Callable[[Mapping, _Writer], None]:
    steps = [_step(n, filters) for n in nodes]

    def run(scope: Mapping, out: _Writer) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: object, filters: Mapping[str, Callable]) -> Callable[[Mapping, _Writer], None]:
    if isinstance(node, Output):
        value = _evaluator(node.value, filters)
        return lambda scope, out: out.write(_text(value(scope)))
    if isinstance(node, If):
        test = _evaluator(node.test, filters)
        body, other = _renderer(node.body, filters), _renderer(node.other, filters)
        return lambda scope, out: (body if test(scope) else other)(scope, out)
    body = _renderer(node.body, filters)
    if isinstance(node, Generation):

        def mark(scope: Mapping, out: _Writer) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return mark
    items, name = _evaluator(node.items, filters), node.name

    def loop(scope: Mapping, out: _Writer) -> None:
        found = list(items(scope) or ())
        for i, item in enumerate(found):
            place = {"first": i == 0, "last": i == len(found) - 1, "index": i}
            body({**scope, **place, name: item}, out)

    return loop


def compile_template(
    source: str, filters: Mapping[str, Callable] | None = None
) -> Callable[[Mapping], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the rendered text and its generated spans."""
    known = {**FILTERS, **(filters or {})}
    run = _renderer(fold(parse(source, known), known), known)

    def render(values: Mapping) -> tuple[str, list[tuple[int, int]]]:
        out = _Writer()
        run(values, out)
        return "".join(out.parts), out.spans

    return render
