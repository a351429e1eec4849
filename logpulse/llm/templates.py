"""A small template language for conversations, compiled to Python closures.

``{{ expression }}`` writes a value.  ``{% for x in expression %} … {% endfor %}``,
``{% if expression %} … {% elif expression %} … {% else %} … {% endif %}`` work as their names say, and
``{% generation %} … {% endgeneration %}`` marks what a model is trained to write.  Expressions know
literals, variables, ``a.b`` and ``a["b"]`` on mappings, comparisons, ``and``, ``or``, ``not``, ``+``,
``x if c else y`` and filters (``a + b | escape`` changes the sum).  They reach no Python attribute, call or import, so a
template from an untrusted file can only read the values it is given.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_COMPARE: dict[type, Callable[[Any, Any], bool]] = {
    ast.Eq: lambda a, b: a == b,
    ast.NotEq: lambda a, b: a != b,
    ast.Lt: lambda a, b: a < b,
    ast.Gt: lambda a, b: a > b,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """The template doesn't follow the language."""


@dataclass
class Output:
    """What a template has written so far; ``spans`` are the generation parts, in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: Any

    def __call__(self, scope: Mapping[str, Any]) -> Any:
        return self.value


@dataclass(frozen=True)
class Node:
    """A tag with its blocks: the expression and body of each branch."""

    kind: str
    branches: list[tuple[str, list[Any]]]


def _folded(run: Callable, *parts: Callable) -> Callable:
    """``run``, or its value if all parts are constant."""
    return Constant(run({})) if all(isinstance(p, Constant) for p in parts) else run


def _expression(tree: ast.AST, filters: Mapping[str, Callable[[str], str]]) -> Callable:
    def of(x: ast.AST) -> Callable:
        return _expression(x, filters)

    match tree:
        case ast.Constant(value=str() | int() | float() | bool() | None as value):
            return Constant(value)
        case ast.Name(id="true" | "false" | "none" as name):
            return Constant({"true": True, "false": False, "none": None}[name])
        case ast.Name(id=name):
            return lambda scope: scope.get(name)
        case ast.Attribute(value=of_, attr=name) | ast.Subscript(value=of_, slice=ast.Constant(value=str() as name)):
            value = of(of_)

            def member(scope):
                found = value(scope)
                return found.get(name) if isinstance(found, dict) else None

            return member
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            value, change = of(left), filters[name]
            return _folded(lambda scope: change(_text(value(scope))), value)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = of(left), of(right)

            def add(scope):
                x, y = a(scope), b(scope)
                return x + y if isinstance(x, int) and isinstance(y, int) else _text(x) + _text(y)

            return _folded(add, a, b)
        case ast.BoolOp(op=op, values=values):
            parts, stops = [of(v) for v in values], isinstance(op, ast.Or)

            def either(scope):
                for part in parts:
                    value = part(scope)
                    if bool(value) is stops:
                        break
                return value

            return _folded(either, *parts)
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            value = of(operand)
            return _folded(lambda scope: not value(scope), value)
        case ast.IfExp(test=test, body=body, orelse=orelse):
            c, a, b = of(test), of(body), of(orelse)
            return _folded(lambda scope: a(scope) if c(scope) else b(scope), c, a, b)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            a, b, compare = of(left), of(right), _COMPARE[type(op)]
            return _folded(lambda scope: compare(a(scope), b(scope)), a, b)
    raise TemplateError(f"not allowed in an expression: {ast.unparse(tree)}")


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


def parse(source: str) -> list[Any]:
    """The syntax tree: texts, and nodes for tags."""
    top: list[Any] = []
    body, open_ = top, []
    at = 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            body.append(source[at : tag.start()])
        at = tag.end()
        if tag[1] is not None:
            body.append(Node("write", [(tag[1].strip(), [])]))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word in ("for", "if", "generation"):
            node = Node(word, [(rest.strip(), [])])
            body.append(node)
            open_.append((node, body))
            body = node.branches[0][1]
        elif word in ("elif", "else") and open_ and open_[-1][0].kind == "if":
            open_[-1][0].branches.append((rest.strip() if word == "elif" else "true", []))
            body = open_[-1][0].branches[-1][1]
        elif open_ and word == f"end{open_[-1][0].kind}":
            body = open_.pop()[1]
        else:
            raise TemplateError(f"unexpected tag: {tag[0]}")
    if open_:
        raise TemplateError(f"no end{open_[-1][0].kind}")
    if at < len(source):
        body.append(source[at:])
    return top


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[[Mapping[str, Any]], Output]:
    """A function that renders ``source`` for the variables it is given."""

    def expression(text: str) -> Callable:
        try:
            return _expression(ast.parse(text, mode="eval").body, filters or {})
        except SyntaxError as wrong:
            raise TemplateError(f"not an expression: {text}") from wrong

    def block(nodes: list[Any]) -> Callable[[dict, Output], None]:
        steps: list[Callable | str] = []
        for node in nodes:
            step = node if isinstance(node, str) else compiled(node)
            if isinstance(step, str) and steps and isinstance(steps[-1], str):
                steps[-1] += step
            elif step != "":
                steps.append(step)
        runs = [(lambda scope, out, text=s: out.write(text)) if isinstance(s, str) else s for s in steps]

        def run(scope: dict, out: Output) -> None:
            for step in runs:
                step(scope, out)

        return run

    def compiled(node: Node) -> Callable | str:
        if node.kind == "write":
            value = expression(node.branches[0][0])
            return _text(value.value) if isinstance(value, Constant) else lambda scope, out: out.write(_text(value(scope)))
        if node.kind == "generation":
            inside = block(node.branches[0][1])

            def marked(scope: dict, out: Output) -> None:
                begin = out.length
                inside(scope, out)
                out.spans.append((begin, out.length))

            return marked
        if node.kind == "if":
            branches = []
            for test, nodes in node.branches:
                chosen = expression(test)
                if not isinstance(chosen, Constant) or chosen.value:
                    branches.append((chosen, block(nodes)))
                if isinstance(chosen, Constant) and chosen.value:
                    break

            def choose(scope: dict, out: Output) -> None:
                for test, then in branches:
                    if test(scope):
                        then(scope, out)
                        return

            return branches[0][1] if branches and isinstance(branches[0][0], Constant) else choose if branches else ""
        name, _, of = node.branches[0][0].partition(" in ")
        if not name.strip().isidentifier() or not of:
            raise TemplateError(f"not a loop: {node.branches[0][0]}")
        name, values, each = name.strip(), expression(of.strip()), block(node.branches[0][1])

        def loop(scope: dict, out: Output) -> None:
            items = values(scope) or []
            for i, item in enumerate(items):
                each({**scope, name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}}, out)

        return loop

    run = block(parse(source))

    def render(variables: Mapping[str, Any]) -> Output:
        out = Output()
        run(dict(variables), out)
        return out

    return render
