"""A small sandboxed template language for chat formats, compiled to Python closures.

Templates know text, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}`` / ``{% elif %}`` /
``{% else %}`` and ``{% generation %}`` around what a model learns to write.  Expressions have
strings, whole numbers, names, ``a.b``, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``,
parentheses and the filters ``upper``, ``lower``, ``trim`` and ``escape``.  A template reaches
only the values it is given: there are no calls, no attributes of Python objects, no imports.

``compile_template`` parses to a syntax tree, folds constant parts, and turns the tree into
closures that yield fragments as they read the messages, so a conversation of any length renders in
constant memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_TAGS = re.compile(r"({{.*?}}|{%.*?%})", re.S)
_LEXEMES = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.|()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}
#: Ends a message: what follows belongs to the next one.
MESSAGE_END = None


class TemplateError(ValueError):
    """The template isn't in the language."""


class Controls:
    """Strings with a meaning in a format, and a reversible way to write them inside texts.

    A backslash behind the first letter takes a control string's meaning; strings that
    already look like that get one more.
    """

    def __init__(self, strings: Iterable[str]):
        self._found = re.compile("|".join(f"(?<={re.escape(s[0])})\\\\*{re.escape(s[1:])}" for s in strings))

    def escape(self, text: str) -> str:
        return self._found.sub(lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        return self._found.sub(lambda m: m[0].removeprefix("\\"), text)


# --- syntax tree: tuples of a kind and its parts ---


def _lexemes(source: str) -> list[tuple[str, str]]:
    out, at, source = [], 0, source.rstrip()
    while at < len(source):
        m = _LEXEMES.match(source, at)
        if not m:
            raise TemplateError(f"cannot read {source[at:at + 20]!r}")
        kind = ("text", "number", "name", "sign")[m.lastindex - 1]
        out.append((kind, m[m.lastindex]))
        at = m.end()
    return [*out, ("end", "")]


class _Expression:
    """Recursive descent over one expression, weakest operator first."""

    def __init__(self, source: str):
        self.left = _lexemes(source)
        self.tree = self.either()
        if self.left[0][0] != "end":
            raise TemplateError(f"unexpected {self.left[0][1]!r} in {source!r}")

    def took(self, *values: str) -> str | None:
        if self.left[0][0] != "text" and self.left[0][1] in values:
            return self.left.pop(0)[1]
        return None

    def either(self):
        tree = self.both()
        while self.took("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self):
        tree = self.negated()
        while self.took("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self):
        if self.took("not"):
            return ("not", self.negated())
        tree = self.joined()
        if sign := self.took("==", "!="):
            tree = (sign, tree, self.joined())
        return tree

    def joined(self):
        tree = self.filtered()
        while self.took("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self):
        tree = self.value()
        while self.took("|"):
            tree = ("filter", self.left.pop(0)[1], tree)
        return tree

    def value(self):
        kind, word = self.left.pop(0)
        if kind == "text":
            return ("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S))
        if kind == "number":
            return ("constant", int(word))
        if kind == "name":
            path = [word]
            while self.took("."):
                path.append(self.left.pop(0)[1])
            return ("name", tuple(path))
        if word == "(":
            tree = self.either()
            if not self.took(")"):
                raise TemplateError("a parenthesis is open")
            return tree
        raise TemplateError(f"unexpected {word or 'end'!r}")


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: a list of nodes."""
    root: list[tuple] = []
    open_blocks: list[tuple[str, list]] = [("", root)]
    for part in _TAGS.split(template):
        nodes = open_blocks[-1][1]
        if part.startswith("{{"):
            nodes.append(("print", _Expression(part[2:-2]).tree))
        elif not part.startswith("{%"):
            if part:
                nodes.append(("print", ("constant", part)))
        else:
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "for":
                m = re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest.strip())
                if not m:
                    raise TemplateError(f"cannot read the loop {rest!r}")
                nodes.append(("for", m[1], m[2], body := []))
                open_blocks.append(("for", body))
            elif word == "if":
                nodes.append(("if", [(_Expression(rest).tree, body := [])]))
                open_blocks.append(("if", body))
            elif word in ("elif", "else"):
                if open_blocks.pop()[0] != "if":
                    raise TemplateError(f"{word} outside of if")
                test = _Expression(rest).tree if word == "elif" else ("constant", True)
                open_blocks[-1][1][-1][1].append((test, body := []))
                open_blocks.append(("if", body))
            elif word == "generation":
                nodes.append(("generation", body := []))
                open_blocks.append(("generation", body))
            elif word.startswith("end") and open_blocks[-1][0] == word[3:] != "":
                open_blocks.pop()
            else:
                raise TemplateError(f"unexpected {part!r}")
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]} is not closed")
    return root


_PAIRWISE = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: f"{a}{b}",
             "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def _fold_expression(tree: tuple, filters: dict[str, Callable]) -> tuple:
    kind = tree[0]
    if kind in ("constant", "name"):
        return tree
    if kind == "filter":
        if tree[1] not in filters:
            raise TemplateError(f"no filter {tree[1]!r}")
        inner = _fold_expression(tree[2], filters)
        return ("constant", filters[tree[1]](str(inner[1]))) if inner[0] == "constant" else ("filter", tree[1], inner)
    parts = [_fold_expression(t, filters) for t in tree[1:]]
    if all(p[0] == "constant" for p in parts):
        values = [p[1] for p in parts]
        return ("constant", (not values[0]) if kind == "not" else _PAIRWISE[kind](*values))
    return (kind, *parts)


def fold(nodes: list[tuple], filters: dict[str, Callable]) -> list[tuple]:
    """The same tree with constant expressions worked out, dead branches gone and neighbouring texts joined."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "print":
            tree = _fold_expression(node[1], filters)
            if tree[0] == "constant" and out and out[-1][0] == "print" and out[-1][1][0] == "constant":
                out[-1] = ("print", ("constant", f"{out[-1][1][1]}{tree[1]}"))
            else:
                out.append(("print", tree))
        elif node[0] == "if":
            branches = []
            for test, body in node[1]:
                test = _fold_expression(test, filters)
                if test[0] == "constant" and not test[1]:
                    continue
                branches.append((test, fold(body, filters)))
                if test[0] == "constant":
                    break
            if branches and branches[0][0][0] == "constant":
                out += branches[0][1]
            elif branches:
                out.append(("if", branches))
        else:
            out.append((*node[:-1], fold(node[-1], filters)))
    return out


# --- closures ---


def _value(tree: tuple, filters: dict[str, Callable]) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "constant":
        return lambda names, v=tree[1]: v
    if kind == "name":
        first, *rest = tree[1]

        def look(names: dict):
            value = names.get(first)
            for key in rest:
                value = value.get(key) if isinstance(value, dict) else None
            return "" if value is None else value

        return look
    parts = [_value(t, filters) for t in tree[1:] if isinstance(t, tuple)]
    if kind == "filter":
        return lambda names, f=filters[tree[1]], v=parts[0]: f(str(v(names)))
    if kind == "not":
        return lambda names, v=parts[0]: not v(names)
    if kind in ("and", "or"):
        stops = kind == "or"
        return lambda names, a=parts[0], b=parts[1]: x if bool(x := a(names)) is stops else b(names)
    return lambda names, f=_PAIRWISE[kind], a=parts[0], b=parts[1]: f(a(names), b(names))


def _with_loop(values: Iterable) -> Iterator[tuple[object, dict]]:
    """Each value with ``first``, ``last`` and ``index``, looking one value ahead."""
    values, n = iter(values), 1
    value = next(values, MESSAGE_END)
    while value is not MESSAGE_END:
        after = next(values, MESSAGE_END)
        yield value, {"first": n == 1, "last": after is MESSAGE_END, "index": n}
        value, n = after, n + 1


def _closure(nodes: list[tuple], filters: dict[str, Callable]) -> Callable[[dict, bool], Iterator]:
    steps = []
    for node in nodes:
        if node[0] == "print":
            steps.append(lambda names, learnt, v=_value(node[1], filters): iter(((str(v(names)), learnt),)))
        elif node[0] == "generation":
            steps.append(lambda names, learnt, body=_closure(node[1], filters): body(names, True))
        elif node[0] == "if":
            tests = [(_value(t, filters), _closure(b, filters)) for t, b in node[1]]

            def choose(names, learnt, tests=tests):
                for test, body in tests:
                    if test(names):
                        yield from body(names, learnt)
                        return

            steps.append(choose)
        else:
            _, name, source, body = node

            def loop(names, learnt, name=name, source=source, body=_closure(body, filters)):
                for value, place in _with_loop(names.get(source) or ()):
                    yield from body({**names, name: value, "loop": place}, learnt)
                    if source == "messages":
                        yield MESSAGE_END

            steps.append(loop)

    def run(names: dict, learnt: bool) -> Iterator:
        for step in steps:
            yield from step(names, learnt)

    return run


def compile_template(template: str, controls: Controls) -> Callable[[dict], Iterator]:
    """A function from names to fragments ``(text, learnt)``, with ``MESSAGE_END`` behind each message."""
    filters = {"upper": str.upper, "lower": str.lower, "trim": str.strip, "escape": controls.escape}
    run = _closure(fold(parse(template), filters), filters)
    return lambda names: run(names, False)
