"""Chat templates, compiled to Python closures, and the formatting of whole conversations.

The template language knows ``{{ expression }}``, ``{% for turn in turns %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}``, which marks what a model is trained to
write. Expressions have strings, names, fields (``turn.role``), ``+``, ``==``, ``!=``, ``not``,
``and``, ``or`` and the filters ``trim``, ``upper`` and ``lower``. A template can only read the
values it is given: there are no calls, no Python attributes and no imports.

:func:`compile_template` parses a template to a syntax tree, folds its constant parts and
returns a generator function over pieces of output, so that a conversation of any length is
rendered in bounded memory. Control strings inside values are escaped and can be restored."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that steer a model, which a value must not contain literally.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

CHAT = (
    "{% for turn in turns %}<|im_start|>{{ turn.role }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}{% else %}{{ turn.text }}{% endif %}<|im_end|>{% endfor %}"
)

PART_CHARS = 1_000_000

Piece = tuple[str, bool]
Render = Callable[[dict[str, Any]], Iterator[Piece]]


def escaper(controls: tuple[str, ...] = CONTROLS) -> Callable[[str], str]:
    """A function that doubles backslashes and puts one after the first character of every
    control string; :func:`unescape` reverses it."""
    found = re.compile("|".join(map(re.escape, sorted(controls, key=len, reverse=True))))
    return lambda text: found.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class TemplateError(ValueError):
    """A template that does not follow the language."""


TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?\s*(.*?)\s*-?%\}", re.S)
SYMBOL = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(==|!=|[+|().])|([A-Za-z_]\w*))""")
FILTERS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


class _Expression:
    """Parses one expression to nested tuples: ("value", v), ("name", n), ("field", x, n),
    ("not", x), ("filter", x, n) or (operator, x, y)."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str):
        self.symbols, at = [], 0
        while source[at:].strip():
            m = SYMBOL.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.symbols.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.tree = fold(self.level(0))
        if self.symbols:
            raise TemplateError(f"unexpected {self.symbols[0][1]!r}")

    def take(self, *wanted: str) -> str | None:
        return self.symbols.pop(0)[1] if self.symbols and self.symbols[0][0] != 1 and self.symbols[0][1] in wanted else None

    def level(self, k: int) -> tuple:
        if k == len(self.LEVELS):
            return self.term()
        if k == 2 and self.take("not"):
            return ("not", self.level(k))
        left = self.level(k + 1)
        while sign := self.take(*self.LEVELS[k]):
            left = (sign, left, self.level(k + 1))
        return left

    def term(self) -> tuple:
        if self.take("("):
            tree = self.level(0)
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif not self.symbols or self.symbols[0][0] == 2:
            raise TemplateError("a value is missing")
        else:
            kind, text = self.symbols.pop(0)
            tree = ("value", text[1:-1]) if kind == 1 else ("name", text)
        while sign := self.take(".", "|"):
            kind, name = self.symbols.pop(0) if self.symbols else (0, "")
            if kind != 3 or sign == "|" and name not in FILTERS:
                raise TemplateError(f"unknown {'filter' if sign == '|' else 'field'} {name!r}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree


def evaluator(tree: tuple) -> Callable[[dict[str, Any]], Any]:
    """A closure that gives an expression's value for given variables."""
    kind, *args = tree
    if kind == "value":
        return lambda env, v=args[0]: v
    if kind == "name":
        return lambda env, n=args[0]: env.get(n)
    x = evaluator(args[0])
    if kind == "field":
        return lambda env, n=args[1]: v.get(n) if isinstance(v := x(env), dict) else None
    if kind == "filter":
        return lambda env, f=FILTERS[args[1]]: f(_text(x(env)))
    if kind == "not":
        return lambda env: not x(env)
    y = evaluator(args[1])
    return {
        "or": lambda env: x(env) or y(env), "and": lambda env: x(env) and y(env), "==": lambda env: x(env) == y(env), "!=": lambda env: x(env) != y(env),
        "+": lambda env: _text(x(env)) + _text(y(env)),
    }[kind]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(tree: tuple) -> tuple:
    """The same expression with its constant parts computed."""
    kind, *args = tree
    if kind in ("value", "name"):
        return tree
    folded = (kind, *(fold(a) if isinstance(a, tuple) else a for a in args))
    parts = [a for a in folded[1:] if isinstance(a, tuple)]
    return ("value", evaluator(folded)({})) if all(p[0] == "value" for p in parts) else folded


def _parse(template: str) -> list[tuple]:
    """The template's syntax tree: ("text", s), ("put", x), ("for", name, x, body),
    ("if", [(x, body)...]) and ("generation", body)."""
    stack: list[tuple[str, list, Any]] = [("", [], None)]
    at = 0
    for m in TAG.finditer(template):
        stack[-1][1].append(("text", template[at : m.start()]))
        at = m.end()
        if m[1] is not None:
            stack[-1][1].append(("put", _Expression(m[1]).tree))
            continue
        word, _, rest = m[2].partition(" ")
        if word == "for" and (loop := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)):
            stack.append(("for", [], (loop[1], _Expression(loop[2]).tree)))
        elif word == "if":
            stack.append(("if", [], [(_Expression(rest).tree, [])]))
            stack[-1] = ("if", stack[-1][2][-1][1], stack[-1][2])
        elif word in ("elif", "else") and stack[-1][0] == "if":
            cases = stack[-1][2]
            cases.append((_Expression(rest).tree if word == "elif" else ("value", True), []))
            stack[-1] = ("if", cases[-1][1], cases)
        elif word == "generation":
            stack.append(("generation", [], None))
        elif word == f"end{stack[-1][0]}" and len(stack) > 1:
            kind, body, extra = stack.pop()
            stack[-1][1].append(("for", *extra, body) if kind == "for" else ("if", extra) if kind == "if" else ("generation", body))
        else:
            raise TemplateError(f"unexpected tag {m[2]!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]!r} is not closed")
    stack[0][1].append(("text", template[at:]))
    return stack[0][1]


def compile_template(template: str, controls: tuple[str, ...] = CONTROLS) -> Render:
    """A function from variables to pieces of output; a piece is a string and whether it lies
    inside ``{% generation %}``."""
    escape = escaper(controls)

    def body_of(nodes: list[tuple], trained: bool) -> Render:
        steps: list[Render | str] = []
        for kind, *args in nodes:
            if kind == "put" and args[0][0] == "value":
                kind, args = "text", [escape(_text(args[0][1]))]
            if kind == "text":
                if steps and isinstance(steps[-1], str):
                    steps[-1] += args[0]
                elif args[0]:
                    steps.append(args[0])
            elif kind == "put":
                steps.append(lambda env, x=evaluator(args[0]): iter([(escape(_text(x(env))), trained)]))
            elif kind == "generation":
                steps.append(body_of(args[0], True))
            elif kind == "for":
                steps.append(loop_of(args[0], evaluator(args[1]), body_of(args[2], trained)))
            else:
                steps.append(choice_of([(evaluator(x), body_of(b, trained)) for x, b in args[0] if x != ("value", False)]))

        def render(env: dict[str, Any]) -> Iterator[Piece]:
            for step in steps:
                if isinstance(step, str):
                    yield step, trained
                else:
                    yield from step(env)

        return render

    def loop_of(name: str, values: Callable, body: Render) -> Render:
        def render(env: dict[str, Any]) -> Iterator[Piece]:
            for value in values(env) or ():
                yield from body({**env, name: value})

        return render

    def choice_of(cases: list[tuple[Callable, Render]]) -> Render:
        def render(env: dict[str, Any]) -> Iterator[Piece]:
            for test, body in cases:
                if test(env):
                    return body(env)
            return iter(())

        return render

    return body_of(_parse(template), False)


def format_conversations(turns: DataFrame, template: str = CHAT, controls: tuple[str, ...] = CONTROLS, part_chars: int = PART_CHARS) -> DataFrame:
    """``(conv_id, part, formatted, trained)`` for rows ``(conv_id, turn, role, text)``.

    A conversation's turns are ordered by ``turn``, nulls first, and ties by role and text; a
    null role or text is empty, and repeated rows are turns of their own. The formatted text
    comes in parts of about ``part_chars`` characters, numbered from 0 and in order; nearly
    every conversation has one. ``trained`` lists the spans under the loss mask in a part.
    An empty table gives no rows; other columns are ignored."""

    def cut(conv_id: int | None, pieces: Iterator[Piece]) -> Iterator[tuple]:
        part, texts, spans, size = 0, [], [], 0
        for text, trained in pieces:
            if size and size + len(text) > part_chars:
                yield conv_id, part, "".join(texts), spans
                part, texts, spans, size = part + 1, [], [], 0
            texts.append(text)
            if trained:
                spans.append({"start": size, "end": size + len(text)})
            size += len(text)
        yield conv_id, part, "".join(texts), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        ready, size = [], 0
        for conv_id, own in groupby(rows, lambda r: r[0]):
            for row in cut(conv_id, render({"turns": ({"role": r[1], "text": r[2]} for r in own)})):
                ready.append(row)
                size += len(row[2])
                if size > 4 * PART_CHARS:
                    yield _batch(ready)
                    ready, size = [], 0
        yield _batch(ready)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kinds = (("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("trained", pa.list_(span)))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(kinds)], names=[n for n, _ in kinds])

    ordered = (
        turns.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, part int, formatted string, trained array<struct<start:bigint,end:bigint>>")


MARK = re.compile(r"(<\|im_start\|>|<\|im_sep\|>|<\|im_end\|>)")


def read_back(formatted: DataFrame) -> DataFrame:
    """What conversations formatted with :data:`CHAT` say, from their text alone: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (of role, newline, text and newline of every turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss mask) and
    ``formatted_chars``. The parts of a conversation must follow each other in a partition,
    as :func:`format_conversations` returns them."""
    import hashlib

    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        rows = []
        for conv_id, own in groupby(parts, lambda r: r[0]):
            turns, loss, n, loss_chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, text, trained in own:
                size += len(text)
                for piece in MARK.split(text):
                    if piece == "<|im_start|>":
                        n += 1
                    elif piece in ("<|im_sep|>", "<|im_end|>"):
                        turns.update(b"\n")
                    else:
                        turns.update(unescape(piece).encode())
                for span in trained:
                    said = unescape(text[span["start"] : span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
            rows.append((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), size))
            if len(rows) == 10_000:
                yield batch(rows)
                rows = []
        yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string() if "sha" in c else pa.int64()) for i, c in enumerate(names)], names=list(names))

    return formatted.mapInArrow(run, ", ".join(f"{c} {'string' if 'sha' in c else 'bigint'}" for c in names))
