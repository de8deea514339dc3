"""A lexer for assignment syntax common to programming languages and configuration formats.

It recognizes `name = value`, `name: value`, `:=` and `=>`, with quoted or typed names, XML elements,
`#define`, `ENV`, YAML blocks, setters, calls such as `put("name", value)`, entries with a `name` and a
`value` field, and URL passwords. The input language is unknown, so it scans the entire text,
including comments and prose.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.])(?<!\w-)(?P<name>[\w.][\w.-]*+)["']?\]?[ \t]*+
        (?: :[ \t]*+&?[A-Za-z_][\w.\[\]]{{0,40}}+[ \t]++=(?!=) | :[=-] | => | =(?!=) | :(?![:/]) )
    | <(?P<element>{_NAME})>
    | (?:\#define|\bENV)[ \t]++(?P<defined>{_NAME})(?=[ \t])
    | \b(?:[sS]et|[wW]ith)(?P<setter>[A-Z_]\w*+)(?=\()
    | \(["'](?P<argument>{_NAME})["'][ \t]*+,
    | ://[^\s:/@]*+:(?P<url_password>[^\s/@]++)(?=@)""",
    re.VERBOSE,
)
_TERM = re.compile(
    r"""[ \t(]*+(?:[bfruBFRU]{1,2}(?=["']))?(?:
        (?P<fence>"{3}|'{3})(?P<block>(?s:.*?))(?P=fence)
      | "(?P<double>(?:[^"\\\n]++|\\.)*+)"
      | '(?P<single>(?:[^'\\\n]++|\\.)*+)'
      | `(?P<template>[^`\n]*+)`
      | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;<>(){}\[\]:=])++=*+)(?![(\[:])
    )""",
    re.VERBOSE,
)
_YAML_BLOCK = re.compile(
    r"[ \t]*+[|>][+-]?[ \t\r]*+\n(?P<indent>[ \t]++).*+(?:\n(?P=indent).*+)*+"
)
_BLOCK_LINE = re.compile(r"(?P<line>\S[^\r\n]*+)")
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|(?<![\w$])\$([A-Za-z_]\w*+)")
_VARIABLE = re.compile(r"[A-Za-z_]++|[A-Za-z_]++(?:\.[A-Za-z_]++[0-9]*+)++")


class Literal(NamedTuple):
    """A literal text fragment. A `bare` literal is unquoted, so it may also be an identifier."""

    start: int
    value: str
    bare: bool


def parse_assignments(text: str) -> Iterator[tuple[str, list[Literal | str]]]:
    """Yield each assignment target with the literals and identifiers that make up its value, in order."""
    entry_name, block_end = None, 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        name = target[target.lastgroup]
        kind = target.lastgroup
        if kind == "url_password":
            name = "url.password"
            terms = [*_split_interpolations(target)]
        elif target.end() >= block_end and (
            block := _YAML_BLOCK.match(text, target.end())
        ):
            # A nested block is plain text, and rescanning it would take quadratic time.
            block_end = block.end()
            lines = _BLOCK_LINE.finditer(text, block.start("indent"), block_end)
            terms = [term for line in lines for term in _split_interpolations(line)]
        else:
            terms = [
                *_parse_concatenation(
                    text, target.end(), in_call=kind in ("setter", "argument")
                )
            ]
        yield (entry_name if entry_name and name.lower() == "value" else name), terms
        entry_name = (
            _get_term_text(terms[0])
            if name.lower() in ("name", "key") and len(terms) == 1
            else None
        )


def _parse_concatenation(
    text: str, position: int, in_call: bool
) -> Iterator[Literal | str]:
    """Yield the terms of the concatenation starting at `position`. In a call, unquoted terms are identifiers."""
    while term := _TERM.match(text, position):
        is_bare = term.lastgroup == "bare"
        yield from (
            [term["bare"].lstrip("$")]
            if is_bare and in_call
            else _split_interpolations(term)
        )
        operator = _CONCAT_OPERATOR.match(text, term.end())
        if not operator or (is_bare and not operator[0].strip()):
            return
        position = operator.end()


def _get_term_text(term: Literal | str) -> str:
    return term.value if isinstance(term, Literal) else term


def _split_interpolations(term: re.Match) -> Iterator[Literal | str]:
    """Split a term into literals and interpolated identifiers."""
    value = term[term.lastgroup]
    start = term.start(term.lastgroup)
    is_bare = term.lastgroup == "bare"
    if is_bare and _VARIABLE.fullmatch(value):
        yield value
        return
    offset = 0
    for match in _INTERPOLATION.finditer(value):
        if match.start() > offset:
            yield Literal(start + offset, value[offset : match.start()], False)
        yield match[1] or match[2]
        offset = match.end()
    if offset < len(value):
        yield Literal(start + offset, value[offset:], is_bare and not offset)
