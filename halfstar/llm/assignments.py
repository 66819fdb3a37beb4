"""Lexer that extracts assignments (names and their operands) from source code and config files.

One lexer covers the syntax shared by most languages and formats; see `_TARGET_PATTERNS`. Values
may be concatenated, span multiple lines, be a YAML block scalar, be wrapped in a string type, or be
the default of a lookup. A line containing only one unquoted key-value pair is a *setting*, whose
value extends to the end of the line, including punctuation. Each list item is a separate value.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# Text that does not match contains no assignment. Also compatible with Arrow's regex engine.
ASSIGNMENT_PREFILTER_PATTERN = r"""[:=]|</|<-|--\w|[({][\s\v]*["']|#define|ENV|setenv"""

# Unquoted operand kinds. VARIABLE is always a reference to a constant. WORD and BARE are references
# if a constant of that name exists. Otherwise WORD is ignored, as it may be prose or an unknown
# variable, and BARE is treated as a literal.
VARIABLE, WORD, BARE = "variable", "word", "bare"
QUOTED_KINDS = ("lines", "block", "string")

# The items of the list `a` are assigned to the name `a[]`.
ITEM_SUFFIX = "[]"

_FLAGS = re.VERBOSE | re.ASCII | re.MULTILINE
_STRING_PREFIX = r"(?: (?i:[bfru]{1,2}) | u8 | [@LN] )?"
_TYPE_ANNOTATION = (
    r"&?(?:'static[ ])? [A-Za-z_][\w.<>\[\]]*+ \?? (?: [ ]\|[ ] [\w.]++ )*+"
)
_UNQUOTED_TEXT = r"""[^\s"'`,;&?<>(){}\[\]]++"""

# Asserts that a string literal follows, rather than the quoted key of the next pair.
_STRING_LOOKAHEAD = (
    rf"""(?= {_STRING_PREFIX} ["'`] ) (?! ["'] [\w.-]++ ["'] [ \t]*+ [:=] | ``` )"""
)

# Assignment target patterns, keyed by the group that captures the name. Each matches up to the
# start of the value.
_TARGET_PATTERNS = {
    # <name>a</name> <value>
    "property": r"<name> (?P<property> [\w.-]++ ) </name> \s*+ <value>",
    # <a>
    "tag": r"<(?P<tag> [A-Za-z_][\w.-]*+ )> (?=[^<>\s]++</)",
    # key="a" value=
    "entry": r"""
        \b (?i:name|key) ["']? [ \t]*+ [:=] [ \t]*+ ["']? (?P<entry> [\w.-]++ ) ["']? ,? \s*+
        ["']? (?i:value) ["']? [ \t]*+ [:=] [ \t]*+""",
    # setProperty("a",
    "argument": r"""
        \b (?i: define | put | putenv | set\w*+ | add_?header | getenv | environ\.get )
        \( \s*+ ["'] (?P<argument> [\w.-]++ ) ["'] \s*+ , \s*+""",
    # a.append(
    "collection": rf"\b (?P<collection> \w++ ) \. (?i: append | add | push ) \( {_STRING_LOOKAHEAD}",
    # var a string =
    "declared": r"""
        \b (?i: var | const | dim | declare ) [ \t]++ @? (?P<declared> \w++ ) [ \t]++
        (?i: (?:as[ ])? (?: string | \[\]byte | text | n?varchar2? (?:\(\w++\))? ) )
        [ \t]*+ :?= [ \t]*+""",
    # std::string a{
    "constructed": rf"\b w?string [ \t]++ (?P<constructed> \w++ ) [ ]? [({{] {_STRING_LOOKAHEAD}",
    # #define a
    "directive": r"""
        (?<!\S) (?: \#define | ENV | setenv ) [ \t]++ (?P<directive> \w++ ) [ \t]++ (?![:=])""",
    # tool --a
    "option": r"(?<=\S[ ]) -- (?P<option> [a-z][\w-]*+ ) [ ] (?![-:=\s])",
    # scheme://user:
    "login": r"(?<=://) (?P<login> [\w.%+-]*+ ) : (?= [^\s/@]++ @ )",
    # a, b =
    "names": r"^ [ \t]*+ (?P<names> [\w.]++ (?: ,[ ] [\w.]++ )++ ) [ ] :?= [ ]",
    # a =, "a":, a[32] =, settings["a"] =, a: str =, 'a' =>
    "name": rf"""
        (?<![\w.-]) (?P<name> [\w.-]++ )
        (?: \[ (?: \d*+ | (?>\w*?(?i:len|size|max))\w*+ ) \] | ["']?\]? ) [ \t]*+
        (?: : [ \t]*+ (?: {_TYPE_ANNOTATION} [ \t]++ (?==) | [A-Za-z_.\[\]]++ (?= =[ ]? {_STRING_LOOKAHEAD} ) ) )?
        (?P<operator> := | => | <- | [+?]= | =(?!=) | :(?![:/]) ) [ \t]*+
        (?P<bracket> \(\s*+ )? (?: (?: Bearer | Basic ) [ ] )?""",
}
_TARGET = re.compile(
    rf"""
    (?: ^ (?P<indent> [ \t]*+ ) (?P<command> (?: export | set | ENV | ARG | - ) [ \t]++ )? )?
    (?: {" | ".join(_TARGET_PATTERNS.values())} )
    (?: \\? \s++ {_STRING_LOOKAHEAD} )?
    """,
    _FLAGS,
)

# Optional prefix to skip before a string value: a type conversion, or a lookup that falls back to it.
_VALUE_PREFIX = re.compile(
    rf"""
    (?: (?:new[ ])? (?: String(?:::from)? | SecretStr | str | bytes | \[\]byte | Buffer\.from ) \(
      | \$?[\w.]++ (?: [(\[] [^()\[\]\n]*+ [)\]] )? [ ] (?: or | \|\| | \?[?:] ) [ ] )
    {_STRING_LOOKAHEAD} |
    """,
    _FLAGS,
)
_OPERAND = re.compile(
    rf"""
      (?P<mark>"?) \$[{{]? (?P<variable> [A-Za-z_][\w.]*+ ) [}}]? (?P=mark)
    | (?<=:[ ]) [|>][+-]? \r?\n (?P<indent> [ ]++ )
      (?P<lines> [^\r\n:]++ (?!:) (?: \r?\n (?P=indent) [^\r\n:]++ (?!:) )*+ )
    | {_STRING_PREFIX} (?: (?P<triple> "{{3}}|'{{3}} ) (?P<block> (?s:.*?) ) (?P=triple)
                  | (?P<quote> ["'`] ) (?P<string> (?:\\.|(?!(?P=quote))[^\\\n])*+ ) (?P=quote) )
    | (?P<bare> {_UNQUOTED_TEXT} (?: [&?] (?! \. | [\w.-]++[:=] ) {_UNQUOTED_TEXT} )*+ )
      (?: (?P<call> [(\[] ) | (?= (?P<chained> [ ]=[ ] ) ) )?
    """,
    _FLAGS,
)
_JOIN_OPERATOR = re.compile(
    rf"""
      [ \t]*+ (?: \+ | \|\| | \.(?=[ \t"'$]) ) [\s\\]*+
    | (?: [ \t]*+ \\\s++ | \s++ \+[ ] | [ \t]++ | (?P<new_line> \s++ ) ) {_STRING_LOOKAHEAD}
    | (?=\$) | :-
    """,
    _FLAGS,
)
_WHITESPACE_OR_COMMENTS = r"(?: \s++ | (?:\#|//) [^\n]*+ )*+"
_LIST_OPENING = re.compile(
    rf"""
      (?: new[ ][\w<>\[\]]++[ ]? | \[\]string | vec! | [&@] )? [\[{{] {_WHITESPACE_OR_COMMENTS}
    | (?: array | c | @ | (?:list|set|array)Of | (?:List|Set)\.of | Arrays\.asList ) \( {_WHITESPACE_OR_COMMENTS}
    """,
    _FLAGS,
)

# Both patterns always match, so the match end gives the scan position. An item is simple (a single
# operand) if the `ended` group matches.
_ITEM_END = re.compile(
    rf"{_WHITESPACE_OR_COMMENTS} (?P<ended> (?P<next>,) {_WHITESPACE_OR_COMMENTS} | (?=[)\]}}]) )?",
    _FLAGS,
)
_YAML_ITEM_END = re.compile(
    r"[ \t]*+ (?:\#[^\n]*+)? (?P<ended> (?P<next> \r?\n [ \t]*+ -[ ]++ ) | (?=\r?$) )?",
    _FLAGS,
)
_SETTING_VALUE = re.compile(
    r"""
    (?P<value> (?![$(\[{<>|]) [^\s"'`]*[^\s"'`,;] (?P<words> (?: [ ] \w[\w!?.-]*+ )*+ ) )
    (?P<closing> [,;]? ) (?= [ \t]*+ \r?$ | [ \t]++ [#\\] )
    """,
    _FLAGS,
)
_ADDITIONAL_PAIR = re.compile(r"[,;&?(][\w.-]{3,}+=[^=] | \$[{(]", _FLAGS)
_EXPRESSION = re.compile(
    r"[A-Za-z_] (?: [\w.] | -> | :: | \?\. )*+ (?: [(\[<] [\w.,=(\[]*+ [)\]>]*+ (?:\.\w++)*+ )++",
    _FLAGS,
)
_LOGIN = re.compile(_TARGET_PATTERNS["login"], _FLAGS)
_NESTED_KEY = re.compile(r"[\w.-]+:")
_LETTERS_ONLY = re.compile(r"(?:[^\W\d]|[.:!-]|->|\?\.|&&|\|\|)+")
_TYPE_DEFINITION = re.compile(
    r"\b(?:class|interface|struct|type|def|function|fn|fun) \w++ ?[({:=<]"
)


class Operand(NamedTuple):
    kind: str
    start: int
    end: int


class Assignment(NamedTuple):
    """An assignment of operands to a name.

    If `gathers` is set, there are no operands and the latest `name[]` item is added to the list.
    """

    name: str
    operands: list[Operand]
    appends: bool = False
    gathers: bool = False


def _operand_from_match(match: re.Match) -> Operand:
    kind = next(
        kind for kind in (VARIABLE, *QUOTED_KINDS, BARE) if match[kind] is not None
    )
    is_word = kind == BARE and _LETTERS_ONLY.fullmatch(match[kind])
    return Operand(WORD if is_word else kind, *match.span(kind))


def _get_target_name(target: re.Match) -> str:
    return next(filter(None, target.group(*_TARGET_PATTERNS)))


def _parse_setting_value(
    target: re.Match, end: int, has_type_defs: bool
) -> Operand | None:
    """Parse the value of a full-line key-value pair; return None if it is code or has more pairs.

    A letters-only value is a literal only if it does not look like a variable name, and only in a
    line such as `NAME=value`, or `name: value` where that cannot be a type annotation.
    """
    text, name = target.string, target["name"]
    match = (
        name
        and target["indent"] is not None
        and _SETTING_VALUE.match(text, target.end(), end)
    )
    if (
        not match
        or target["bracket"]
        or _ADDITIONAL_PAIR.search(value := match["value"])
    ):
        return None
    operator = text[target.end("name") : target.end()]
    is_shell = operator == "=" and (
        name.isupper() or target["command"] or not target["indent"]
    )
    if _EXPRESSION.fullmatch(value) or match["words"] and not is_shell:
        return None
    if _LETTERS_ONLY.fullmatch(value):
        is_yaml = operator == ": " and not name.istitle() and not has_type_defs
        variable_chars = ".:>&|" if name.isupper() and not value.isupper() else "_.:>&|"
        if (
            match["closing"]
            or not (is_shell or is_yaml)
            or set(value) & set(variable_chars)
        ):
            return None
    return Operand(BARE, *match.span("value"))


def _parse_operands(
    target: re.Match, position: int, end: int
) -> tuple[list[Operand], int]:
    """Return the concatenated operands of the value at `position`, and the position to resume at."""
    text = target.string
    operands = []
    resume_at = position
    while match := _OPERAND.match(
        text, _VALUE_PREFIX.match(text, position, end).end(), end
    ):
        if match[BARE] and _NESTED_KEY.fullmatch(match[BARE]):
            break
        if match["call"] or match["chained"]:
            # Rescan the name: it is a call whose arguments may be a key-value pair, or a new target.
            resume_at = position + len(match[BARE].rstrip(f"{ascii_letters}{digits}_."))
            return (
                operands
                + [Operand(WORD, resume_at, match.end())] * bool(match["chained"]),
                resume_at,
            )
        operands.append(_operand_from_match(match))
        concat_op = _JOIN_OPERATOR.match(text, resume_at := match.end(), end)
        if not concat_op or concat_op["new_line"] and not target["bracket"]:
            break
        position = concat_op.end()
    return operands, resume_at


def _parse_list_items(target: re.Match, end: int) -> tuple[list[Operand], int]:
    """Return the leading simple items of the list after `target`, if any, and the scan position.

    Bare parentheses count as a list only if they contain a comma. A mapping has no simple items.
    """
    text = target.string
    position = target.end()
    item_end_pattern = _ITEM_END
    if opening := _LIST_OPENING.match(text, position, end):
        position = opening.end()
    elif target["operator"] == ":" and not target["bracket"]:
        opening = _YAML_ITEM_END.match(text, position, end)
        item_end_pattern = _YAML_ITEM_END
        position = opening.end()
        if not opening["next"]:
            return [], position
    elif not (target["bracket"] or target["collection"]):
        return [], position
    items = []
    while match := _OPERAND.match(text, position, end):
        terminator = item_end_pattern.match(text, match.end(), end)
        position = terminator.end()
        is_simple = terminator["ended"] is not None and not (
            match["call"] or match[0].endswith(":")
        )
        if not is_simple or not (
            items or opening or target["collection"] or terminator["next"]
        ):
            break
        items.append(_operand_from_match(match))
    return items, position


def _expand_list_assignments(
    target: re.Match, items: list[Operand]
) -> Iterator[Assignment]:
    """Yield two assignments per item: one for the item itself and one that adds it to its list.

    Lists often hold identifiers, so single-case, letters-only strings are not treated as literals.
    """
    name = _get_target_name(target)
    extends = bool(target["collection"] or target["operator"] == "+=")
    for index, item in enumerate(items):
        item_text = target.string[item.start : item.end]
        is_identifier = _LETTERS_ONLY.fullmatch(item_text) and (
            item_text.islower() or item_text.isupper()
        )
        operands = [] if is_identifier and item.kind in QUOTED_KINDS else [item]
        yield Assignment(name + ITEM_SUFFIX, operands)
        yield Assignment(name, [], appends=extends or index > 0, gathers=True)


def _parse_login_password(login: re.Match) -> Assignment:
    text, start = login.string, login.end()
    kind = VARIABLE if text[start] == "$" else BARE
    return Assignment(
        f"{login['login']}:password", [Operand(kind, start, text.index("@", start))]
    )


def _parse_statement(
    target: re.Match, end: int, has_type_defs: bool
) -> tuple[list[Assignment], int]:
    """Return the assignments to the name or names in `target`, and the position to resume at."""
    if target["login"] is not None:
        return [_parse_login_password(target)], target.end()
    names = _get_target_name(target)
    appends = target["operator"] == "+="
    if setting := _parse_setting_value(target, end, has_type_defs):
        return [Assignment(names, [setting], appends)], setting.end
    assignments, position = [], target.end()
    for name in names.split(", "):
        operands, position = _parse_operands(target, position, end)
        assignments.append(Assignment(name, operands, appends))
        if not target.string.startswith(", ", position, end):
            break
        position += len(", ")
    return assignments, position


def lex_assignments(
    text: str, start: int = 0, end: int | None = None
) -> Iterator[Assignment]:
    """Yield assignments in order, including those nested in values such as connection strings."""
    end = len(text) if end is None else end
    has_type_defs = bool(_TYPE_DEFINITION.search(text, start, end))
    list_scan_end = start
    while target := _TARGET.search(text, start, end):
        if target["login"] is None and target.end() >= list_scan_end:
            items, list_scan_end = _parse_list_items(target, end)
            if items:
                # Resume inside the list, as its strings and comments may contain key-value pairs.
                yield from _expand_list_assignments(target, items)
                start = target.end()
                continue
        assignments, start = _parse_statement(target, end, has_type_defs)
        for assignment in assignments:
            yield assignment
            for kind, *span in assignment.operands:
                if kind in QUOTED_KINDS:
                    yield from lex_assignments(text, *span)
                else:
                    yield from map(_parse_login_password, _LOGIN.finditer(text, *span))
