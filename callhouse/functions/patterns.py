"""Java regular expressions built from the scoring rules.

Java tries every alternative of a pattern at every position in the text, which dominates the cost
of scoring. Each regex therefore starts with a lookahead for the possible leading characters of a
match. This rejects most positions early and never changes the result.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from itertools import groupby

import regex

# Unicode whitespace and the four ASCII separator controls. Java checks individual Latin-1 members
# of a character class with one table lookup, but needs a separate call per range or property.
_LATIN_SPACES = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x20\x85\xa0"
WHITE_SPACE = rf"[{_LATIN_SPACES}\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_MAYBE_SPACE = rf"{_LATIN_SPACES}\u1680-\u3000"

TOKEN_CHAR = r"[\p{L}\p{N}_]"
SEPARATOR = r"[^\p{L}\p{N}_]"
NEVER_MATCH = "(?!)"

# A prefix of literal words and alternations, then `.*`, then a suffix with no top-level alternation.
_OPEN_ENDED_PATTERN = re.compile(
    r"((?:[\w' ?]|\([\w' ?|]*\))+)\.\*(?:[^()|\\\[]|\([^()\\\[]*\))*"
)
_WILDCARD_MARKER = "\0"


def build_phrase_regex(patterns: Sequence[str]) -> str:
    """Build a regex for the leftmost match of any of `patterns`, which follow `Rules` conventions."""
    if not patterns:
        return NEVER_MATCH
    alternation = "|".join(patterns)
    return f"(?d){_build_prefix_lookahead(_extract_prefixes(alternation))}(?:{alternation.replace(' ', f'{WHITE_SPACE}+')})"


def build_phrase_regex_re2(patterns: Sequence[str]) -> str:
    """Build the Arrow (RE2) form of `build_phrase_regex`. RE2 scans once and needs no lookahead."""
    whitespace = re.sub(r"\\u(....)", r"\\x{\1}", WHITE_SPACE)
    alternation = re.sub(r"\((?!\?)", "(?:", "|".join(patterns))
    return alternation.replace(" ", f"{whitespace}+")


def opening_of(pattern: str) -> str | None:
    """Return the prefix of an open-ended pattern (`yes` in `yes.*book`), or None for any other."""
    match = _OPEN_ENDED_PATTERN.fullmatch(pattern)
    return match[1] if match else None


def build_linear_time_regex(pattern: str) -> str:
    """Build a linear-time regex that captures an open-ended pattern's leftmost match as group 1.

    For `yes.*book`, if no `book` follows the first `yes` on a line, none follows a later one. Later
    prefixes are only tried if they may overlap the first or extend into the next line.
    """
    prefix = opening_of(pattern)
    inline_space = rf"[{WHITE_SPACE}&&[^\n]]*+"
    lookahead = re.sub(r"\((?!\?)", "(?:", f"(?={build_phrase_regex([prefix])})")
    prefix_span = f"(?:.{inline_space}){{0,{len(prefix)}}}"
    candidate_starts = (
        rf"^(?>.*?{lookahead}){prefix_span}?|{lookahead}(?={prefix_span}+\n)"
    )
    return f"(?dm)(?:{candidate_starts})({build_phrase_regex([pattern])})"


def build_word_regex(words: Collection[str]) -> str:
    """Build a regex that matches any of the literal `words` followed by a token boundary."""
    if not words:
        return NEVER_MATCH
    branches = "|".join(
        re.escape(initial)
        + "(?:"
        + "|".join(re.escape(word[1:]) for word in group)
        + ")"
        for initial, group in groupby(sorted(words), key=lambda word: word[0])
    )
    return f"{_build_prefix_lookahead(words)}(?:{branches})(?!{TOKEN_CHAR})"


def _build_prefix_lookahead(prefixes: Iterable[str]) -> str:
    """Build a lookahead that accepts all `prefixes`, limited to the length of the shortest."""
    char_classes = (
        "".join(map(re.escape, sorted(set(chars) - {" "})))
        + (_MAYBE_SPACE if " " in chars else "")
        for chars in zip(*prefixes)
    )
    return "(?=" + "".join(f"[{char_class}]" for char_class in char_classes) + ")"


def _extract_prefixes(alternation: str) -> list[str]:
    """Return the literal prefixes, up to three characters long, that a match can start with."""
    prefixes = [""]
    if "\\" in alternation or "[" in alternation or "(?" in alternation:
        return prefixes
    pattern = regex.compile(alternation.replace(" ", " +"))
    for _ in range(3):
        candidates = (
            prefix + char
            for prefix in prefixes
            for char in {*alternation, _WILDCARD_MARKER}
        )
        extended = [
            prefix for prefix in candidates if pattern.match(prefix, partial=True)
        ]
        if any(_WILDCARD_MARKER in prefix for prefix in extended):
            break
        prefixes = extended
    return prefixes
