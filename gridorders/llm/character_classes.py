"""Character class expansion, so that split patterns behave identically on every machine.

Regex engines use different Unicode versions, so they can disagree on whether a recently added
character is a letter. Each class is therefore resolved once with the tokenizer library's engine,
and the executors receive a pattern with explicit code point ranges.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache

import numpy as np

# Given a class such as \p{L} and a text, returns the characters of the text that are in the class.
type Engine = Callable[[str, str], str]

_SURROGATES = slice(0xD800, 0xE000)
_CLASS = re.compile(r"\\[pP]\{[^}]+\}|\\[dDsSwW]")
_ELEMENT = re.compile(rf"{_CLASS.pattern}|\\.|.", re.DOTALL)


@cache
def _class_ranges(name: str, engine: Engine) -> str:
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    matched = engine(
        name[:2].lower() + name[2:], code_points.tobytes().decode("utf-32-le")
    )
    is_member = np.zeros(sys.maxunicode + 1, bool)
    is_member[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = True
    bounds = np.flatnonzero(
        np.diff(is_member ^ name[1].isupper(), prepend=False, append=False)
    )
    return "".join(
        rf"\U{start:08x}-\U{stop - 1:08x}" for start, stop in bounds.reshape(-1, 2)
    )


def expand_character_classes(pattern: str, engine: Engine) -> str:
    """Rewrite `pattern` for Python's `re`, replacing each class with the ranges `engine` matches."""
    expanded, in_brackets = [], False
    for element in _ELEMENT.findall(pattern):
        if _CLASS.fullmatch(element):
            element = (
                _class_ranges(element, engine)
                if in_brackets
                else f"[{_class_ranges(element, engine)}]"
            )
        elif element in ("[", "]"):
            in_brackets = element == "["
        expanded.append(element)
    return "".join(expanded)
