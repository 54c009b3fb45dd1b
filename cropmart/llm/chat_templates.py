"""The chat template interface, and a default template whose output can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class Template:
    """A chat template, where ``render`` is a black-box function from turns to text.

    ``escape`` is applied to each role and text before rendering. ``parse`` is the inverse of ``render`` and is only
    required for auditing the output.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[str], str] = str
    unescape: Callable[[str], str] = str
    parse: Callable[[str], list[Turn]] | None = None


# Opening and closing tokens for each standard role. Any other role name is written between [ROLE] and [/ROLE].
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
_CONTROL_TOKEN_PATTERN = re.compile(r"(</?s>|\[/?(?:SYS|INST|REPLY|ROLE)\])")
# Matches the first character of a control token, including one already escaped with backslashes.
_CONTROL_TOKEN_START_PATTERN = r"(<(?=\\*/?s>)|\[(?=\\*/?(?:SYS|INST|REPLY|ROLE)\]))"


def _escape(text: str) -> str:
    return re.sub(_CONTROL_TOKEN_START_PATTERN, r"\1\\", text)


def _unescape(text: str) -> str:
    return re.sub(_CONTROL_TOKEN_START_PATTERN + r"\\", r"\1", text)


def _render(turns: Sequence[Turn]) -> str:
    parts = ["<s>"]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"[ROLE]{role}[/ROLE]",
            "</s>",
        )
        parts += opening, text, closing
    return "".join(parts)


def _parse(formatted: str) -> list[Turn]:
    _, *parts = _CONTROL_TOKEN_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for token, text in zip(parts[::2], parts[1::2], strict=True):
        if token == "[ROLE]":
            custom_role = text
        elif token == "[/ROLE]" or token in _ROLE_BY_OPENING_TOKEN:
            turns.append(Turn(_ROLE_BY_OPENING_TOKEN.get(token, custom_role), text))
    return turns


# Renders ``<s>[INST]Hi[/INST][REPLY]Hello</s>``. Escaping inserts a backslash after a control token's first character.
INSTRUCT_TEMPLATE = Template(_render, _escape, _unescape, _parse)
