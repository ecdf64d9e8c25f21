"""A chat template that validates its output by parsing it against the following grammar.

    conversation = turn*
    turn         = START role "\\n" text END "\\n"

Role and text must not contain control strings. Both use numeric character references such as
``&#60;`` where needed to escape an ampersand, a newline, or a control string's first character.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the code point offsets of its escaped text."""

    role: str
    text: str
    start: int
    end: int


class MalformedChat(ValueError):
    """Raised when text does not match the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other ``reserved`` strings that must not appear unescaped in content."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Render one turn with the least escaping needed for its role and text to round-trip."""
        for role_pattern, text_pattern in self._escalations:
            rendered = f"{self.start}{_escape(role, role_pattern)}\n{_escape(text, text_pattern)}{self.end}\n"
            try:
                parsed_turns = self.parse(rendered)
            except MalformedChat:
                continue
            if [turn[:2] for turn in parsed_turns] == [(role, text)]:
                return rendered, parsed_turns[0]
        raise MalformedChat("the template's markers clash with its escapes")

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text into turns, left to right without backtracking."""
        turns, offset = [], 0
        while offset < len(formatted):
            role_start = offset + len(self.start)
            end = formatted.find(self.end, role_start)
            role_end = formatted.find("\n", role_start, max(end, 0))
            has_start = formatted.startswith(self.start, offset)
            offset = end + len(self.end) + 1
            has_end = role_end >= 0 and formatted[offset - 1 : offset] == "\n"
            if (
                not has_start
                or not has_end
                or self._control.search(formatted, role_start, end)
            ):
                raise MalformedChat(
                    f"no turn starts at character {role_start - len(self.start)}"
                )
            role = formatted[role_start:role_end]
            text = formatted[role_end + 1 : end]
            turns.append(
                Turn(self.unescape(role), self.unescape(text), role_end + 1, end)
            )
        return turns

    def unescape(self, escaped: str) -> str:
        return self._reference.sub(lambda match: chr(int(match[1])), escaped)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, (self.start, self.end, *self.reserved)))
        )

    @cached_property
    def _escapable(self) -> str:
        return "&\n" + "".join(
            marker[0] for marker in (self.start, self.end, *self.reserved)
        )

    @cached_property
    def _reference(self) -> re.Pattern:
        return re.compile(
            f"&#({'|'.join(str(ord(character)) for character in self._escapable)});"
        )

    @cached_property
    def _escalations(self) -> list[tuple[re.Pattern | None, re.Pattern | None]]:
        """The (role, text) escape patterns to try: none, conflicts only, then all escapable characters."""
        conflict_pattern = (
            f"(?={self._control.pattern}|{self._reference.pattern})(?s:.)"
        )
        escapable_pattern = re.compile(f"[{re.escape(self._escapable)}]")
        return [
            (None, None),
            (re.compile(f"{conflict_pattern}|\n"), re.compile(conflict_pattern)),
            (escapable_pattern, escapable_pattern),
        ]


def _escape(content: str, pattern: re.Pattern | None) -> str:
    return (
        pattern.sub(lambda match: f"&#{ord(match[0])};", content)
        if pattern
        else content
    )
