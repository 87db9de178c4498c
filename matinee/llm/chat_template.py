"""Chat template grammar, with a parser and a renderer whose output is validated by that parser.

    conversation = begin turn*
    turn         = open(role) text close(role)  |  generic_open role generic_middle text generic_close

A backslash directly after the first character of any control string is an escape, and the parser removes
it. Escaping therefore splits a control string in two, so a tokenizer won't match it either.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Opening and closing markers for the standard roles, and generic markers that delimit any other role and its text.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
GENERIC_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")


class Turn(NamedTuple):
    """A parsed turn. ``[start, stop)`` is the span of its escaped text in the rendered conversation."""

    role: str
    text: str
    start: int
    stop: int


class ChatTemplate:
    """A chat format defined by control strings. Each needs at least two characters, and none may be a prefix of another."""

    def __init__(
        self,
        begin: str = "<s>",
        role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        generic_markers: tuple[str, str, str] = GENERIC_ROLE_MARKERS,
    ):
        self.begin = begin
        self._role_marks = dict(role_markers)
        self._other_marks = generic_markers
        self._role_of = {markers: role for role, markers in role_markers.items()}
        control_strings = sorted(
            {
                begin,
                *generic_markers,
                *(marker for markers in role_markers.values() for marker in markers),
            }
        )
        if min(map(len, control_strings)) < 2 or any(
            b.startswith(a) for a, b in zip(control_strings, control_strings[1:])
        ):
            raise ValueError(f"These control strings are ambiguous: {control_strings}")
        control_pattern = "|".join(map(re.escape, control_strings))
        first_char_pattern = (
            f"[{re.escape(''.join(sorted({string[0] for string in control_strings})))}]"
        )
        self._control = re.compile(f"({control_pattern})")
        self._escape = re.compile(rf"({first_char_pattern})\\")
        # Escape patterns, from least to most aggressive: no escaping, conflicts only, every possible position.
        self._remedies = [
            re.compile(pattern)
            for pattern in (
                "(?!)",
                rf"(?={control_pattern}|{first_char_pattern}\\){first_char_pattern}",
                first_char_pattern,
            )
        ]

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn]]:
        """Render ``(role, text)`` turns and return the text with its parsed turns, verified to match the input."""
        rendered = self.begin + "".join(
            self._render_turn(role, text) for role, text in turns
        )
        parsed = self.parse(rendered)
        if parsed is None or [turn[:2] for turn in parsed] != list(turns):
            raise ValueError("The template's turns run into each other")
        return rendered, parsed

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse a conversation into turns, or return None if it does not match the grammar."""
        parts = self._control.split(rendered)
        if parts[:3] != ["", self.begin, ""]:
            return None
        turns, offset, part_idx = [], len(self.begin), 3
        while part_idx < len(parts):
            if tuple(parts[part_idx : part_idx + 5 : 2]) == self._other_marks:
                role = self.unescape(parts[part_idx + 1])
                text_idx = part_idx + 3
            else:
                role = self._role_of.get(tuple(parts[part_idx : part_idx + 3 : 2]))
                text_idx = part_idx + 1
            if role is None or parts[text_idx + 2]:
                return None
            start = offset + sum(map(len, parts[part_idx:text_idx]))
            turns.append(
                Turn(
                    role,
                    self.unescape(parts[text_idx]),
                    start,
                    start + len(parts[text_idx]),
                )
            )
            offset = turns[-1].stop + len(parts[text_idx + 1])
            part_idx = text_idx + 3
        return turns

    def unescape(self, content: str) -> str:
        """Remove the escape characters from a role or text."""
        return self._escape.sub(r"\1", content)

    def _render_turn(self, role: str, text: str) -> str:
        """Render one turn using the least aggressive escape pattern that round-trips through the parser."""
        for escape_pattern in self._remedies:
            escaped_role, escaped_text = (
                escape_pattern.sub(r"\g<0>\\", value) for value in (role, text)
            )
            if role in self._role_marks:
                opening, closing = self._role_marks[role]
            else:
                role_prefix, role_suffix, closing = self._other_marks
                opening = role_prefix + escaped_role + role_suffix
            rendered = opening + escaped_text + closing
            if [turn[:2] for turn in self.parse(self.begin + rendered) or []] == [
                (role, text)
            ]:
                return rendered
        raise ValueError(f"The template can't express a turn of the role {role!r}")
