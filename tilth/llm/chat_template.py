"""A chat template defined as a grammar, so rendered text can be parsed back into turns.

    conversation = turn*
    turn         = opener body closer  |  name-opener body name-closer body closer

A body cannot contain control tokens. Conflicting characters are escaped as ``\\u{hex}``.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

_ESCAPE_PATTERN = re.compile(r"\\u\{([0-9a-f]{1,5}|10[0-9a-f]{4})\}")


class Turn(NamedTuple):
    """A parsed turn with the character offsets of its body in the rendered text."""

    role: str
    text: str
    start: int
    end: int


class MalformedChatError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class ChatTemplate:
    """Renders and parses conversations using per-role delimiters.

    ``role_delimiters`` maps each known role to its opener and closer. Any other role is written by name using the
    ``named_marks`` delimiters. ``reserved`` lists additional strings that must not appear in a body, such as a
    tokenizer's special tokens.
    """

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]],
        named_marks: tuple[str, str, str],
        reserved: Iterable[str] = (),
    ):
        self._marks = dict(role_delimiters)
        self._named_marks = named_marks
        self._roles = {opener: role for role, (opener, _) in role_delimiters.items()}
        control_tokens = {
            *(token for pair in role_delimiters.values() for token in pair),
            *named_marks,
            *reserved,
        }
        if "" in control_tokens or len({*self._roles, named_marks[0]}) <= len(
            role_delimiters
        ):
            raise ValueError(
                "marks cannot be empty, and every role needs an opener of its own"
            )
        self._control = re.compile(
            "|".join(
                map(
                    re.escape,
                    sorted(control_tokens, key=lambda token: (-len(token), token)),
                )
            )
        )
        # Characters to escape, least aggressive first: the first character of each control token or escape sequence,
        # then every backslash and every character used in a control token.
        self._conflicts = [
            re.compile(
                f"(?={self._control.pattern}|{_ESCAPE_PATTERN.pattern}).", re.DOTALL
            ),
            re.compile(
                "[" + re.escape("".join(sorted({"\\", *"".join(control_tokens)}))) + "]"
            ),
        ]

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn]]:
        """Render (role, text) pairs, verify that they round-trip, and return the text and its parsed turns."""
        rendered = "".join(self._mark(role, text, str) for role, text in turns)
        if (parsed := self._parse_if_same(rendered, turns)) is None:
            rendered = "".join(
                self._escape_until_same(role, text) for role, text in turns
            )
            if (parsed := self._parse_if_same(rendered, turns)) is None:
                raise MalformedChatError(
                    "the template's marks run into one another between turns"
                )
        return rendered, parsed

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        turns, offset = [], 0
        while offset < len(rendered):
            opener = self._control.match(rendered, offset)
            if opener and opener[0] == self._named_marks[0]:
                name_start = opener.end()
                opener = self._expect(self._named_marks[1], rendered, opener.end())
                role = unescape(rendered[name_start : opener.start()])
                expected_closer = self._named_marks[2]
            elif opener and opener[0] in self._roles:
                role = self._roles[opener[0]]
                expected_closer = self._marks[role][1]
            else:
                raise MalformedChatError(f"no turn opens at character {offset}")
            closer = self._expect(expected_closer, rendered, opener.end())
            turns.append(
                Turn(
                    role,
                    unescape(rendered[opener.end() : closer.start()]),
                    opener.end(),
                    closer.start(),
                )
            )
            offset = closer.end()
        return turns

    def _expect(self, delimiter: str, rendered: str, offset: int) -> re.Match:
        match = self._control.search(rendered, offset)
        if not match or match[0] != delimiter:
            raise MalformedChatError(
                f"the next mark after character {offset} is not {delimiter!r}"
            )
        return match

    def _parse_if_same(
        self, rendered: str, turns: Sequence[tuple[str, str]]
    ) -> list[Turn] | None:
        try:
            parsed = self.parse(rendered)
        except MalformedChatError:
            return None
        return (
            parsed
            if [(turn.role, turn.text) for turn in parsed] == list(turns)
            else None
        )

    def _escape_until_same(self, role: str, text: str) -> str:
        for escape in (str, *map(_make_escaper, self._conflicts)):
            rendered = self._mark(role, text, escape)
            if self._parse_if_same(rendered, [(role, text)]):
                return rendered
        raise MalformedChatError(
            "the template's marks collide with the escapes themselves"
        )

    def _mark(self, role: str, text: str, escape: Callable[[str], str]) -> str:
        if role in self._marks:
            return escape(text).join(self._marks[role])
        name_opener, name_closer, closer = self._named_marks
        return name_opener + escape(role) + name_closer + escape(text) + closer


def unescape(body: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), body)


def _make_escaper(conflict: re.Pattern) -> Callable[[str], str]:
    return lambda text: conflict.sub(lambda match: f"\\u{{{ord(match[0]):x}}}", text)


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named_marks=("[ROLE]", "[/ROLE]", "[END]"),
    reserved=["<s>"],
)
