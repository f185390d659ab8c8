"""Chat templates: turn delimiters, and escaping that prevents delimiter injection from message text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start`` + role + ``after_role`` + text + ``end``.

    ``start``, ``end`` and ``reserved`` are model control strings, so they must not appear in message text. They are
    escaped by inserting a backslash after their first character, and backslashes are doubled. Roles are URL-encoded.
    """

    start: str = "<|"
    after_role: str = "|>\n"
    end: str = "</s>\n"
    reserved: tuple[str, ...] = (
        "|>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(
            self.end.startswith(self.end[offset:]) for offset in range(1, len(self.end))
        ):
            raise ValueError(
                "the end mark overlaps itself, so the last characters of a text could begin it"
            )
        if not re.match(r"[^\w%+.*-]", self.after_role):
            raise ValueError("what follows a role must not begin like a role")

    @property
    def controls(self) -> list[str]:
        return [self.start.strip(), self.end.strip(), *self.reserved]

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.controls))
        first_chars = re.escape(
            "".join({control[0]: None for control in self.controls})
        )
        return F.regexp_replace(
            text, rf"(?s)(?=[\\{first_chars}])(?=\\|{control_pattern}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the prefix that precedes a turn's text."""
        return F.concat(F.lit(self.start), F.url_encode(role), F.lit(self.after_role))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with ``role`` and unescaped ``text``."""

        def split_header(turn: Column) -> Column:
            return F.split(turn, re.escape(self.after_role), 2)

        def decode_turn(parts: Column) -> Column:
            role = F.url_decode(F.substr(parts[0], F.lit(len(self.start) + 1)))
            return F.struct(role.alias("role"), self.unescape(parts[1]).alias("text"))

        turns = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.transform(F.transform(turns, split_header), decode_turn)


CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", ("<|endoftext|>",))
