"""Format conversations for training, with a loss mask flag on each text segment.

Input is one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. Turns are ordered by
``turn`` with nulls last, then by role and text. A null role or text is treated as empty, duplicate rows
are separate turns, and all rows with a null ``conv_id`` form one conversation. Turns that violate the
template's role order are flagged, never dropped.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    every,
    floor,
    lag,
    lit,
    max_by,
    replace,
    row_number,
    struct,
    when,
)

from tastetrail.llm.columns import text_or_empty

# Initial state of the role state machine. After each turn, the state is that turn's role.
START = None
ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}
TURNS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    ``transitions`` lists the roles that may follow each state, and a complete conversation ends in one of
    ``final_roles``. The loss mask includes the text of ``loss_roles``, plus their end markers if ``loss_on_end``.

    To prevent injection, turn markers and ``reserved`` strings inside a role or text are escaped by inserting
    the ``escape`` character after their first character. Literal escape characters are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: Sequence[str] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self):
        if (
            len(self.escape) != 1
            or not self.role_end
            or self.escape in "".join([*self.controls, self.role_end])
        ):
            raise ValueError(
                "A template needs a role end, and one escape character that no marker holds."
            )
        for control, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(control[offset:]) for offset in range(1, len(control))
            )
            if len(control) < 2 or overlaps or (control != other and control in other):
                raise ValueError(
                    f"Control string {control!r} is too short, or could run into {other!r}."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        allowed = lit(False)
        for source, targets in self.transitions.items():
            allowed |= state.eqNullSafe(lit(source)) & role.isin(*targets)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of structs with ``text`` and ``loss`` fields."""
        is_loss_role = role.isin(*self.loss_roles)
        parts = [
            (
                concat(
                    lit(self.turn_start),
                    self._escaped(role, self.role_end[0]),
                    lit(self.role_end),
                ),
                False,
            ),
            (self._escaped(text), is_loss_role),
            (self.turn_end, is_loss_role & lit(self.loss_on_end)),
            (self.separator, False),
        ]
        return array(
            *[
                struct(lit(part).alias("text"), lit(loss).alias("loss"))
                for part, loss in parts
            ]
        )

    def unescape(self, text: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse ``(role, text)`` pairs from formatted text, which may be chunked at arbitrary boundaries."""
        start, role_end, escape = map(
            re.escape, (self.turn_start, self.role_end, self.escape)
        )
        header_pattern = re.compile(
            f"(?s){start}((?:{escape}.|[^{escape}])*?){role_end}"
        )
        remainder = ""
        for chunk in chunks:
            *turns, remainder = (remainder + chunk).split(
                self.turn_end + self.separator
            )
            for turn in turns:
                if not (match := header_pattern.match(turn)):
                    raise ValueError(f"A turn lacks its header: {turn[:80]!r}")
                yield self.unescape(match[1]), self.unescape(turn[match.end() :])
        if remainder:
            raise ValueError(f"The last turn has no end: {remainder[:80]!r}")

    def _escaped(self, text: Column, extra_chars: str = "") -> Column:
        replacements = [
            (char, self.escape + char) for char in self.escape + extra_chars
        ]
        replacements += [
            (control, control[0] + self.escape + control[1:])
            for control in self.controls
        ]
        for raw, escaped in replacements:
            text = replace(text, lit(raw), lit(escaped))
        return text


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per turn: ``conv_id``, zero-based ``position``, ``role``, ``allowed`` and ``segments``.

    ``allowed`` marks valid role transitions. Concatenating the segments in order gives the conversation's
    text. Turns are chunked by turn number and each chunk is validated separately, starting from the
    previous chunk's final state, so no task needs a whole conversation.
    """
    turn = col("turn").cast("bigint")
    chunked_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        struct(turn.isNull(), floor(turn / turns_per_stretch)).alias("stretch"),
        turn.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keys = ["conversation", "stretch"]
    stats_df = chunked_df.groupBy(keys).agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("conversation").orderBy("stretch")
    entry_states_df = stats_df.select(
        *keys,
        lag("last.role").over(conversation_window).alias("entry_state"),
        (F.sum("turns").over(conversation_window) - col("turns")).alias("turns_before"),
    )
    chunk_window = Window.partitionBy(keys).orderBy("turn", "role", "text")
    role = col("role")
    return chunked_df.join(entry_states_df, keys).select(
        "conversation.conv_id",
        (col("turns_before") + row_number().over(chunk_window) - 1).alias("position"),
        role,
        template.allows(
            coalesce(lag(role).over(chunk_window), "entry_state"), role
        ).alias("allowed"),
        template.segments(role, col("text")).alias("segments"),
    )


def validate(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``n_turns``, ``valid``, ``first_violation`` and ``complete`` for each conversation."""
    return formatted_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        every("allowed").alias("valid"),
        F.min(when(~col("allowed"), col("position"))).alias("first_violation"),
        max_by("role", "position").isin(*template.final_roles).alias("complete"),
    )
