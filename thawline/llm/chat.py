"""Chat formatting from a declarative template, with role order validated by a finite-state machine.

The state is the role of the previous turn. A long conversation can therefore be split into chunks
that are validated and rendered in parallel, each starting from the final state of the previous chunk.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    lag,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from thawline.llm.documents import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format, the roles included in the training loss, and the allowed role transitions.

    A turn is rendered as `opening`, role, `separator`, text, `closing` and `between`. Within roles and
    texts, `escape` is doubled and is inserted after the first character of every marker and every
    `reserved` string, so the escaped text contains no control strings and the original can be restored.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    between: str = "\n"
    escape: str = "\\"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape is one character; control strings have at least two, and not the escape"
            )
        for marker in (self.separator, self.closing):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could be taken for its start"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which must not appear inside a role or a text."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escaped(self, text: Column) -> Column:
        """Return the text with control strings and the escape character escaped."""
        patterns = (
            f"(?<={_escape_regex(control[0])})(?={_escape_regex(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(
            text,
            "|".join([f"(?={_escape_regex(self.escape)})", *patterns]),
            "\\" + self.escape,
        )

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by `escaped`."""
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, or a chunk of one, and yield (role, text) for each turn."""
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing + self.between)
        )
        for turn in re.finditer(
            f"{opening}(.*?){separator}(.*?){closing}", formatted, re.DOTALL
        ):
            yield self.unescape(turn[1]), self.unescape(turn[2])


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_chunk: int = 256,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) into chunks of at most `turns_per_chunk` turns.

    Returns one row per chunk: `conv_id`; `first_turn`, the chunk's zero-based offset in its conversation;
    `n_turns`; `segments`, an array of (text, loss); `text`, the concatenated segments; `misplaced`, the
    positions of turns with an invalid role transition; and `complete`, which is null except on a
    conversation's last chunk, where it indicates whether the final role is in `last_roles`.

    No rows are dropped: after an invalid transition, validation continues from that turn's role. Turns are
    ordered by number (nulls last), then by role and text; duplicate rows are preserved. A null role or text
    is treated as empty, and rows with a null `conv_id` form one conversation. Texts are never truncated,
    and empty input returns no rows.
    """
    block = coalesce(floor(col("turn") / turns_per_chunk), lit(2**63 - 1))
    key = struct("conv_id", block.alias("block"))
    keyed_turns = turns.select(
        key.alias("key"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    block_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    with_state = keyed_turns.withColumns(
        {
            "number": row_number().over(block_window) - 1,
            "state": lag("role").over(block_window),
        }
    )
    with_state = with_state.join(
        _compute_block_start_states(keyed_turns), "key"
    ).withColumn("place", col("turns_before") + col("number"))
    role, position = col("role"), col("place")
    is_valid = _is_valid_transition(template, coalesce("state", "entry_state"), role)
    chunks = with_state.groupBy("key", floor(col("number") / turns_per_chunk)).agg(
        F.min(position).alias("first_turn"),
        count("*").alias("n_turns"),
        sort_array(
            collect_list(struct(position, _build_segments(template).alias("segments")))
        ).alias("rendered"),
        sort_array(collect_list(when(~is_valid, position))).alias("misplaced"),
        F.max(
            when(position == col("all_turns") - 1, role.isin(*template.last_roles))
        ).alias("complete"),
    )
    segments = flatten("rendered.segments")
    text = array_join(segments["text"], "")
    return chunks.select(
        "key.conv_id",
        "first_turn",
        "n_turns",
        segments.alias("segments"),
        text.alias("text"),
        "misplaced",
        "complete",
    )


def _compute_block_start_states(keyed_turns: DataFrame) -> DataFrame:
    """Compute the start state and number of preceding turns for each block, without reading the text column."""
    blocks = keyed_turns.groupBy("key").agg(
        count("*").alias("n"), F.max(struct("turn", "role"))["role"].alias("exit")
    )
    conversation_window = Window.partitionBy("key.conv_id")
    ordered_window = conversation_window.orderBy("key.block")
    return blocks.select(
        "key",
        lag("exit").over(ordered_window).alias("entry_state"),
        (F.sum("n").over(ordered_window) - col("n")).alias("turns_before"),
        F.sum("n").over(conversation_window).alias("all_turns"),
    )


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    """Check whether the template allows `role` to follow `state`. The state is null before the first turn."""
    is_valid = when(state.isNull(), role.isin(*template.first_roles))
    for previous_role, next_roles in template.next_roles.items():
        is_valid = is_valid.when(state == previous_role, role.isin(*next_roles))
    return is_valid.otherwise(False)


def _build_segments(template: ChatTemplate) -> Column:
    include_in_loss = col("role").isin(*template.learned_roles)
    parts = [
        (
            concat(
                lit(template.opening),
                template.escaped(col("role")),
                lit(template.separator),
            ),
            lit(False),
        ),
        (template.escaped(col("text")), include_in_loss),
        (lit(template.closing), include_in_loss & lit(template.learn_closing)),
        (lit(template.between), lit(False)),
    ]
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches `text` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
