"""Formatting conversations for training, one example per assistant turn, with built-in functions.

An example is the conversation up to and including one reply, and only that reply is trained on. A
conversation is rendered once, and its examples are cut from that text as prefixes after the last
shuffle, so what is shuffled does not grow with the square of its length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from foldwise.llm.text import null_to_empty

# A conversation with more examples than this is spread over several tasks.
EXAMPLES_PER_TASK = 64
_ESCAPE_OPEN = "&#"


def _escape_char(character: str) -> str:
    return f"{_ESCAPE_OPEN}{ord(character)};"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``role_open``, the role, ``role_close``, a line feed, the text, ``turn_end``.

    Within roles and texts, these marks and the ``reserved`` strings have their first character
    replaced by a numeric character reference: ``</s>`` becomes ``&#60;/s>``. So has ``&#`` itself,
    which makes the escaping reversible.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        for control in self._controls:
            if (
                not control
                or control[0].isdigit()
                or set(control) & set(f"{_ESCAPE_OPEN};")
            ):
                raise ValueError(f"{control!r} cannot be told from an escape")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.role_open, self.role_close, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        for control in (_ESCAPE_OPEN, *self._controls):
            text = replace(
                text, lit(control), lit(_escape_char(control[0]) + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        for character in dict.fromkeys(
            control[0] for control in (*self._controls, _ESCAPE_OPEN)
        ):
            text = replace(text, lit(_escape_char(character)), lit(character))
        return text

    def header(self, role: Column) -> Column:
        """What goes before the text of a turn."""
        return concat(
            lit(self.role_open), self.escape(role), lit(f"{self.role_close}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text as an array of ``role, text``, unescaped."""
        divider = f"{self.role_close}\n"

        def turn(piece: Column) -> Column:
            head = substring_index(piece, divider, 1)
            role = substr(head, lit(len(self.role_open) + 1))
            text = substr(piece, length(head) + (len(divider) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pieces = split(formatted, rf"\Q{self.turn_end}\E")
        return transform(array_remove(pieces, ""), turn)


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Per conversation: its ``whole`` text, and for each reply where it starts and ends in that."""
    said = (null_to_empty(name).alias(name) for name in ("role", "text"))
    plain = turns.select("conv_id", "turn", *said)
    order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = plain.withColumn("n_turns", row_number().over(order).cast("long"))
    parts = numbered.withColumns(
        {"header": template.header(col("role")), "body": template.escape(col("text"))}
    )
    size = length("header") + length("body") + len(template.turn_end)
    placed = parts.withColumn(
        "end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    piece = concat("header", "body", lit(template.turn_end)).alias("piece")
    loss_end = col("end") - len(template.turn_end)
    reply = _build_example_struct(
        col("n_turns"), col("end"), loss_end - length("body"), loss_end
    )
    replies = collect_list(when(col("role") == trained_role, reply))
    pieces = sort_array(collect_list(struct("n_turns", piece)))["piece"]
    return placed.groupBy("conv_id").agg(
        concat_ws("", pieces).alias("whole"),
        F.max("n_turns").alias("all_turns"),
        sort_array(replies).alias("examples"),
    )


def _build_example_struct(*fields: Column) -> Column:
    names = ("n_turns", "end", "loss_start", "loss_end")
    return struct(
        *(field.cast("long").alias(name) for field, name in zip(fields, names))
    )


def _with_final_example(conversations: DataFrame) -> DataFrame:
    examples = col("examples")
    size = length("whole")
    ends_in_reply = array_contains(examples["n_turns"], col("all_turns"))
    closed = array_append(
        examples, _build_example_struct(col("all_turns"), size, size, size)
    )
    return conversations.withColumn(
        "examples", when(ends_in_reply, examples).otherwise(closed)
    )


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    """Deal the examples of long conversations to several tasks; the others stay where they are."""
    is_long = F.size("examples") > EXAMPLES_PER_TASK
    firsts = sequence(lit(1), F.size("examples"), lit(EXAMPLES_PER_TASK))
    parts = conversations.filter(is_long).withColumn("first", explode(firsts))
    parts = parts.withColumn(
        "examples", F.slice("examples", "first", EXAMPLES_PER_TASK)
    )
    tasks = conversations.sparkSession.sparkContext.defaultParallelism
    dealt = parts.repartition(tasks, "conv_id", "first").drop("first")
    return conversations.filter(~is_long).unionByName(dealt)


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Turn ``conv_id, turn, role, text`` into one example per turn of ``trained_role``.

    The result has ``conv_id, n_turns, is_whole, text, loss_start, loss_end``. The loss mask covers
    the code points of ``text`` from ``loss_start`` up to ``loss_end``, counted from 0: the last
    reply, without marks. ``is_whole`` tells that no turn follows. Turns after the last reply are in
    no example, unless ``keep_unanswered`` adds one with an empty mask.

    Turns are ordered by ``turn`` with null last, and ties by role and text. A null role or text is
    empty, a repeated row is a turn of its own, and rows without ``conv_id`` are one conversation.
    Other columns are ignored. A conversation's last example holds all of it, so a conversation must
    fit into one value.
    """
    conversations = _render_conversations(turns, template, trained_role)
    if keep_unanswered:
        conversations = _with_final_example(conversations)
    examples = _repartition_long_conversations(conversations).select(
        "conv_id", "whole", "all_turns", inline("examples")
    )
    return examples.select(
        "conv_id",
        "n_turns",
        (col("n_turns") == col("all_turns")).alias("is_whole"),
        left("whole", col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """What lies under the loss mask of an example, unescaped."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substr("text", start + 1, end - start))
