"""Render conversations as training text with a loss mask, and parse that text back. Runs entirely in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    flatten,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
)

from covey.llm.expressions import byte_slice, index_range, let, offsets, span_fields
from covey.llm.reply_trees import select_best_paths, conversation_paths


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, ``separator``, text, ``end``. Loss applies to the ``learner`` role's text.

    The three delimiters and the ``reserved`` strings of other templates are special tokens. Inside a role or text, they
    are reversibly escaped by inserting a backslash after the first character, in addition to any already there.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learner: str = "assistant"

    def __post_init__(self):
        delimiters = (self.start, self.separator, self.end)
        tokens = self._controls()
        reserved_chars = {token[:1] for token in tokens} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved_chars.intersection(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "Control strings must start with a character found nowhere else, and hold no backslash."
            )
        if sum(
            token.startswith(delimiter)
            for delimiter in delimiters
            for token in delimiters
        ) > len(delimiters):
            raise ValueError("No mark of a template may begin with another.")

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in ``text``."""
        return regexp_replace(text, self._after_lead(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Restore the special tokens in ``text``. Inverse of :meth:`escape`."""
        return regexp_replace(text, self._after_lead(r"\\"), "")

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` as ``(text, loss_spans)``. See ``span_fields`` for the span schema."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.start), self.escape(turn["role"]), lit(self.separator)
            )
            return array(header, self.escape(turn["text"]), lit(self.end))

        def build_spans(bounds: Column) -> Column:
            learner_idx = F.filter(
                index_range(size(turns)), lambda i: turns[i]["role"] == self.learner
            )
            return transform(
                learner_idx,
                lambda i: struct(*span_fields(bounds[3 * i + 1], bounds[3 * i + 2])),
            )

        def build_result(parts: Column) -> Column:
            return struct(
                array_join(parts, "").alias("text"),
                let(offsets(parts), build_spans).alias("loss_spans"),
            )

        return let(flatten(transform(turns, render_turn)), build_result)

    def read_turns(self, text: Column) -> Column:
        """Parse rendered ``text`` back into an array of ``(role, text)``."""

        def parse_turn(fields: Column) -> Column:
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.filter(split(text, _quote_regex(self.start)), lambda _, i: i > 0)
        delimiter_pattern = f"{_quote_regex(self.separator)}|{_quote_regex(self.end)}"
        return transform(
            turns, lambda turn: let(split(turn, delimiter_pattern), parse_turn)
        )

    def read_masked(self, text: Column, spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""

        def extract_spans(data: Column) -> Column:
            return transform(
                spans,
                lambda span: self.unescape(
                    byte_slice(data, span["byte_start"], span["byte_end"])
                ),
            )

        return let(text.cast("binary"), extract_spans)

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _after_lead(self, pattern: str) -> str:
        """Build a regex matching ``pattern`` right after the first character of a special token, escaped or not."""
        suffixes: dict[str, list[str]] = {}
        for token in self._controls():
            suffixes.setdefault(token[0], []).append(_quote_regex(token[1:]))
        return "|".join(
            rf"(?<={_quote_regex(first)}){pattern}(?=\\*+(?:{'|'.join(rest)}))"
            for first, rest in suffixes.items()
        )


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), n_paths: int = 1
) -> DataFrame:
    """Render each tree's best paths as ``(tree_id, leaf_id, path_rank, path_score, text, loss_spans)``.

    See ``select_best_paths`` for the input schema and edge cases. ``loss_spans`` has one span per learner turn, even if
    its text is empty, and is empty if there are no such turns. Each path becomes one row; nothing larger is aggregated.
    """
    return _render_paths(select_best_paths(messages, n_paths), template)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as in :func:`format_reply_trees`. See ``conversation_paths``."""
    return _render_paths(conversation_paths(conversations), template)


def _render_paths(paths: DataFrame, template: ChatTemplate) -> DataFrame:
    path_cols = paths.drop("turns").columns
    return paths.select(
        *path_cols, let(col("turns"), template.render).alias("chat")
    ).select(*path_cols, "chat.*")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
