"""Chat formatting: convert conversations to token ids and a loss mask for training.

Each text is escaped and tokenized separately, with reserved ids for the template's control strings inserted in
between. This keeps tokens from crossing turn boundaries and prevents control string injection, both in the ids and
in the decoded text.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moodgrid.llm.batches import lengths_to_offsets
from moodgrid.llm.columns import text_or_empty
from moodgrid.llm.frames import join_narrow, with_fields, with_prefix_sums
from moodgrid.llm.shipping import distribute_library

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer backtracks over each unbroken run, so very long runs are encoded in chunks.
_OVERLONG_RUN = re.compile(r"(\s{4096}|\S{4096})")
_TURN_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Turn layout: role marker, text, ``end_of_turn``. Roles without a marker are wrapped in ``role_brackets``."""

    role_markers: tuple[tuple[str, str], ...] = (
        ("system", "### System:"),
        ("user", "### User:"),
        ("assistant", "### Assistant:"),
    )
    role_brackets: tuple[str, str] = ("<role>", "</role>")
    end_of_turn: str = "</turn>"
    trained_role: str = "assistant"
    train_on_end_of_turn: bool = False

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls) or any(
            len(c) < 2 or "\\" in c for c in self.controls
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more, and hold no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            *(marker for _, marker in self.role_markers),
            *self.role_brackets,
            self.end_of_turn,
        )

    @cached_property
    def _before_backslash(self) -> re.Pattern:
        return re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(c[0])}(?={re.escape(c[1:])})"
                        for c in self.controls
                    ),
                ]
            )
        )

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control string."""
        return self._before_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


@dataclass(frozen=True)
class ChatFormat:
    """A byte-level BPE vocabulary and a chat template. Control token ids follow the highest vocabulary id."""

    ranks: dict[bytes, int]
    template: ChatTemplate = ChatTemplate()

    @classmethod
    def load(
        cls, path: str | None = None, template: ChatTemplate = ChatTemplate()
    ) -> "ChatFormat":
        """Load a local BPE rank file, by default from the ``TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (line.split() for line in file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, template
        )

    @cached_property
    def reserved_ids(self) -> dict[str, int]:
        return {
            control: i
            for i, control in enumerate(
                self.template.controls, max(self.ranks.values()) + 1
            )
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.reserved_ids,
        )

    def assemble(self, turns: list[dict]) -> dict:
        """Encode (role, text) turns as token ids and a loss mask, a prefix sum of +1/-1 at trained segment bounds."""
        segments, is_trained = zip(
            *(
                segment
                for turn in turns
                for segment in self._segments(turn["role"], turn["text"])
            )
        )
        offsets = lengths_to_offsets([len(segment) for segment in segments])
        trained_idx = np.flatnonzero(is_trained)
        n_starts, n_ends = (
            np.bincount(offsets[i], minlength=offsets[-1] + 1)
            for i in (trained_idx, trained_idx + 1)
        )
        input_ids = np.concatenate(
            [np.array(segment, np.int32) for segment in segments]
        )
        return {
            "input_ids": input_ids,
            "loss_mask": np.cumsum(n_starts - n_ends)[:-1] > 0,
        }

    def read(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        """Decode ``assemble`` output into turns, the text selected by the loss mask, and the full formatted text."""
        reserved = self.reserved_ids
        template = self.template
        roles = {reserved[marker]: role for role, marker in template.role_markers}
        is_control = input_ids >= min(reserved.values())
        turns, role = [], ""
        for start, end in pairwise(np.flatnonzero(is_control)):
            control_id = int(input_ids[start])
            if control_id == reserved[template.role_brackets[0]]:
                role = self._decode(input_ids[start + 1 : end])
            elif control_id != reserved[template.end_of_turn]:
                turns.append(
                    {
                        "role": roles.get(control_id, role),
                        "text": self._decode(input_ids[start + 1 : end]),
                    }
                )
        loss_text = self._decode(input_ids[loss_mask & ~is_control])
        return {
            "turns": turns,
            "loss_text": loss_text,
            "formatted": self._encoding.decode(input_ids.tolist()),
        }

    def _segments(self, role: str, text: str) -> Iterator[tuple[list[int], bool]]:
        """Yield the token ids of each segment of a turn, and whether the segment contributes to the loss."""
        reserved = self.reserved_ids
        template = self.template
        if marker := dict(template.role_markers).get(role):
            yield [reserved[marker]], False
        else:
            open_id, close_id = (
                reserved[bracket] for bracket in template.role_brackets
            )
            yield [open_id, *self._encode(role), close_id], False
        yield self._encode(text), role == template.trained_role
        yield [
            reserved[template.end_of_turn]
        ], role == template.trained_role and template.train_on_end_of_turn

    def _encode(self, text: str) -> list[int]:
        ids = []
        for chunk in _OVERLONG_RUN.split(self.template.escape(text)):
            ids += self._encoding.encode_ordinary(chunk)
        return ids

    def _decode(self, ids: np.ndarray) -> str:
        return self.template.unescape(self._encoding.decode(ids.tolist()))


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, part_bytes: int = 1 << 17
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows into (conv_id, part, is_whole, input_ids, loss_mask) rows.

    A conversation of up to ``part_bytes`` produces one row, part 0. Longer ones are split at turn boundaries into
    parts of about that size, numbered in increasing order and encoded in parallel. A turn is never split.

    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept as repeated turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    size = (octet_length(role) + octet_length(text) + _TURN_OVERHEAD_BYTES).alias(
        "size"
    )
    entry = struct(col("turn").isNull().alias("is_last"), "turn", role, text).alias(
        "entry"
    )
    turns = turns.select("conv_id", entry, size)
    long_convs = (
        turns.groupBy("conv_id")
        .agg(F.sum("size").alias("size"))
        .where(col("size") > part_bytes)
    )
    turns = join_narrow(
        turns,
        long_convs.select("conv_id", lit(True).alias("is_long")),
        "left",
        ["conv_id"],
    )

    # Wrap the id in a struct so that a null conv_id still has a non-null grouping key.
    long_turns = turns.where("is_long").withColumn("conversation", struct("conv_id"))
    turns_with_offsets = with_prefix_sums(
        long_turns, {"before": col("size")}, ["entry"], by=["conversation"]
    )
    encode_udf = _make_chat_udf(
        turns,
        chat_format,
        lambda chat, entries: chat.assemble(entries.as_py()),
        "input_ids array<int>, loss_mask array<boolean>",
    )

    def encode_parts(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        grouped = df.groupBy("conv_id", part.cast("bigint").alias("part"))
        parts = grouped.agg(
            lit(is_whole).alias("is_whole"),
            sort_array(collect_list("entry")).alias("entries"),
        )
        return with_fields(parts, encode_udf("entries")).drop("entries")

    unsplit = encode_parts(turns.where(col("is_long").isNull()), lit(0), True)
    return unsplit.union(
        encode_parts(turns_with_offsets, floor(col("before") / part_bytes), False)
    )


def decode_conversations(df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode each row's token ids and loss mask, adding the ``turns``, ``loss_text`` and ``formatted`` columns."""

    def decode_row(chat: ChatFormat, ids: pa.ListScalar, mask: pa.ListScalar) -> dict:
        return chat.read(
            ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
        )

    schema = "turns array<struct<role: string, text: string>>, loss_text string, formatted string"
    return with_fields(
        df,
        _make_chat_udf(df, chat_format, decode_row, schema)("input_ids", "loss_mask"),
    )


def _make_chat_udf(
    df: DataFrame, chat_format: ChatFormat, row_func: Callable[..., dict], schema: str
) -> Callable:
    """Build an Arrow UDF that applies ``row_func`` to each row, with the vocabulary broadcast to the executors."""
    broadcast_format = df.sparkSession.sparkContext.broadcast(
        ChatFormat(chat_format.ranks, chat_format.template)
    )
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [row_func(broadcast_format.value, *values) for values in zip(*columns)],
            result_type,
        )

    distribute_library()
    return arrow_udf(process_batch, schema)
