"""NumPy views of the Arrow text batches that Spark passes to a task."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from moodgrid.llm.shipping import distribute_library

# Lookup tables marking which bytes of lowercased UTF-8 belong to a word. Non-ASCII bytes always do.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SLICE_BYTES = 1 << 21


def utf8_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield whole texts in slices of about ``slice_bytes`` to bound task memory. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts), 8 * texts.offset)
    split_indices = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end]


def make_text_udf(
    func: Callable[[pa.LargeStringArray], dict[str, np.ndarray | pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of texts and returns a struct matching ``schema``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(func(chunk)).to_struct_array()
                for chunk in iter_text_slices(texts, slice_bytes)
            ]
        )

    distribute_library()
    return arrow_udf(process_batch, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: pa.LargeStringArray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each non-empty word, deterministic across tasks."""
    data, offsets = utf8_bytes_and_offsets(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets)).astype(
        np.uint64
    )
    return mix64(
        np.add.reduceat(
            mix64(positions << 8 | np.frombuffer(data, np.uint8)), offsets[:-1]
        )
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into dictionary-encoded words, with ASCII letters lowercased.

    ``ids`` holds each word's index in ``vocabulary``, and ``bounds`` holds the offsets that delimit each text in
    ``ids``. ``starts`` and ``ends`` are each word's byte offsets within its own text.
    """

    vocabulary: pa.LargeStringArray
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray, word_byte_table: bytes) -> "Words":
        data, text_offsets = utf8_bytes_and_offsets(texts)
        data = data.lower()
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_data = np.frombuffer(data, np.uint8)[in_word]
        buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
            word_data
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            starts - text_starts,
            ends - text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)
