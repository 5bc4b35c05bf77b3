"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    replace,
    sha2,
    shiftrightunsigned,
    split,
    substring,
    transform,
    unhex,
    xxhash64,
)

# ASCII whitespace characters, excluding the space.
_LINE_AND_TAB_CHARACTERS = "\t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array of model parameters from a single JSON string that the optimizer constant-folds."""
    return from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is deterministic across reruns and task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def digest(col_name: str) -> Column:
    """Return a 128-bit hash of a text column for use as a fixed-width join key. Null is treated as empty."""
    return unhex(substring(sha2(text_or_empty(col_name), 256), 1, 32))


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens. Literal replace and split avoid the regex engine."""
    for character in _LINE_AND_TAB_CHARACTERS:
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")
