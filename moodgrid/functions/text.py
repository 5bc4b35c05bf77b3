"""Text expressions."""

import json
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    from_json,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    replace,
    url_decode,
)


def quoted(name: str) -> str:
    """Quote a column name for SQL. Names derived from channels may start with a digit or contain a dot."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def source_path() -> Column:
    """Return the decoded path of a row's source file. Spark reports it percent-encoded."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def asset_from_path(path: Column | str, extension: str = "csv") -> Column:
    """Extract the asset name from a path: the file name without its extension."""
    return regexp_extract(path, rf"([^/]*)\.{re.escape(extension)}\z", 1)


def distinct_keywords(column: str = "top_keywords") -> Column:
    """Deduplicate a post's keywords, dropping nulls and empty strings."""
    return array_except(column, array(lit(""), lit(None)))


def normalize_keyword(keyword: Column | str) -> Column:
    """Normalize a keyword: apply NFKC, lowercase it, and trim spaces, ``#`` and ``$`` from both ends.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct spellings, not to posts.
    The UDF is marked non-deterministic only to prevent predicate pushdown from running it on every post.
    """

    @pandas_udf("string")
    def normalize_nfkc(spellings: pd.Series) -> pd.Series:
        return spellings.str.normalize("NFKC")

    return btrim(lower(normalize_nfkc.asNondeterministic()(keyword)), lit(" #$"))
