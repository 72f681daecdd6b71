"""Headered CSV readers for survey exports delivered as text files.

Only the empty field is null by default; the text ``NA`` stays a string unless it is
named as a null token. Fields are trimmed, and columns are picked by header name,
in any letter case, and cast to the declared type (``try_cast``: unparsable values become null).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planktide.functions.text import clean_text, col_of

# A field up to the next comma or line break outside its quotes. A quote that is never closed runs to the
# end. Possessive repeats never step back, so time and stack stay small on long texts.
FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _scan(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .option("inferSchema", False).csv(path))


def _typed(df: DataFrame, types: Mapping[str, T.DataType], null_tokens: Iterable[str]) -> DataFrame:
    tokens = [t for t in null_tokens]
    types = {name.lower(): t for name, t in types.items()}
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if tokens:
            c = F.when(~F.coalesce(c.isin(tokens), F.lit(False)), c)
        t = types.get(name.lower())
        if t is not None and not isinstance(t, T.StringType):
            c = c.try_cast(t)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_survey_csv(spark: SparkSession, path: str, types: Mapping[str, T.DataType] | None = None,
                    line_breaks: bool = False) -> DataFrame:
    """Headered CSV; empty fields are null, the text ``NA`` stays text; typed by header name.

    With ``line_breaks``, quoted fields may hold line breaks; each file is then read by one task.
    """
    return _typed(_scan(spark, path, line_breaks), dict(types or {}), ())


def read_leading_columns(spark: SparkSession, path: str, n: int,
                         types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """As ``read_survey_csv`` keeping only the first ``n`` columns by position."""
    df = _scan(spark, path)
    return _typed(df.select(*[F.col(f"`{c}`") for c in df.columns[:n]]), dict(types or {}), ())


def read_with_null_tokens(spark: SparkSession, path: str, tokens: Iterable[str] = ("NA",),
                          types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """As ``read_survey_csv`` where each of ``tokens`` (and the empty field) is also null."""
    return _typed(_scan(spark, path), dict(types or {}), tokens)


def split_records(content: Column | str) -> Column:
    """The records of a CSV text as an array of texts, without empty lines; quoted fields may hold line breaks."""
    found = F.regexp_extract_all(col_of(content), F.lit(f"({FIELD}(?:,{FIELD})*+)(?:\\n|\\z)"), F.lit(1))
    return F.filter(F.transform(found, lambda r: F.regexp_replace(r, r"\r\z", "")), lambda r: r != "")


def split_fields(record: Column | str) -> Column:
    """The fields of a CSV record as an array of texts, without their quotes; a doubled quote stands for one."""
    # The comma put in front lets every field, also an empty first one, begin with a comma.
    found = F.regexp_extract_all(F.concat(F.lit(","), col_of(record)), F.lit(f",({FIELD})"), F.lit(1))
    bare = lambda f: F.replace(F.regexp_replace(f, r'^"((?:[^"]++|"")*+)"?', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), bare(f)).otherwise(f))


def header_positions(header: Column | str, names: Sequence[str]) -> Column:
    """Where each of ``names`` (capitals) stands in an array of header names in any letter case, from 0; -1 if nowhere."""
    capitals = F.transform(col_of(header), lambda h: F.upper(F.trim(h)))
    return F.array(*[(F.array_position(capitals, n) - 1).cast("int") for n in names])


def decimal_field(c: Column | str) -> Column:
    """A decimal number, or null if the text holds anything else."""
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))
