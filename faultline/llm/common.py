"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.sources.storage import new_scratch_dir

# A word is a run of anything but the six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[ \t-\r]+"
WORD_PATTERN = r"[^ \t-\r]++"

# A table of up to this many rows of a few numbers each is sent to every executor.
SMALL_TABLE_ROWS = 200_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, so
    later steps neither recompute it nor lose it with an executor."""
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for a broadcast join if its row count
    is within ``limit``; beyond it, Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= limit else df


def join_hint(rows: int) -> str:
    """How to join a table of so many narrow rows. Left alone, Spark goes by compressed bytes, and would pass
    tables through the driver that take many times as much in its memory."""
    return "broadcast" if rows <= SMALL_TABLE_ROWS else "merge"


def unused_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name += "_"
    return name


def give_back_memory() -> None:
    """Return memory that this process has freed to the system.

    Arrow and the C library keep it for later otherwise. Python workers outlive their tasks, so what
    they keep adds to what the next stage needs on the same executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_words(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_PATTERN)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_PATTERN))).otherwise(0).cast("long")
