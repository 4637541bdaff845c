"""Column helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever loop it is used."""
    return F.transform(F.array(value), use)[0]


def gram_starts(words: Column, size: int) -> Column:
    """The positions, from 0, at which ``size`` words begin; none if there are fewer."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.slice(F.sequence(F.lit(0), last), F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0)))
