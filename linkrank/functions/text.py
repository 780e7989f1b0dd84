"""Column expressions for the tab-separated text formats.

Formats (``⇥`` is a tab):

* link list:  ``title⇥a⇥b...``; ``title⇥`` is a page without neighbours.
* rank state: ``title, rank⇥a⇥b...``; the rank is a double.
* ranking:    ``title⇥rank``.
* page count: ``N=⇥n``.

Doubles are written as the shortest decimal that reads back to the same
value, plain for 0.001 <= |x| < 10^7 and ``mantissaEexponent`` otherwise
(``0.0037``, ``3.75E-8``, ``1.0E7``). That is the classic ``Double.toString``
layout; Spark's own cast is not always the shortest form, so formatting uses
Python's shortest round-trip ``repr`` in an Arrow-batched pandas UDF. It runs
only when text is written, never on the ranking path.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so that Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAB = "\t"
RANK_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty() -> Column:
    return F.array().cast("array<string>")


def format_double(x: float | None) -> str | None:
    """Shortest round-trip decimal of ``x`` in ``Double.toString`` layout."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits_t, exp = Decimal(repr(abs(x))).as_tuple()[1:]
    digits = "".join(map(str, digits_t)).rstrip("0") or "0"
    exp += len(digits_t) - len(digits)
    # value = int(digits) * 10**exp; scientific exponent of the first digit:
    sci = len(digits) - 1 + exp
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if exp >= 0:
            return f"{sign}{digits}{'0' * exp}.0"
        point = len(digits) + exp
        if point > 0:
            return f"{sign}{digits[:point]}.{digits[point:]}"
        return f"{sign}0.{'0' * (-point)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{sci}"


@F.pandas_udf(StringType())
def _format_double_udf(values: pd.Series) -> pd.Series:
    # Arrow hands nulls over as NaN; a null rank stays null.
    return pd.Series([None if pd.isna(v) else format_double(float(v)) for v in values],
                     dtype=object)


def double_text(c: Column | str) -> Column:
    """Column of doubles rendered as shortest round-trip text."""
    return _format_double_udf(_col(c))


def line_fields(line: Column | str) -> Column:
    """All tab-separated fields of a line, trailing empty fields kept."""
    return F.split(_col(line), TAB, -1)


def list_tail(fields: Column) -> Column:
    """Fields after the first, empty fields removed (never null)."""
    return F.array_remove(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), "")


def list_line(title: Column | str, items: Column | str) -> Column:
    """``title⇥a⇥b...``; a page without items is ``title⇥``."""
    return F.concat(_col(title), F.lit(TAB), F.array_join(F.coalesce(_col(items), _empty()), TAB))


def rank_state_line(title: Column | str, rank_text: Column, items: Column | str) -> Column:
    """``title, rank⇥a⇥b...``."""
    return F.concat(_col(title), F.lit(RANK_SEPARATOR), rank_text, F.lit(TAB),
                    F.array_join(F.coalesce(_col(items), _empty()), TAB))


def ranking_line(title: Column | str, rank_text: Column) -> Column:
    """``title⇥rank``."""
    return F.concat(_col(title), F.lit(TAB), rank_text)


def page_count_line(n: Column | str) -> Column:
    """``N=⇥n``."""
    return F.concat(F.lit("N=" + TAB), _col(n).cast("string"))
