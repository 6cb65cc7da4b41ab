"""Cell values of a decoded sheet row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell kinds whose text is a number.
NUMERIC_KINDS = ("int", "float")


def cell_value(cells: Column, kinds: Column, idx: Column) -> Column:
    """The cell at 0-based ``idx`` as a double, or NULL.

    Only int and float cells carry a value; blank cells, cells past the end of
    the row, and text or error cells ('NaN', '#N/A', '12,5', ' 7 ') are NULL.
    A NaN never survives, so sums and comparisons behave as on missing data.
    """
    raw = F.get(cells, idx).try_cast("double")
    numeric = F.get(kinds, idx).isin(*NUMERIC_KINDS)
    return F.when(numeric & ~F.isnan(raw), raw)


def row_values(cells: Column, kinds: Column, n_cols: Column, time_col: Column) -> Column:
    """The first ``n_cols`` cells of a row as ``cell_value`` reads each, NULL at ``time_col``.

    Walking along both arrays is about twice as fast as reading cell by cell.
    """
    def fitted(values: Column) -> Column:  # rows are mostly as long as their header
        return F.when(F.size(values) == n_cols, values).otherwise(
            F.transform(F.sequence(F.lit(0), n_cols - 1), lambda i: F.get(values, i)))

    channel_kinds = F.when(F.get(kinds, time_col).isin(*NUMERIC_KINDS), F.transform(kinds, lambda k, i: F.when(i != time_col, k))).otherwise(kinds)
    return F.zip_with(fitted(cells), fitted(channel_kinds), lambda cell, kind: F.when(
        kind.isin(*NUMERIC_KINDS), F.nanvl(cell.try_cast("double"), F.lit(None).cast("double"))))
