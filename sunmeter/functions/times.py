"""Sample-time parsing.

Exports write times as 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' or
'dd/MM/yyyy HH:mm'.  Text that matches one of these forms exactly is turned
into a zone-less timestamp; impossible dates and times (hour 25, 30 February)
and anything else become NULL.  The result depends only on the cell itself,
never on other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time layouts, as regular expressions over the whole cell text.
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
DAY_FIRST_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _checked(year, month, day, hour, minute, second) -> Column:
    # try_make_timestamp_ntz rolls second 60 into the next minute; reject it instead.
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_sample_time(text: Column | str) -> Column:
    """Zone-less timestamp of a time cell, or NULL when it is not a valid time."""
    t = F.col(text) if isinstance(text, str) else text
    iso = t.try_cast("timestamp_ntz")  # also rejects impossible times
    day_first = _checked(_part(t, DAY_FIRST_TIME, 3), _part(t, DAY_FIRST_TIME, 2),
                         _part(t, DAY_FIRST_TIME, 1), _part(t, DAY_FIRST_TIME, 4),
                         _part(t, DAY_FIRST_TIME, 5), F.lit(0))
    return (F.when(t.rlike(ISO_TIME), iso)
             .when(t.rlike(DAY_FIRST_TIME), day_first)
             .cast("timestamp_ntz"))
