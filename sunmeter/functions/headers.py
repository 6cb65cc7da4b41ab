"""Header-text expressions: MPPT tokens, repaired names, components, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An MPPT/string token as exported: MPPT number, '_ST', one of R, G or '|', string number.
MPPT_TOKEN_PATTERN = r"MPPT(\d+)_ST[RG|](\d+)"
# Separator between the parts of a channel name, e.g. 'INV01 - MPPT1_STR01 - Normalized DC Power'.
NAME_SEPARATOR = " - "
# A component identifier ends where the first ' -' starts.
COMPONENT_END = " -"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_mppt_token(col: Column | str) -> Column:
    """'MPPT1_STR01' -> 'MPPT 01 STG 01': numbers as integers of at least two digits.

    Every token in the text is rewritten.  The first pass marks each token and
    prefixes both numbers with a zero; the second strips surplus leading zeros
    while keeping at least two digits.
    """
    marked = F.regexp_replace(_c(col), MPPT_TOKEN_PATTERN, "MPPT0$1_STG0$2")
    return F.regexp_replace(marked, r"MPPT0*(\d{2,})_STG0*(\d{2,})", "MPPT $1 STG $2")


def strip_terminal_suffix(column_name: Column | str, terminal: Column | str) -> Column:
    """The name without its final '.1' when it is a B terminal."""
    name, term = _c(column_name), _c(terminal)
    return F.when(term == F.lit("B"), F.substring(name, F.lit(1), F.length(name) - 2)).otherwise(name)


def canonical_header(column_name: Column | str, terminal: Column | str) -> Column:
    """Repaired channel name: MPPT token normalized, A/B terminal letter placed.

    If the second ' - ' part contains 'MPPT', the token is normalized there and
    the terminal letter follows it; otherwise the letter is appended to the
    whole name.
    """
    term = _c(terminal)
    base = strip_terminal_suffix(column_name, terminal)
    parts = F.split(base, NAME_SEPARATOR, -1)
    second = F.get(parts, 1)
    suffix = F.when(term.isNotNull(), F.concat(F.lit(" "), term)).otherwise(F.lit(""))
    new_second = F.concat(normalize_mppt_token(second), suffix)
    rewritten = F.array_join(
        F.transform(parts, lambda p, i: F.when(i == 1, new_second).otherwise(p)), NAME_SEPARATOR)
    has_mppt_part = (F.size(parts) >= 2) & second.contains("MPPT")
    return F.when(has_mppt_part, rewritten).otherwise(F.concat(base, suffix))


def component_id(name: Column | str) -> Column:
    """Text before the first ' -'; the whole name when there is none."""
    return F.substring_index(_c(name), COMPONENT_END, 1)


def mppt_label(canonical_name: Column | str) -> Column:
    """Second ' - ' part of a repaired name, e.g. 'MPPT 01 STG 01 A'; NULL when absent."""
    return F.get(F.split(_c(canonical_name), NAME_SEPARATOR, -1), 1)


def string_label(column_name: Column | str) -> Column:
    """String number of 'INVC_01_STR_12 - Current' ('12'); NULL without '_STR_'."""
    after = F.get(F.split(_c(column_name), "_STR_", 2), 1)
    return F.substring_index(after, COMPONENT_END, 1)


def unit_codes(n_units: int = 9) -> list[str]:
    """Inverter unit keys '01'..'09' used to pick a unit's channels."""
    return [f"{i:02d}" for i in range(1, n_units + 1)]


DEFAULT_UNITS = tuple(unit_codes())
