"""Text to timestamp and text to number, as JVM-side expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layouts found in the meter and weather feeds, tried in this order; the
# first that yields a real date-time wins. Single pattern letters accept values
# without zero padding; the year always has four digits.
DAY_FIRST_LAYOUTS = (
    "yyyy-M-d H:m:s",
    "d/M/yyyy H:m:s",
    "d/M/yyyy H:m",
    "M/d/yyyy H:m:s",
    "M/d/yyyy H:m",
    "yyyy-M-d'T'H:m:s",
)

# Same layouts with the month-first slash layout tried before the day-first one,
# for feeds that write slash dates with seconds month first.
MONTH_FIRST_LAYOUTS = (
    "yyyy-M-d H:m:s",
    "M/d/yyyy H:m:s",
    "d/M/yyyy H:m",
    "d/M/yyyy H:m:s",
    "M/d/yyyy H:m",
    "yyyy-M-d'T'H:m:s",
)

_ISO_LAYOUTS = ("yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s")
# Dates whose fields are put in ISO order without a regular expression: places of day and month.
_SLASHED_DATES = {"d/M/yyyy": (0, 1), "M/d/yyyy": (1, 0)}

# A number as the cleaning rules accept it: optional sign, digits with an
# optional point, optional exponent. Rejects NaN, Infinity and type suffixes.
_FINITE_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A raw reading that is "plain numeric" for the audit: optional minus, digits,
# at most one point or comma, digits. No blanks, no exponent.
_PLAIN_NUMERIC = r"^-?[0-9]+[.,]?[0-9]*\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _layout_regex(layout: str) -> tuple[str, str]:
    """Full-match regex of a layout, with one group per field, and the
    replacement that rewrites a match as ``y-M-d H:m:s``."""
    regex, groups, i = "^", {}, 0
    plain = layout.replace("'T'", "T")
    while i < len(plain):
        ch = plain[i]
        if plain.startswith("yyyy", i):
            regex += "([0-9]{4})"
            groups["y"] = len(groups) + 1
            i += 4
        elif ch in "MdHms":
            regex += "([0-9]{1,2})"
            groups[ch] = len(groups) + 1
            i += 1
        else:
            regex += "\\" + ch if ch in "-/.:" else ch
            i += 1
    g = {k: f"${v}" for k, v in groups.items()}
    iso = f"{g['y']}-{g['M']}-{g['d']} {g['H']}:{g['m']}:{g.get('s', '00')}"
    return regex + "\\z", iso


def _has_shape(text: Column, layouts) -> Column:
    """Whether a time text, blanks around it aside, has the shape of any layout: one match instead of one per layout."""
    shapes = dict.fromkeys(_layout_regex(layout)[0][1:-2].replace("(", "").replace(")", "") for layout in layouts)
    return text.rlike(rf"^[ \t]*(?:{'|'.join(shapes)})[ \t]*\z")


def _readings_of(text: Column, layouts) -> list[Column]:
    """What each layout makes of a time text that has the shape of one of them:
    ``timestamp_ntz``, or NULL where it does not fit.

    A month above 12 is told apart before the cast, since it is common where layouts share
    a shape, and a cast that meets an impossible date takes ten times as long as another.
    """
    slashed, with_seconds = F.contains(text, F.lit("/")), F.substring_index(text, ":", 2) != text
    fields = (F.btrim(F.substring_index(text, "/", 1), F.lit(" \t")), F.substring_index(F.substring_index(text, "/", 2), "/", -1))
    year_and_time = F.substring_index(text, "/", -1)
    attempts = []
    for layout in layouts:
        date, _, time = layout.partition(" ")
        if layout in _ISO_LAYOUTS:
            # Fields in ISO order are cast as they stand.
            fits, ordered = ~slashed, text
        elif date in _SLASHED_DATES and time in ("H:m:s", "H:m"):
            day, month = (fields[i] for i in _SLASHED_DATES[date])
            fits = slashed & (with_seconds if time == "H:m:s" else ~with_seconds) & (month.try_cast("int") <= 12)
            ordered = F.concat(F.left(year_and_time, F.lit(4)), F.lit("-"), month, F.lit("-"), day, F.substr(year_and_time, F.lit(5)))
        else:
            regex, iso = _layout_regex(layout)
            trimmed = F.btrim(text, F.lit(" \t"))
            fits, ordered = trimmed.rlike(regex), F.regexp_replace(trimmed, regex, iso)
        attempts.append(F.when(fits, ordered.try_cast("timestamp_ntz")))
    return attempts


def parse_timestamp(c, layouts=DAY_FIRST_LAYOUTS) -> Column:
    """Parse mixed-layout time text into ``timestamp_ntz``; NULL when no layout fits.

    Leading and trailing blanks and tabs do not count. A layout applies
    when the whole text has its shape; its fields are put in ISO order
    and cast, so an impossible date such as 31/02 gives NULL and the next
    layout is tried. No time zone is involved.
    """
    return F.when(_has_shape(_col(c), layouts), F.coalesce(*_readings_of(_col(c), layouts)))


def parse_timestamp_by_arrival(c, received_at, layouts=DAY_FIRST_LAYOUTS) -> Column:
    """Like :func:`parse_timestamp`, but where layouts disagree (3/4 is in March or in April)
    the time of arrival decides: the latest time that is not after it, or the earliest one
    when all are. Arrival is compared as wall-clock time of the session's zone."""
    attempts, arrival = _readings_of(_col(c), layouts), _col(received_at).cast("timestamp_ntz")
    return F.when(_has_shape(_col(c), layouts), F.coalesce(F.greatest(*[F.when(t <= arrival, t) for t in attempts]), F.least(*attempts)))


def parse_number(c) -> Column:
    """Trimmed text with decimal commas turned into points, as a finite double, else NULL."""
    text = F.replace(F.btrim(_col(c), F.lit(" \t\n\x0b\f\r")), F.lit(","), F.lit("."))
    value = text.try_cast("double")
    return F.when(text.rlike(_FINITE_NUMBER) & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)


def is_plain_numeric(c) -> Column:
    """True when the raw text is a plain number; NULL for NULL text."""
    return _col(c).rlike(_PLAIN_NUMERIC)
