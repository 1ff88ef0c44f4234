"""Parsing event times that arrive as text in the daily feeds.

Accepted, after trimming spaces: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS`` with an optional fraction of up to six digits, optionally ending in ``Z`` (which is
ignored). A date alone is midnight. Anything else, including impossible dates such as month 13,
gives NULL, as does NULL itself. The result is a wall-clock ``timestamp_ntz``.

The text is first checked by a regular expression and rewritten into the one canonical form
``YYYY-MM-DD HH:MM:SS.ffffff``; ``try_cast`` then rejects impossible calendar values without
failing the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: date, then optional time with optional fraction, then optional Z.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?Z?$"


def parse_event_time(text: Column | str) -> Column:
    """Text to ``timestamp_ntz`` under the daily-feed rule; NULL when it does not parse."""
    col = F.col(text) if isinstance(text, str) else text
    s = F.trim(col)
    date = F.regexp_extract(s, EVENT_TIME_PATTERN, 1)
    clock = F.regexp_extract(s, EVENT_TIME_PATTERN, 2)
    frac = F.regexp_extract(s, EVENT_TIME_PATTERN, 3)
    canonical = F.concat(
        date,
        F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(frac, 6, "0"),
    )
    return F.when(s.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp_ntz"))
