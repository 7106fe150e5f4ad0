"""Column expressions for exact rounding, API times, durations and hashing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only time layout the collector accepts: UTC with a literal 'Z'.
API_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_api_time(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` into a UTC wall time.

    NULL and empty text give NULL; anything else that is not exactly that
    layout (an offset, fractions, an impossible date) also gives NULL, and
    ``api_time_is_bad`` tells such values apart from a missing time.
    """
    t = _col(text)
    return F.when(t.rlike(API_TIME_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def api_time_is_bad(text) -> Column:
    """True when a time is non-empty text that does not parse."""
    t = _col(text)
    return F.coalesce((t != F.lit("")) & parse_api_time(t).isNull(), F.lit(False))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return (_col(end) - _col(start)).cast("bigint")


def int_div(num, den) -> Column:
    """Integer division truncating toward zero, on exact 64-bit integers."""
    return F.call_function("div", _col(num).cast("bigint"), _col(den).cast("bigint"))


def round_div_half_away(num, den) -> Column:
    """``num / den`` rounded to an integer, half away from zero, for den > 0.

    Exact integer arithmetic: no binary floating point before rounding.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    magnitude = int_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def hundredths(h) -> Column:
    """A count of hundredths as the nearest double (``6667`` -> ``66.67``)."""
    return _col(h).cast("double") / F.lit(100.0)


def held_out(key, seed: int = 42, percent: int = 20) -> Column:
    """Reproducible hold-out flag from a hash of the key.

    The first 8 hex digits of ``md5('<seed>:<key>')``, read as an unsigned
    integer, modulo 100, below ``percent``. It depends only on the key, never
    on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % 100) < percent
