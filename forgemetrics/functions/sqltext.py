"""SQL text fragments shared by the reference SQL kept beside the operators.

The reference SQL states each result in plain relational terms and is run by
an independent engine in the tests; these helpers spell the exact integer
rounding the same way everywhere.
"""


def round_div_half_away(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero, den > 0, integers."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def seconds_between(start: str, end: str) -> str:
    """SQL for whole seconds from ``start`` to ``end``."""
    return f"date_diff('second', {start}, {end})"
