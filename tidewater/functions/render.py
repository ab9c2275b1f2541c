"""Report lines.  ``format_string`` prints null as 'null', as the reports require."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Report templates: word frequency, threshold alert, driver report,
# organisation burst ("abnormally active") and inactivity ("inactive").
WORD_FREQUENCY = "WC %s %d"
THRESHOLD_ALERT = "key:%s异常超过阈值:%s"
DRIVER_REPORT = "司机[%s], 行程总耗时:%s分, 总收入：%s$"
BURST = "%s异常活跃"
INACTIVE = "%s不活跃"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tuple_text(key: Column | str, value: Column | str) -> Column:
    """'(key,value)' with no blanks."""
    return F.format_string("(%s,%s)", _col(key), _col(value))


def list_text(values: Column | str) -> Column:
    """'[91, 92, 93]' for an array of numbers."""
    return F.concat(F.lit("["), F.array_join(_col(values).cast("array<string>"), ", "), F.lit("]"))


def render(template: str, *cols: Column | str) -> Column:
    """Fill a template; null arguments print as 'null'."""
    return F.format_string(template, *[_col(c) for c in cols])
