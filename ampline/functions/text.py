"""Text renderings of records and totals.

Floats print as the shortest decimal that reads back as the same 32-bit
value, with at least one fractional digit and E notation outside
[10^-3, 10^7). Spark casts a float in the same form, but may print more digits
than needed where E notation applies. Metric values
print with six decimals rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(x: Column) -> Column:
    """A 32-bit float as the shortest decimal that reads back as the same value."""
    x = x.cast("float")
    rounded = [F.format_string(f"%.{digits}e", x.cast("double")) for digits in range(9)]
    shortest = F.coalesce(*[F.when(r.cast("float") == x, r.cast("double")) for r in rounded])
    size = F.abs(x)
    scientific = (size >= 1e7) | ((size < 1e-3) & (size > 0))
    finite = size < F.lit(float("inf"))
    return F.when(scientific & finite, shortest.cast("string")).otherwise(x.cast("string"))


def null_text(col: Column) -> Column:
    """A value as text, with null printed as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def describe_charge(customer: Column, kwh: Column, station: Column) -> Column:
    """``Customer <c> charged <kwh> kWh at the charging station <s>``."""
    return F.concat(
        F.lit("Customer "),
        null_text(customer),
        F.lit(" charged "),
        null_text(float_text(kwh)),
        F.lit(" kWh at the charging station "),
        null_text(station),
    )


def describe_csp1_copy(customer: Column, kwh: Column, station: Column) -> Column:
    """The transformer's rendering of a CSP1 record: ``CSP1! `` then the description."""
    return F.concat(F.lit("CSP1! "), describe_charge(customer, kwh, station))


def describe_transaction(customer: Column, kwh: Column, station: Column, timestamp: Column) -> Column:
    """A canonical transaction: the description, then `` at timestamp <ms>``."""
    return F.concat(describe_charge(customer, kwh, station), F.lit(" at timestamp "), null_text(timestamp))


def tail_line(key: Column, customer: Column, kwh: Column, station: Column) -> Column:
    """``<key>: <description>``, the line a feed tail prints for a record."""
    return F.concat(null_text(key), F.lit(": "), describe_charge(customer, kwh, station))


def metric_label(text: Column) -> Column:
    """Escape a label value: backslash, double quote and newline."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    return F.replace(escaped, F.lit("\n"), F.lit("\\n"))


def fixed6(x: Column) -> Column:
    """A double with six decimals, rounded half up, always with a decimal point."""
    return F.format_string("%.6f", x.cast("double"))
