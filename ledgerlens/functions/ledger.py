"""Column expressions for bank-statement lines.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CREDIT = "CR"
DEBIT = "DR"

# Exact calendar day text: four-digit year from 0001 on, dash, two-digit month, dash, two-digit
# day. Nothing may follow, also no line break, which "$" would let pass.
DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FORMAT = "yyyy-MM-dd"

# Per-line money is held exactly as decimal(28,10) before it is summed, so that a total
# does not depend on the order in which partitions are added; it is rounded once at the end.
EXACT_MONEY = "decimal(28,10)"
REPORTED_MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transaction_type(withdrawal: Column | str = "WITHDRAWAL_AMT",
                     deposit: Column | str = "DEPOSIT_AMT") -> Column:
    """CR when the withdrawal is NULL, else DR when the deposit is NULL, else NULL."""
    w, d = _col(withdrawal), _col(deposit)
    return F.when(w.isNull(), F.lit(CREDIT)).when(d.isNull(), F.lit(DEBIT))


def transaction_amount(withdrawal: Column | str = "WITHDRAWAL_AMT",
                       deposit: Column | str = "DEPOSIT_AMT") -> Column:
    """The deposit when the withdrawal is NULL, else the withdrawal when the deposit is
    NULL, else 0. Debits are not negated; a line with neither amount gives NULL."""
    w, d = _col(withdrawal), _col(deposit)
    return F.when(w.isNull(), d).when(d.isNull(), w).otherwise(F.lit(0.0))


def parse_day(text: Column | str = "DATE", strict: bool = False) -> Column:
    """The date an exact ``yyyy-MM-dd`` text denotes, else NULL.

    Blanks, time parts, other layouts and impossible days (``2023-02-30``) give NULL.
    With ``strict`` a non-NULL text that is not such a day fails the job instead; the
    check does not depend on the session's ANSI setting.
    """
    t = _col(text)
    day = F.when(t.rlike(DAY_PATTERN), t.try_cast("date"))  # much faster than parsing by a format
    if strict:
        return F.when(t.isNotNull() & day.isNull(),
                      F.raise_error(F.concat(F.lit("not a yyyy-MM-dd day: "), t))
                      ).otherwise(day)
    return day


def check_day(value: str | dt.date, name: str = "day") -> dt.date:
    """Validate a day bound given by a caller; a malformed bound raises ValueError."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"{name} must be a day, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{name} is not a yyyy-MM-dd day: {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a yyyy-MM-dd day: {value!r}") from exc


def exact_money(amount: Column | str) -> Column:
    """A double amount as an exact decimal, ready to be summed without drift."""
    return _col(amount).cast(EXACT_MONEY)


def reported_money(total: Column) -> Column:
    """Round an exact total once to two places, halves away from zero."""
    return F.round(total, 2).cast(REPORTED_MONEY)


def money_total(amount: Column | str) -> Column:
    """Aggregate: exact sum of non-NULL amounts, rounded once to two places; NULL if none."""
    return reported_money(F.sum(exact_money(amount)))


def money_mean(amount: Column | str) -> Column:
    """Aggregate: exact mean of non-NULL amounts, rounded once to two places; NULL if none."""
    return reported_money(F.avg(exact_money(amount)))
