"""Column expressions shared by the trip analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment code of a credit-card trip and the fee charged on its fare.
CARD_PAYMENT_CODE = 1
CARD_FEE_RATE = 0.02

# Raw trip columns the analyses read.
DROPOFF = "tpep_dropoff_datetime"
PICKUP = "tpep_pickup_datetime"


def dropoff_month(ts: str = DROPOFF) -> Column:
    """Month of year (1 to 12, INT) of a timestamp, in any year; NULL stays NULL."""
    return F.month(F.col(ts)).cast("int")


def has_dropoff(ts: str = DROPOFF) -> Column:
    """Rows with a drop-off time; the others belong to no month."""
    return F.col(ts).isNotNull()


def card_fee_total(rate: float | Decimal = CARD_FEE_RATE, card_code: int = CARD_PAYMENT_CODE) -> Column:
    """Earnings including the card fee.

    ``total_amount + rate * fare_amount`` when the trip is paid by card,
    otherwise ``total_amount``.  A NULL payment type pays no fee; a card trip
    with a NULL fare or total gives NULL.  The fee is added, not deducted,
    and it is charged on the fare, not on the total.
    """
    total = F.col("total_amount")
    return F.when(F.col("payment_type") == card_code, total + F.lit(rate) * F.col("fare_amount")).otherwise(
        total
    )


def card_fee_only(rate: float = CARD_FEE_RATE, card_code: int = CARD_PAYMENT_CODE) -> Column:
    """The fee alone: ``rate * fare_amount`` on card trips, NULL elsewhere."""
    return F.when(F.col("payment_type") == card_code, F.lit(float(rate)) * F.col("fare_amount"))


def ratio(numerator, denominator) -> Column:
    """Division that is NULL when the divisor is NULL or zero (ANSI-safe)."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def zone_label_expr(borough: str = "Borough", zone: str = "Zone", service_zone: str = "service_zone") -> Column:
    """Printable zone label: the three parts joined by one space, NULL parts
    skipped, text as stored; NULL when every part is NULL."""
    parts = [F.col(borough), F.col(zone), F.col(service_zone)]
    all_null = parts[0].isNull() & parts[1].isNull() & parts[2].isNull()
    return F.when(~all_null, F.concat_ws(" ", *parts))


def money_text(c: Column) -> Column:
    """Money for reports: rounded to two places on the exact double value,
    ties to even, one trailing zero dropped (46.8, 3.0, 21.13); 'n/a' for NULL."""
    return F.coalesce(F.call_function("format_number", c, F.lit("0.0#")), F.lit("n/a"))


def plain_number_text(c: Column) -> Column:
    """A double as plain decimal text: shortest digits, no exponent, one decimal
    at least (40.0, 10975038.979999885); 'n/a' for NULL."""
    return F.coalesce(F.call_function("format_number", c, F.lit("0.0" + "#" * 39)), F.lit("n/a"))

