"""Display formatting for numbers and payments, using half-even rounding."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    format_number,
    format_string,
    greatest,
    length,
    lit,
    log2,
    lpad,
    replace,
    rint,
    substring,
    try_divide,
    when,
)

from remitscope.functions import ColumnOrName, as_column
from remitscope.functions.amounts import finite_or_null
from remitscope.policy import LOG_LINE_FORMAT

_ID_CHARACTERS = 8
_AMOUNT_WIDTH = 9


def to_exact_cents(amount: ColumnOrName) -> tuple[Column, Column]:
    """Round a finite amount to cents and return it as ``(power, units)``.

    The rounded amount is exactly ``units * 2**power``, where ``units`` is a decimal. ``power`` is 0
    unless the amount has 19 or more digits. Summing ``units`` grouped by ``power`` avoids overflow.
    """
    amount = as_column(amount)
    power = greatest(floor(log2(F.abs(amount))) - 60, lit(0))
    scaled = (amount / F.pow(lit(2.0), power)).cast("bigint").cast("decimal(38, 2)")
    rounded = replace(format_number(amount, 2), lit(",")).cast("decimal(38, 2)")
    return power, when(F.abs(amount) < 2.0**53, rounded).otherwise(scaled)


def format_money(terms: ColumnOrName) -> Column:
    """Sum a ``(power, units)`` array with arbitrary precision and format it like ``$1,234.50``."""

    def format_totals(batch: pa.Array) -> pa.Array:
        formatted = []
        for row in batch.to_pylist():
            cents = sum(
                int(Fraction(term["units"] or 0) * 100) << term["power"] for term in row
            )
            formatted.append(
                "${}{:,}.{:02d}".format("-" * (cents < 0), *divmod(abs(cents), 100))
            )
        return pa.array(formatted, pa.string())

    return arrow_udf(format_totals, "string")(terms)


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format the ratio of two counts like ``5.20%``, or return null if ``denominator`` is 0."""
    basis_points = rint(try_divide(as_column(numerator) * 10_000.0, denominator))
    return concat(format_number(basis_points / 100, 2), lit("%"))


def format_log_line() -> Column:
    """Format a payment as a log line with its truncated id, sender, amount and currency pair.

    Missing values are rendered as ``None``.
    """
    amount = format_number(finite_or_null(), 2)
    fields = [
        substring("transaction_id", 1, _ID_CHARACTERS),
        col("sender_id"),
        lpad(amount, greatest(length(amount), lit(_AMOUNT_WIDTH)), " "),
        col("currency_pair"),
    ]
    return format_string(
        LOG_LINE_FORMAT, *(coalesce(field, lit("None")) for field in fields)
    )
