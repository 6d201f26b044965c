"""Predicates for detecting missed instalment payments.

Comparisons with a missing day or amount evaluate to false, so these predicates never return null.
"""

from pyspark.sql import Column

from loanloom.functions.values import exceeds, named


def is_late(
    due_day_col: str = "days_instalment", paid_day_col: str = "days_entry_payment"
) -> Column:
    """Return whether the payment was made after its due day."""
    return exceeds(named(paid_day_col), named(due_day_col))


def is_short(
    due_amount_col: str = "amt_instalment", paid_amount_col: str = "amt_payment"
) -> Column:
    """Return whether the amount paid is less than the amount due."""
    return exceeds(named(due_amount_col), named(paid_amount_col))


def is_missed_payment(
    due_day_col: str = "days_instalment",
    paid_day_col: str = "days_entry_payment",
    due_amount_col: str = "amt_instalment",
    paid_amount_col: str = "amt_payment",
) -> Column:
    """Return whether the instalment was paid late or underpaid."""
    return is_late(due_day_col, paid_day_col) | is_short(
        due_amount_col, paid_amount_col
    )
