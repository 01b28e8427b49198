"""Payment measures."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def coverage_ratio(paid="PaidAmount", amount="Amount") -> Column:
    """Paid-to-billed ratio rounded to two places, halves to even on the scaled value.

    Missing inputs and a zero payment give 0; a payment against a zero amount
    gives +/- infinity. ``round`` rounds halves up, so ``rint(x * 100) / 100``
    is used instead (3/8 -> 0.38, 1/8 -> 0.12).
    """
    p, a = _col(paid), _col(amount)
    return (
        F.when(p.isNull() | a.isNull() | F.isnan(p) | F.isnan(a) | (p == 0), F.lit(0.0))
        .when(a == 0, F.signum(p) * F.lit(float("inf")))
        .otherwise(F.rint(p / a * 100) / 100)
    )


def payment_status(paid="PaidAmount", amount="Amount") -> Column:
    """``Pending``, ``Denied``, ``Partial`` or ``Paid``; the first rule that holds wins.

    A payment with no billed amount counts as ``Paid``, as does an overpayment.
    """
    p, a = _col(paid), _col(amount)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit("Pending"))
        .when(p == 0, F.lit("Denied"))
        .when(F.coalesce(p < a, F.lit(False)), F.lit("Partial"))
        .otherwise(F.lit("Paid"))
    )
