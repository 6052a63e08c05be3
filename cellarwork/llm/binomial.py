"""The exact one-sided binomial test, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST_EXACT_FACTORIAL = 20


def binomial_p_value(successes: Column, trials: Column, rate: float) -> Column:
    """Return the lower-tail p-value, or 1 if ``successes`` is at least the expected count.

    Terms are summed in descending order. Those more than ten standard deviations below
    ``successes`` are negligible in double precision, so the cost is ``O(sqrt(successes))``.
    """
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )

    def add_term(acc: Column, count: Column) -> Column:
        next_term = acc["term"] * count / (trials - count + 1) * ((1 - rate) / rate)
        return F.struct(
            next_term.alias("term"), (acc["total"] + acc["term"]).alias("total")
        )

    lower_bound = F.greatest(successes - F.ceil(10 * F.sqrt(successes)), F.lit(0))
    initial = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.aggregate(
        F.sequence(successes, lower_bound, F.lit(-1)), initial, add_term
    )["total"]
    return F.when(successes < trials * rate, F.exp(log_max_term) * total).otherwise(1.0)


def _log_factorial(count: Column) -> Column:
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + series
    return F.when(
        count <= LARGEST_EXACT_FACTORIAL, F.log(F.factorial(count))
    ).otherwise(stirling)
