"""Tail probabilities for the drift tests, evaluated in the JVM as series expansions."""

from __future__ import annotations

import math

from riskframe.functions.sql_text import double

MAX_DEGREES_OF_FREEDOM = 20


def kolmogorov_sf(value: str) -> str:
    """Return P(K > value) for the limiting Kolmogorov distribution. Below 0.15 it is 1 to double precision."""
    term = f"IF(j % 2 = 1, 2, -2) * exp(-2 * power(j * ({value}), 2))"
    series = f"aggregate(sequence(1, 40), 0D, (total, j) -> total + {term})"
    return f"CASE WHEN {value} < 0.15 THEN 1D WHEN {value} >= 0.15 THEN least({series}, 1D) END"


def chi_square_sf(value: str, dof: str) -> str:
    """Return P(X > value) for a chi-square variable, using the power series of the lower incomplete gamma function.

    The absolute error is below 1e-13. The result is null if `dof` exceeds `MAX_DEGREES_OF_FREEDOM`.
    """
    shape = f"(({dof}) / 2)"
    half_value = f"(({value}) / 2)"
    gammas = ", ".join(
        double(math.gamma(k / 2 + 1)) for k in range(1, MAX_DEGREES_OF_FREEDOM + 1)
    )
    first_term = f"exp(-{half_value}) * power({half_value}, {shape}) / get(array({gammas}), int({dof}) - 1)"
    series = f"aggregate(sequence(250, 1), 1D, (rest, k) -> 1 + rest * {half_value} / ({shape} + k))"
    return f"""CASE WHEN ({dof}) BETWEEN 1 AND {MAX_DEGREES_OF_FREEDOM} THEN
        CASE WHEN {value} > 150 THEN 0D WHEN {value} >= 0 THEN greatest(1 - {first_term} * {series}, 0D) END
    END"""


def normal_two_sided_p_value(z: str) -> str:
    return chi_square_sf(f"power({z}, 2)", "1")
