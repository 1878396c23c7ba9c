"""Exact integer products using built-in aggregates, with constant-size state per group.

Spark multiplies in doubles, which lose precision at 2^53. A product that fits in 64 bits can grow
only about ten more times from there, so the rounding error is below 2^14. The product's residue
modulo a larger number determines the exact value, and modulo a prime a product reduces to a *sum*
of discrete logarithms. No values are collected, and hot keys are aggregated map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.literals import numeric_array_literal

# Two primes, each with a primitive root whose powers generate all of its non-zero residues.
_PRIMITIVE_ROOTS = {257: 3, 263: 5}
_MODULUS = math.prod(_PRIMITIVE_ROOTS)
_ROUNDING_ERROR = 2**14
_LARGEST_LONG_AS_DOUBLE = math.nextafter(2.0**63, 0)


def exact_product(value: Column, times: Column | None = None) -> Column:
    """Return the product of a group's non-null integers, each raised to ``times`` (default 1).

    Any zero gives 0. The result is null if there are no values or its magnitude reaches 2^63.
    """
    approx = _approx_product(value if times is None else F.pow(value, times))
    sign = F.signum(approx).cast("bigint")
    magnitude = F.abs(approx)
    estimate = F.least(magnitude, F.lit(_LARGEST_LONG_AS_DOUBLE)).cast("bigint")
    delta = (
        sign * _modular_product(value, F.lit(1) if times is None else times)
        - estimate % _MODULUS
    )
    correction = F.pmod(delta + _MODULUS // 2, _MODULUS) - _MODULUS // 2
    return F.when(
        magnitude <= 2.0**63 + _ROUNDING_ERROR, sign * F.try_add(estimate, correction)
    )


def product_sign(value: Column) -> Column:
    """Return the sign (-1, 0 or 1) of a product of any size, or null if there are no values."""
    return F.signum(_approx_product(value)).cast("int")


def product_log10(value: Column) -> Column:
    """Return log10 of the magnitude of a product of any size, or null if the product is 0."""
    return F.when(product_sign(value) != 0, F.sum(F.log10(F.abs(value.cast("double")))))


def _approx_product(factor: Column) -> Column:
    """Return the double-precision product. NaN only arises from 0 * infinity, so it maps to 0."""
    return F.nanvl(F.product(factor), F.lit(0.0))


def _modular_product(value: Column, times: Column) -> Column:
    """Compute the product modulo each prime and combine with the Chinese remainder theorem."""
    crt_sum = F.lit(0)
    for prime, generator in _PRIMITIVE_ROOTS.items():
        powers = [pow(generator, exponent, prime) for exponent in range(prime - 1)]
        discrete_logs = [0] + [powers.index(residue) for residue in range(1, prime)]
        residue = F.pmod(value, prime)
        exponent = F.sum(numeric_array_literal(discrete_logs)[residue] * times) % (
            prime - 1
        )
        product_mod_prime = F.when(F.min(residue) == 0, 0).otherwise(
            numeric_array_literal(powers)[exponent]
        )
        cofactor = _MODULUS // prime
        crt_sum += product_mod_prime * (cofactor * pow(cofactor, -1, prime))
    return crt_sum % _MODULUS
