"""Eigenvalues and eigenvectors of symmetric matrices of whole numbers, without rounding until the last step.

The characteristic polynomial is computed modulo many primes and put together by the Chinese remainder theorem, so it is
exact. All its roots are real. For such a polynomial the sign changes of its coefficients count the positive roots,
repeated ones included, so moving the origin tells how many roots lie above any number: enough to close in on each root
by halving. Eigenvectors come from inverse iteration in long decimals on the almost singular matrix that a root leaves.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import prod
from typing import NamedTuple

import numpy as np

#: Significant bits of a root, and significant digits of the arithmetic that looks for its vectors.
ROOT_BITS, DIGITS = 110, 90


def is_prime(number: int) -> bool:
    """Whether an odd number below 2**32 is prime."""
    if any(number % small == 0 for small in (3, 5, 7, 11, 13)):
        return number in (3, 5, 7, 11, 13)
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1

    def passes(base: int) -> bool:
        power = pow(base, odd, number)
        return power == 1 or any(pow(base, odd << k, number) == number - 1 for k in range(twos))

    return number > 2 and all(passes(base) for base in (2, 7, 61) if base % number)


def enough_primes(matrix: np.ndarray) -> list[int]:
    """Primes below 2**31 whose product exceeds twice any coefficient of the characteristic polynomial.

    For eigenvalues of 0 or more, no coefficient exceeds ``(1 + trace / size) ** size``.
    """
    size = len(matrix)
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size
    primes, product, candidate = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo ``prime``, that of the highest power first."""
    size = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(1, size - 1):
        # Clear the column below the first subdiagonal, by row steps and the opposite column steps.
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        pivot = k + filled[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(1)) % prime
    # The polynomials of the leading parts of the matrix follow from those of smaller parts.
    parts = np.zeros((size + 1, size + 1), np.int64)
    parts[0, -1] = 1
    for k in range(size):
        parts[k + 1, :-1] = parts[k, 1:]
        chain = np.ones(k + 1, np.int64)
        for i in range(k - 1, -1, -1):
            chain[i] = chain[i + 1] * h[i + 1, i] % prime
        weights = chain * h[: k + 1, k] % prime
        parts[k + 1] = (parts[k + 1] - (weights[:, None] * parts[: k + 1] % prime).sum(0)) % prime
    return parts[size]


def join_remainders(remainders: dict[int, list[int]]) -> list[int]:
    """The whole numbers, negative ones too, that leave these remainders modulo each prime."""
    product = prod(remainders)
    weights = {prime: product // prime * pow(product // prime, -1, prime) for prime in remainders}
    joined = [sum(weights[p] * int(r) for p, r in zip(remainders, column, strict=True)) % product for column in zip(*remainders.values(), strict=True)]
    return [value - product if 2 * value > product else value for value in joined]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots exceed ``point``, repeated ones included. All roots must be real."""
    shifted = coefficients.copy()
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


class Root(NamedTuple):
    """A root between ``(low) / 2**scale`` and ``(low + 1) / 2**scale``, that end included."""

    low: int
    scale: int
    #: Roots in the same place, and which of them this one is, from 0.
    repeats: int
    number: int


def positive_root(coefficients: list[int], rank: int) -> Root | None:
    """The ``rank``-th largest positive root, from 0, to ``ROOT_BITS`` significant bits; none if there are fewer."""
    while coefficients[-1] == 0:
        coefficients = coefficients[:-1]
    degree = len(coefficients) - 1
    if rank >= degree:
        return None
    # The inverse roots add up to this ratio, so no root is smaller than its inverse.
    scale = ROOT_BITS + (abs(coefficients[-2]) // abs(coefficients[-1])).bit_length()
    scaled = [value << (scale * power) for power, value in enumerate(coefficients)]
    low, high = 0, -scaled[1]
    above_low, above_high = degree, 0

    def above(point: int) -> int:
        if above_low - above_high > 1:
            return roots_above(scaled, point)
        # One root is left. The sign at a point then tells on which side it lies.
        value = 0
        for coefficient in scaled:
            value = value * point + coefficient
        even = above_high if above_high % 2 == 0 else above_low
        return above_high if value == 0 else even if value > 0 else above_low + above_high - even

    while high - low > 1:
        middle = (low + high) // 2
        count = above(middle)
        if count > rank:
            low, above_low = middle, count
        else:
            high, above_high = middle, count
    return Root(low, scale, above_low - above_high, rank - above_high)


def root_vector(matrix: np.ndarray, root: Root) -> np.ndarray:
    """A unit eigenvector for ``root``. The vectors of a repeated root are at right angles to each other."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        rest = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        rest[np.diag_indices(size)] -= Decimal(2 * root.low + 1) / Decimal(2 ** (root.scale + 1))
        seeds = np.random.default_rng(7).integers(1, 1 << 30, (size, root.repeats))
        vectors = np.array([[Decimal(int(v)) for v in row] for row in seeds], object)
        factors = []
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(rest[k + i, k]))
            rest[[k, pivot]] = rest[[pivot, k]]
            if not rest[k, k]:
                rest[k, k] = Decimal(10) ** -DIGITS
            column = rest[k + 1 :, k] / rest[k, k]
            rest[k + 1 :, k:] -= column[:, None] * rest[k, k:]
            factors.append((pivot, column))
        for _ in range(3):
            for k, (pivot, column) in enumerate(factors):
                vectors[[k, pivot]] = vectors[[pivot, k]]
                vectors[k + 1 :] -= column[:, None] * vectors[k]
            for k in range(size - 1, -1, -1):
                vectors[k] = (vectors[k] - (rest[k, k + 1 :, None] * vectors[k + 1 :]).sum(0)) / rest[k, k]
            for j in range(root.repeats):
                for earlier in range(j):
                    vectors[:, j] -= (vectors[:, earlier] * vectors[:, j]).sum() * vectors[:, earlier]
                vectors[:, j] /= (vectors[:, j] * vectors[:, j]).sum().sqrt()
        return vectors[:, root.number].astype(np.float64)
