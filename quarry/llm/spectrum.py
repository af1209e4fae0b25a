"""Eigenvalues and eigenvectors of symmetric integer matrices through the exact characteristic polynomial.

The polynomial is found modulo many primes, each by a reduction to Hessenberg form,
and put together by the Chinese remainder theorem. All of its roots are real and none
is negative, so by Descartes' rule the changes of sign of its shifted coefficients
count the roots above a point exactly. That isolates the roots; bisection then gives
them with UNIT more binary places than an integer.

The work grows with the fourth power of the dimension: it suits up to a few hundred.
"""

from __future__ import annotations

from itertools import pairwise
from math import comb, isqrt

import numpy as np

# Binary places of roots, and of the numbers that vectors are computed in.
UNIT, PLACES = 64, 192


def _is_prime(n: int) -> bool:
    """Fermat's test with enough bases for numbers below 2^32 (in the strong form)."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: int) -> list[int]:
    """The largest primes below 2^31 whose product has more than ``bits`` bits."""
    found, n, have = [], (1 << 31) - 1, 0
    while have <= bits:
        if _is_prime(n):
            found.append(n)
            have += n.bit_length() - 1
        n -= 2
    return found


def _modular_polynomials(residues: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial of one matrix per prime, lowest coefficient first."""
    a, d, every = residues.copy(), residues.shape[1], np.arange(len(primes))
    p1, p2 = primes[:, None], primes[:, None, None]
    for j in range(d - 2):  # clear column j below the first subdiagonal
        pivot = j + 1 + np.argmax(a[:, j + 1:, j] != 0, axis=1)
        for axis_swap in (a, a.transpose(0, 2, 1)):
            old = axis_swap[every, j + 1].copy()
            axis_swap[every, j + 1] = axis_swap[every, pivot]
            axis_swap[every, pivot] = old
        inverse = np.array([pow(int(x), -1, int(p)) if x else 0 for x, p in zip(a[:, j + 1, j], primes)])
        share = a[:, j + 2:, j] * inverse[:, None] % p1
        a[:, j + 2:] = (a[:, j + 2:] - share[:, :, None] * a[:, j + 1:j + 2]) % p2
        a[:, :, j + 1] = (a[:, :, j + 1] + (a[:, :, j + 2:] * share[:, None, :] % p2).sum(axis=2)) % p1
    found = np.zeros((d + 1, len(primes), d + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(d):  # expand the determinant of the leading minors
        now = np.zeros_like(found[0])
        now[:, 1:] = found[k, :, :-1]
        now = (now - a[:, k, k, None] * found[k]) % p1
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % primes
            now = (now - (below * a[:, i, k] % primes)[:, None] * found[i]) % p1
        found[k + 1] = now
    return found[d]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(x - matrix), lowest first, for a positive semidefinite integer matrix."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient exceeds the one for equal eigenvalues (Maclaurin's inequality).
    largest = max(comb(d, k) * -(-trace ** k // d ** k) for k in range(d + 1))
    primes = _primes(largest.bit_length() + 1)
    residues = np.array([[[x % p for x in row] for row in matrix] for p in primes], np.int64)
    found = _modular_polynomials(residues, np.array(primes))
    product = 1
    for p in primes:
        product *= p
    shares = [product // p * pow(product // p, -1, p) for p in primes]
    whole = [sum(int(r) * s for r, s in zip(column, shares)) % product for column in found.T]
    return [c - product if 2 * c > product else c for c in whole]


def _value(polynomial: list[int], x: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are larger than ``x``, each counted as often as it occurs."""
    shifted = np.array([c * x ** k for k, c in enumerate(polynomial)] if x else polynomial, object)
    if x:  # in units of x, so that the shift is by one: sums from the highest coefficient down
        for i in range(len(shifted) - 1):
            shifted[i:] = np.add.accumulate(shifted[i:][::-1])[::-1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in pairwise(signs))


def _root_within(polynomial: list[int], low: int, high: int) -> int:
    """The only root above ``low`` and up to ``high``, rounded up."""
    end = _value(polynomial, high)
    while end and high - low > 1:
        middle = (low + high) // 2
        now = _value(polynomial, middle)
        if not now:
            return middle
        low, high = (low, middle) if (now > 0) == (end > 0) else (middle, high)
    return high


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots in units of 2^-UNIT, falling; multiple roots are repeated.

    All roots must be real and none negative.
    """
    degree = len(polynomial) - 1
    scaled = [c << UNIT * (degree - k) for k, c in enumerate(polynomial)]
    found, waiting = [], [(0, -scaled[degree - 1], _roots_above(scaled, 0), 0)]  # up to the sum of all roots
    while waiting and len(found) < count:
        low, high, above_low, above_high = waiting.pop()
        held = above_low - above_high
        if held == 1:
            found.append(_root_within(scaled, low, high))
        elif held and high - low <= 1:
            found += [high] * held
        elif held:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return (found + [0] * degree)[:min(count, degree)]


def _triangular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrix as a product of triangular ones, both in one array, and the order of its rows."""
    a, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1  # singular by design: the smallest number stands for zero
        share = (a[k + 1:, k] << PLACES) // a[k, k]
        a[k + 1:, k + 1:] -= np.outer(share, a[k, k + 1:]) >> PLACES
        a[k + 1:, k] = share
    return a, order


def _unit(x: np.ndarray) -> np.ndarray:
    return (x << PLACES) // max(1, isqrt(int((x * x).sum())))


def unit_eigenvectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """One column per root: unit vectors that the matrix stretches by it, at right angles to each other.

    Inverse iteration finds them in the null space of matrix - root. Its numbers are
    integers with PLACES binary places, so close roots stay apart. The largest entry is positive.
    """
    whole = np.array(matrix, object) << UNIT
    found, random = [], np.random.default_rng(7)
    for i, root in enumerate(roots):
        a, order = _triangular(whole - np.diag(np.array([root] * len(whole), object)))
        same = [x for x, r in zip(found, roots) if r == root]
        x = np.array([int(v) << (PLACES - 30) for v in random.integers(1, 1 << 30, len(whole))], object)
        for _ in range(2):
            x = x[order]
            for k in range(len(x)):
                x[k + 1:] -= a[k + 1:, k] * x[k] >> PLACES
            x <<= PLACES
            for k in range(len(x) - 1, -1, -1):
                x[k] = (x[k] - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
            x = _unit(x)
            for other in same * 2:
                x = _unit(x - (other * ((x * other).sum() >> PLACES) >> PLACES))
        found.append(x)
    columns = np.array([[int(v) / (1 << PLACES) for v in x] for x in found]).reshape(len(found), len(whole)).T
    return columns * np.sign(columns[np.abs(columns).argmax(axis=0), np.arange(len(found))])
