"""Number helpers: primality, prime factors, last digit and IPv4 addresses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType

# Magnitudes below this are tested by trial division inside generated code; the
# divisor array then holds at most about 23,000 odd numbers.
NATIVE_PRIME_LIMIT = 1 << 31


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_prime_small(c) -> Column:
    """Exact primality of |n| for |n| < 2^31 by odd trial division (JVM-side)."""
    n = F.abs(_col(c).cast("bigint"))
    root = F.floor(F.sqrt(n.cast("double"))).cast("bigint")
    odd_divides = F.exists(F.sequence(F.lit(3).cast("bigint"), F.greatest(root, F.lit(3).cast("bigint")), F.lit(2).cast("bigint")),
                           lambda d: (d <= root) & (n % d == 0))
    return (F.when(n < 2, F.lit(False))
            .when(n < 4, F.lit(True))
            .when(n % 2 == 0, F.lit(False))
            .otherwise(~odd_divides))


# Witnesses that make Miller-Rabin exact for every 64-bit integer.
MR_BASES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def is_prime_int(n: int) -> bool:
    """Deterministic Miller-Rabin for |n| < 2^64."""
    n = abs(int(n))
    if n < 2:
        return False
    for p in MR_BASES:
        if n % p == 0:
            return n == p
    d, s = n - 1, 0
    while d % 2 == 0:
        d //= 2
        s += 1
    for a in MR_BASES:
        x = pow(a, d, n)
        if x in (1, n - 1):
            continue
        for _ in range(s - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


@F.pandas_udf(BooleanType())
def is_prime_udf(values: pd.Series) -> pd.Series:
    """Arrow-batched primality for magnitudes beyond the native limit."""
    return values.map(lambda v: None if pd.isna(v) else is_prime_int(int(v))).astype("boolean")


def filter_prime(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose absolute value is prime; nulls are dropped.

    Small magnitudes (the common case) are decided by a JVM expression; the rare
    larger ones take the Arrow-batched exact test, in a separate branch so the
    Python worker sees only those rows.
    """
    magnitude = F.abs(F.col(col).cast("bigint"))
    small = df.where(F.col(col).isNotNull() & (magnitude < NATIVE_PRIME_LIMIT)).where(is_prime_small(col))
    large = df.where(F.col(col).isNotNull() & (magnitude >= NATIVE_PRIME_LIMIT)).where(is_prime_udf(F.col(col)))
    return small.unionByName(large)


def last_digit(c) -> Column:
    """Last character of the decimal text of a number, as text ('7' for -7)."""
    return F.substring(_col(c).cast("string"), -1, 1)


def _pollard_rho(n: int) -> int:
    if n % 2 == 0:
        return 2
    c = 1
    while True:
        x = y = 2
        d = 1
        while d == 1:
            x = (x * x + c) % n
            y = (y * y + c) % n
            y = (y * y + c) % n
            d = _gcd(abs(x - y), n)
        if d != n:
            return d
        c += 1


def _gcd(a: int, b: int) -> int:
    while b:
        a, b = b, a % b
    return a


def prime_factors_int(n: int) -> list[int]:
    """Prime factors of n with multiplicity, ascending; empty below 2."""
    n = int(n)
    if n < 2:
        return []
    out: list[int] = []
    for p in (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37):
        while n % p == 0:
            out.append(p)
            n //= p
    stack = [n] if n > 1 else []
    while stack:
        m = stack.pop()
        if m == 1:
            continue
        if is_prime_int(m):
            out.append(m)
            continue
        d = _pollard_rho(m)
        stack.extend([d, m // d])
    return sorted(out)


# Dotted IPv4 with four decimal parts; each part is range-checked separately.
IPV4_PATTERN = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def ipv4_to_long(c) -> Column:
    """a.b.c.d to a*2^24 + b*2^16 + c*2^8 + d; null unless every part is 0..255."""
    col = _col(c)
    parts = [F.regexp_extract(col, IPV4_PATTERN, i).try_cast("bigint") for i in range(1, 5)]
    valid = col.rlike(IPV4_PATTERN)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, value)
