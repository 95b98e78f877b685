"""Deterministic pseudo-random values hashed from the row key, stable across partitioning and task retries."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_literal, seconds

SECONDS_PER_DAY = 86_400


class SeededRandom:
    """Random column generator for one table, keyed by ``row_key``. Different labels give independent values."""

    def __init__(self, seed: int, table: str, *row_key: str):
        self._prefix = f"{seed}/{table}"
        self._row_key = row_key

    def bits(self, label: str) -> Column:
        """Return a uniformly distributed 64-bit hash."""
        return F.xxhash64(F.lit(f"{self._prefix}/{label}"), *self._row_key)

    def integer(self, label: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(label), F.lit(high - low + 1)) + low

    def decimal(self, label: str, low: int, high: int, scale: int) -> Column:
        """Return a random number with ``scale`` decimal places from ``low`` to ``high``, inclusive."""
        scale_factor = 10**scale
        return self.integer(label, low * scale_factor, high * scale_factor) * Decimal(
            1
        ).scaleb(-scale)

    def chance(self, label: str, percent: int) -> Column:
        return self.integer(label, 1, 100) <= percent

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), self.integer(label, 1, len(values)).cast("int")
        )

    def weighted_choice(self, label: str, weights: Mapping[str, int]) -> Column:
        population = F.concat(
            *[F.array_repeat(F.lit(value), weight) for value, weight in weights.items()]
        )
        return F.element_at(
            population, self.integer(label, 1, sum(weights.values())).cast("int")
        )

    def day(self, label: str, first_day: date, last_day: date) -> Column:
        return F.date_add(
            F.lit(first_day),
            self.integer(label, 0, (last_day - first_day).days).cast("int"),
        )

    def time(self, label: str, first_day: date, last_day: date) -> Column:
        """Return a random second-precision timestamp from the start of ``first_day`` to the end of ``last_day``."""
        total_seconds = ((last_day - first_day).days + 1) * SECONDS_PER_DAY
        return timestamp_ntz_literal(first_day) + seconds(
            self.integer(label, 0, total_seconds - 1)
        )
