"""SQL expressions that generate deterministic pseudorandom values.

Each value is a hash of a seed, a salt and the row key. Unlike ``rand``, it does not depend on
partitioning or row order, so task retries and reruns produce the same values. Different salts
produce independent values.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from tillsight.functions.expressions import double, comma_separated

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator for rows identified by the ``key`` columns."""

    key: tuple[str, ...]
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> str:
        """Generate a pseudorandom 64-bit integer."""
        return f"xxhash64({int(self.seed)}L, '{salt}', {comma_separated(self.key)})"

    def uniform(self, salt: str) -> str:
        """Generate a uniformly distributed double in [0, 1)."""
        return f"(shiftrightunsigned({self.bits(salt)}, 11) / {double(2.0**53)})"

    def integer(self, salt: str, low: str | int, high: str | int) -> str:
        """Generate an integer between ``low`` and ``high``, inclusive."""
        return f"({low} + pmod({self.bits(salt)}, ({high}) - ({low}) + 1))"

    def chance(self, salt: str, probability: float) -> str:
        """Generate a boolean that is true with the given probability."""
        return f"({self.uniform(salt)} < {double(probability)})"

    def bootstrap_copies(self, salt: str) -> str:
        """Generate a row's occurrence count in a bootstrap resample, distributed as Poisson(1)."""
        cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
        thresholds = comma_separated(double(probability) for probability in cdf)
        return (
            f"size(filter(array({thresholds}), step -> step <= {self.uniform(salt)}))"
        )
