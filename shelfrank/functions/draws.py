"""Deterministic random draws based only on a seed and a row's key columns.

Spark's built-in sampling depends on partitioning, and a retried task may produce a different sample.
Hashing the keys gives the same result in every job, batch or stream, without a shuffle or a stored
list of sampled users.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, conv, lit, md5, substring

SEED = 123

_HEX_DIGITS = 8
_HASH_RANGE = 16**_HEX_DIGITS


@dataclass(frozen=True)
class UniformDraw:
    """A uniform value in [0, 1): the first eight hex digits of an MD5 digest, divided by 2^32."""

    digest: Column

    @property
    def value(self) -> Column:
        """The draw as a double column."""
        return conv(substring(self.digest, 1, _HEX_DIGITS), 16, 10).cast(
            "long"
        ) / float(_HASH_RANGE)

    def below(self, probability: float) -> Column:
        """Evaluate ``value < probability`` by comparing hex strings, which is cheaper than parsing the digest."""
        if not 0 <= probability <= 1:
            raise ValueError(
                f"a fraction must lie between 0 and 1, not {probability!r}"
            )
        threshold = math.ceil(probability * _HASH_RANGE)
        return (
            lit(True)
            if threshold == _HASH_RANGE
            else self.digest < f"{threshold:0{_HEX_DIGITS}x}"
        )


def draw_uniform(salt: str, *keys: str, seed: int = SEED) -> UniformDraw:
    """Draw a uniform value by hashing ``seed:salt:key:key...``, treating null keys as empty strings.

    Draws with different salts are independent, so a user sample isn't biased towards a split.
    """
    key_strings = [coalesce(col(key).cast("string"), lit("")) for key in keys]
    return UniformDraw(md5(concat_ws(":", lit(f"{seed}:{salt}"), *key_strings)))
