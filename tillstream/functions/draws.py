"""Samplers for the random values used to enrich a sale: two suffixes, a card and an amount.

Each sample has a ``tag``, and samples with different tags are independent.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class Sampler(ABC):
    """Base class for random value samplers. A null input or an empty array yields null."""

    payload_fields: tuple[str, ...] = ()

    @abstractmethod
    def uniform(self, tag: str) -> Column:
        """Sample uniformly from [0, 1)."""

    def whole_number(self, tag: str, max_value: int) -> Column:
        """Sample uniformly between 0 and ``max_value`` and round to the nearest integer."""
        return F.floor(self.uniform(tag) * max_value + 0.5)

    def item(self, tag: str, items: Column) -> Column:
        """Sample one array element, with equal probability for each index."""
        return F.get(items, (self.uniform(tag) * F.array_size(items)).cast("int"))

    def share(self, tag: str, amount: Column) -> Column:
        """Sample a uniform fraction of ``amount``, rounded to two decimal places."""
        return F.round(self.uniform(tag) * amount, 2)


@dataclass(frozen=True)
class RandomSampler(Sampler):
    """Non-deterministic sampler. Values change on every evaluation, including batch replays."""

    def uniform(self, tag: str) -> Column:
        return F.rand()


@dataclass(frozen=True)
class OffsetSampler(Sampler):
    """Deterministic sampler keyed by ``seed`` and the sale's partition, offset and ``user_pos``.

    Every sale is sampled independently, including resends. A task or batch retried after a
    failure produces the same values as before.
    """

    seed: int = 0

    def uniform(self, tag: str) -> Column:
        hash_value = F.xxhash64(
            F.lit(f"{self.seed}|{tag}"), "msg_partition", "msg_offset", "user_pos"
        )
        return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


@dataclass(frozen=True)
class TokenSampler(Sampler):
    """Deterministic sampler keyed by the sender's token, so resent messages get the same values.

    Samples are derived from the first 32 bits of ``md5(token|user_pos|tag)`` without rounding
    error, so other systems can reproduce them.
    """

    payload_fields = ("seed",)

    def uniform(self, tag: str) -> Column:
        return self._bits(tag) / float(1 << 32)

    def item(self, tag: str, items: Column) -> Column:
        return F.get(items, F.try_mod(self._bits(tag), F.array_size(items)).cast("int"))

    def share(self, tag: str, amount: Column) -> Column:
        cents = (F.abs(amount).try_cast("decimal(18,2)") * 100).cast("decimal(18,0)")
        sampled_cents = F.call_function(
            "div", cents * self._bits(tag) + (1 << 31), F.lit(1 << 32)
        )
        signed_cents = F.when(amount < 0, -sampled_cents).otherwise(sampled_cents)
        # Fall back to floating point on decimal overflow; doubles that large lack cent precision.
        return F.coalesce(signed_cents / 100, amount * self.uniform(tag))

    @staticmethod
    def _bits(tag: str) -> Column:
        token = F.coalesce("seed", F.lit(""))
        digest = F.md5(
            F.concat_ws("|", token, F.col("user_pos").cast("string"), F.lit(tag))
        )
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


DEFAULT_SAMPLER = OffsetSampler()
