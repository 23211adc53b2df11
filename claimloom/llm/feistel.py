"""Keyed permutations of integer ranges, as column expressions (Black and Rogaway, CT-RSA 2002)."""

import hashlib
import hmac
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.llm.expressions import let

N_ROUNDS = 10
# Keys appear as literals in the query plan. Set ``spark.sql.redaction.string.regex`` to this to redact them from logs.
KEY_PATTERN = "pii-key-[0-9a-f]+"


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network keyed by ``key``. Set ``inverse`` to decrypt. Each ``domain`` has an independent permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the key is empty")

    def digest(self, domain: str, *values: Column) -> Column:
        """Return a keyed hash of the values as a 64-character hex string."""
        subkey = hmac.new(
            self.key.encode(), domain.encode(), hashlib.sha256
        ).hexdigest()
        return F.sha2(
            F.concat_ws(
                ":",
                F.lit(f"pii-key-{subkey}"),
                *[value.cast("string") for value in values],
            ),
            256,
        )

    def permute(
        self, domain: str, number: Column, n_high: Column | int, n_low: Column | int
    ) -> Column:
        """Apply a keyed permutation of the integer range ``[0, n_high * n_low)`` to ``number``.

        The number is split into two halves, and alternating rounds add a keyed hash of one half to the other. Each
        half is reduced modulo its own size, so results always stay in range and no cycle walking is needed.
        """
        n_high, n_low = F.lit(n_high).cast("bigint"), F.lit(n_low).cast("bigint")
        rounds, sign = (
            (range(N_ROUNDS)[::-1], -1) if self.inverse else (range(N_ROUNDS), 1)
        )

        def update_half(
            halves: Column, round_idx: Column, target: str, source: str, modulus: Column
        ) -> Column:
            offset = F.conv(
                F.substring(
                    self.digest(domain, n_high, n_low, round_idx, halves[source]), 1, 15
                ),
                16,
                10,
            )
            return halves.withField(
                target, F.pmod(halves[target] + sign * offset.cast("bigint"), modulus)
            )

        def apply_round(halves: Column, round_idx: Column) -> Column:
            return F.when(
                round_idx % 2 == 0,
                update_half(halves, round_idx, "high", "low", n_high),
            ).otherwise(update_half(halves, round_idx, "low", "high", n_low))

        def split_halves(value: Column) -> Column:
            return F.struct(
                integer_divide(value, n_low).alias("high"), (value % n_low).alias("low")
            )

        initial = let(number.cast("bigint"), split_halves)
        return F.aggregate(
            F.lit(list(rounds)),
            initial,
            apply_round,
            lambda halves: halves["high"] * n_low + halves["low"],
        )


def integer_divide(number: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact for values beyond double precision."""
    return F.call_function("div", number, F.lit(divisor))
