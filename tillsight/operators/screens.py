"""Size-bounded Bloom filters for pre-filtering rows map-side, without shuffling them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillsight.functions.expressions import aliased_exprs
from tillsight.storage.scratch import materialize

# Each key sets its flag bits in every word of one block. At this load factor, the false positive
# rate is below 1 in 10,000.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 16
_BLOCK_BYTES = 104


@dataclass(frozen=True)
class Screen:
    """A blocked Bloom filter that stores ``width`` flag bits per key hash.

    It has no false negatives, but its false positive rate grows as it fills. Callers must
    therefore verify matches with an exact comparison.
    """

    blocks: DataFrame
    size: int
    width: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_hash: str,
        max_bytes: int,
        flags: str = "1L",
        width: int = 1,
    ) -> "Screen":
        """Build a filter of at most ``max_bytes`` from each row's ``key_hash`` and ``flags``."""
        num_blocks = max(
            min(df.count() // _KEYS_PER_BLOCK, max_bytes // _BLOCK_BYTES), 1
        )
        word_aggs = {
            word: f"bit_or(shiftleft(_flags, {offset}))"
            for word, offset in _bit_positions(width).items()
        }
        hashes = df.select(*aliased_exprs(_hash=key_hash, _flags=flags))
        blocks = hashes.groupBy(
            *aliased_exprs(_block=f"pmod(_hash, {num_blocks})")
        ).agg(*aliased_exprs(**word_aggs))
        return cls(materialize(blocks), num_blocks, width)

    def flagged(self, df: DataFrame, key_hash: str) -> DataFrame:
        """Add ``_flags``, a superset of the flag bits stored for the row's ``key_hash``."""
        join_condition = expr(f"pmod(_hash, {self.size}) = _block")
        hashed = df.select("*", *aliased_exprs(_hash=key_hash))
        joined = hashed.join(broadcast(self.blocks), join_condition, "left")
        common_bits = " & ".join(
            f"shiftright({word}, {offset})"
            for word, offset in _bit_positions(self.width).items()
        )
        flags = aliased_exprs(
            _flags=f"coalesce({common_bits} & {2**self.width - 1}, 0)"
        )
        return joined.select("*", *flags).drop("_hash", *self.blocks.columns)

    def split(self, df: DataFrame, key_hash: str) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``key_hash`` into definite non-matches and possible matches."""
        flagged = self.flagged(df, key_hash)
        unmatched = flagged.filter("_flags = 0")
        candidates = flagged.filter("_flags > 0")
        return unmatched.drop("_flags"), candidates.drop("_flags")


def _bit_positions(width: int) -> dict[str, str]:
    """Map each word column to a SQL expression for the bit offset of the flags of ``_hash``."""
    return {
        f"_word{n}": f"pmod(hash(_hash, {n}), {65 - width})"
        for n in range(_WORDS_PER_BLOCK)
    }
