"""Keep the rows that a shuffle would not change out of it.

Most records have no copy, no rival and no later version, yet a window or a join moves them all, with every column.
A sieve is a Bloom filter of the keys that matter. It catches every row with such a key and about one in a hundred of
the others, and the exact step then runs on what was caught. So no result depends on it, nor on a hash being unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.session import get_size_limit
from nightcatch.sources.storage import input_size_exceeds
from nightcatch.sources.workspace import materialize_with_metrics

# A key sets one bit in each of the 64-bit words of one block. Each bit is chosen by six bits of a seed: a shift uses
# no more of its distance. Without masks and casts, the code of several sieves stays short enough for Java to compile.
_WORD_COLUMNS = tuple(f"_word{place}" for place in range(8))
_SEED_EXPRS = {"_seed0": "hash(_digest)", "_seed1": "hash(1, _digest)"}
_SELECT_WITH_SEEDS = ("*", *(f"{seed} AS {name}" for name, seed in _SEED_EXPRS.items()))
_BIT_EXPRS = tuple(
    f"shiftright({seed}, {8 * place})" for seed in _SEED_EXPRS for place in range(4)
)
_KEYS_PER_BLOCK = 48


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Whether the files behind the rows are so large that a sieve saves more than its own jobs cost."""
    return input_size_exceeds(rows, get_size_limit(rows.sparkSession, "unsiftedBytes"))


@dataclass(frozen=True)
class BloomFilter:
    """A set of keys in ``size`` blocks, which are broadcast.

    The size is bounded. Beyond ``sieveBlocks`` times 48 keys, a sieve catches more and more rows needlessly.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], expected: int) -> BloomFilter:
        """The sieve for the keys of some stored rows, of which there are roughly ``expected``."""
        return cls._of_digests(rows.selectExpr(_digest_expr(key)), expected)

    @classmethod
    def of_computed(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """The sieve for the keys of rows that should be computed only once. Only their hashes are stored."""
        digests, (count,) = materialize_with_metrics(
            rows.selectExpr(_digest_expr(key)), "count(*)"
        )
        return cls._of_digests(digests, count)

    @classmethod
    def of_repeats(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        within: Sequence[str] = (),
        also: str = "false",
    ) -> BloomFilter:
        """The sieve for the keys that several rows share. Only hashes are shuffled to find them.

        Args:
            within: Further columns in which two rows must agree to count.
            also: A SQL condition for rows whose key counts even if they are alone.
        """
        alike = rows.groupBy(
            F.expr(_digest_expr(key)), *([F.hash(*within)] if within else [])
        )
        repeats = (
            alike.agg(F.expr(f"sum(IF({also}, 2, 1)) AS _rows"))
            .where("_rows > 1")
            .select("_digest")
        )
        digests, (count,) = materialize_with_metrics(repeats, "count(*)")
        return cls._of_digests(digests, count)

    def mark(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add the column ``name``, which is false where the key is certainly not in the set.

        The parts of the key must have the types that the sieve was made with. Null equals null.
        """
        hashed = rows.selectExpr("*", _digest_expr(key)).selectExpr(*_SELECT_WITH_SEEDS)
        with_block = hashed.join(
            F.broadcast(self.blocks),
            F.expr(f"pmod(_digest, {self.size}) = _block"),
            "left",
        )
        all_set = " & ".join(
            f"shiftright({word}, {bit})" for word, bit in zip(_WORD_COLUMNS, _BIT_EXPRS)
        )
        marked = with_block.withColumn(name, F.expr(f"({all_set} & 1L) <=> 1L"))
        return marked.drop("_digest", "_block", *_SEED_EXPRS, *_WORD_COLUMNS)

    def split(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be in the set, and those whose key is not. Each part reads ``rows`` anew."""
        marked = self.mark(rows, key, "_caught")
        return marked.where("_caught").drop("_caught"), marked.where(
            "NOT _caught"
        ).drop("_caught")

    def catch(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """The rows whose key may be in the set. Rows with equal keys are all caught, or none is."""
        return self.split(rows, key)[0]

    @classmethod
    def _of_digests(cls, digests: DataFrame, expected: int) -> BloomFilter:
        size = (
            min(
                expected // _KEYS_PER_BLOCK,
                get_size_limit(digests.sparkSession, "sieveBlocks"),
            )
            | 1
        )
        # A digest is smaller than a block, so the digests are gathered first.
        gathered = digests.selectExpr(
            "_digest", f"pmod(_digest, {size}) AS _block"
        ).repartition("_block")
        words = (
            F.expr(f"bit_or(shiftleft(1L, {bit})) AS {word}")
            for word, bit in zip(_WORD_COLUMNS, _BIT_EXPRS)
        )
        return cls(
            gathered.selectExpr(*_SELECT_WITH_SEEDS).groupBy("_block").agg(*words), size
        )


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key another row has too and, of a large table, few others."""
    return (
        BloomFilter.of_repeats(rows, key).catch(rows, key)
        if should_use_bloom_filter(rows)
        else rows
    )


def _digest_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)}) AS _digest"
