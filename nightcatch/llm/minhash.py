"""MinHash signatures (Broder, 1997).

A text's signature holds its minimum shingle hash under each of many permutations of the 64-bit integers.
Two signatures match at a given position with probability equal to the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from nightcatch.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_segment_ids,
    find_runs,
)
from nightcatch.llm.corpus import pack_other_columns, sanitize_text
from nightcatch.llm.words import slice_batches, shingle_hashes

SIGNATURE_DTYPE = np.dtype("<u4")
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """A MinHash hash family and its locality-sensitive hashing (LSH) band parameters.

    Texts with similarity ``s`` match in at least one band with probability ``1 - (1 - s ** band_rows) ** bands``.
    With the defaults, one in twenty million pairs with similarity 0.8 has no matching band.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of permutations, which is also the signature length."""
        return self.bands * self.band_rows

    def shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles, and the shingle count per text."""
        return shingle_hashes(texts, self.shingle_words)

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Compute each text's signature using the universal permutations ``a * x + b`` with odd ``a``."""
        coefficients = mix64(
            mix64(np.array([self.seed]))
            + np.arange(1, 2 * self.size + 1, dtype=np.uint64)
        )
        multipliers = coefficients[::2] | 1
        increments = coefficients[1::2]
        min_hashes = np.full(
            (self.size, len(counts)), np.iinfo(np.uint64).max, np.uint64
        )
        text_indices = lengths_to_segment_ids(counts)
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[offset : offset + _SHINGLE_BATCH_SIZE]
            starts, _ = find_runs(text_indices[offset : offset + _SHINGLE_BATCH_SIZE])
            permuted = np.empty_like(batch)
            batch_minima = np.empty((self.size, len(starts)), np.uint64)
            for multiplier, increment, row in zip(
                multipliers, increments, batch_minima
            ):
                np.multiply(batch, multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, starts, out=row)
            running_minima = min_hashes[
                :, text_indices[offset] : text_indices[offset] + len(starts)
            ]
            np.minimum(running_minima, batch_minima, out=running_minima)
        # Keep the low bits, because the high bits of a minimum are mostly zero.
        return to_binary_array(
            min_hashes.T.astype(SIGNATURE_DTYPE), np.arange(len(counts) + 1) * self.size
        )

    def band_keys(self, signature_col: str) -> Column:
        """Return an array column with one hash per band of the signature."""
        width = self.band_rows * SIGNATURE_DTYPE.itemsize
        keys = (
            f"xxhash64({band}, substr({signature_col}, {band * width + 1}, {width}))"
            for band in range(self.bands)
        )
        return F.expr(f"array({', '.join(keys)})")

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity of two texts as the fraction of positions where their signatures match."""
        width = SIGNATURE_DTYPE.itemsize
        starts = F.sequence(F.lit(1), F.lit(self.size * width), F.lit(width))
        matches = F.filter(
            starts,
            lambda start: F.substring(left_col, start, width)
            == F.substring(right_col, start, width),
        )
        return F.size(matches) / self.size


def compute_signatures(
    df: DataFrame, *text_cols: str, family: MinHash = MinHash()
) -> DataFrame:
    """Replace each given text column with the MinHash signature of its full text, placing these columns last.

    Texts that are identical or differ only in case or whitespace have the same signature. Null texts are treated as
    empty. All rows are preserved, including duplicates, as are all other columns regardless of their names.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, *aliases):
            encoded = pa.concat_arrays(
                [batch[alias] for alias in aliases]
            ).dictionary_encode()
            signatures = family.signatures(*family.shingles(encoded.dictionary)).take(
                encoded.indices
            )
            columns = [
                signatures.slice(i * len(batch), len(batch))
                for i in range(len(aliases))
            ]
            yield pa.record_batch([batch["other"], *columns], ["other", *aliases])

    aliases = {f"text_{i}": name for i, name in enumerate(text_cols)}
    input_df = df.select(
        pack_other_columns(df, *text_cols),
        *(sanitize_text(name).alias(alias) for alias, name in aliases.items()),
    )
    schema = StructType(
        [
            input_df.schema["other"],
            *(StructField(alias, BinaryType()) for alias in aliases),
        ]
    )
    return input_df.mapInArrow(hash_partition, schema).select(
        "other.*", *(F.col(alias).alias(name) for alias, name in aliases.items())
    )
