"""Small corpora and brute-force reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from contextlib import closing

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "other",
    "row",
    "item",
    "shard",
    "rank",
    "size",
    "score",
    "offset",
    "part",
    "node",
    "toxic",
    "a.b`c",
)


def make_documents_df(spark, *rows: tuple) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, *rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of((text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_classes(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Compute ``doc_id``, ``class_id`` and ``n_links`` by comparing all document pairs."""
    shingles = [build_shingles(text) for _, text in rows]
    neighbors = [
        [
            j
            for j in range(len(rows))
            if j != i and jaccard(shingles[i], shingles[j]) >= threshold
        ]
        for i in range(len(rows))
    ]

    def find_class_id(start: int) -> int | None:
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack.extend(unvisited)
        return min(
            (rows[i][0] for i in visited if rows[i][0] is not None), default=None
        )

    return [
        (doc_id, find_class_id(i), len(neighbors[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def brute_force_remove_repeats(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Compute ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` by indexing every byte window."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", mask)],
                kept_bytes,
            )
        )
    return results


def letter_runs_of(text: str | None) -> list[str]:
    return [
        run.encode().lower().decode()
        for run in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def brute_force_variants(
    tokens: Iterable[str], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    """Compute ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` by trying every single-character edit."""
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbors = {
        word: {
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for char in alphabet
            for skip in (0, 1)
        }
        & counts.keys() - {word}
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def run_corpus_sql(folder: str, query: str) -> pa.Table:
    with closing(duckdb.connect()) as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(query))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
