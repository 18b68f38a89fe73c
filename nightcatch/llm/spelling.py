"""Group the spelling variants in a corpus by canonical form.

A word's canonical *form* is the most frequent word at edit distance one, provided it is much more frequent than the
word itself. Following forms transitively leads to a *root*, and words with the same root make up a group. Neighbouring
words are found by :mod:`nightcatch.llm.one_edit`.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.llm.corpus import managed_intermediate_storage
from nightcatch.llm.one_edit import one_edit_pairs
from nightcatch.operators.lookups import lookup_join
from nightcatch.sources.workspace import materialize, materialize_with_metrics

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_letter_runs(
    docs: DataFrame, pattern: str = LETTER_RUN_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of letters in the full ``text``, lowercasing only A to Z.

    Null or empty text produces no rows, and duplicate rows produce duplicate words. Other columns are dropped.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    # translate() is slow, so use it only for runs that contain non-ASCII letters.
    translated = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(
        translated
    )
    # explode() blocks predicate pushdown, so the word is computed once however often downstream filters reference it.
    return matches.select("doc_id", F.explode(F.array(word)).alias("word"))


def group_variants(
    occurrences: DataFrame,
    *,
    shortest: int = 6,
    fewest: int = 5,
    dominance: int = 5,
    cell_letters: int = 1 << 19,
) -> DataFrame:
    """Count words, find all pairs at edit distance one, and assign each word its canonical form and root.

    Each row, including duplicates, counts as one occurrence of its ``word``; null and empty words are ignored. Words
    may be of any length, provided each fits in a task. Ties between equally frequent neighbours are broken by
    code-point order. Other columns are dropped, and empty input produces an empty result.

    Args:
        shortest, fewest: Minimum length in code points and minimum occurrence count for a word to be included.
        dominance: Minimum ratio of the canonical form's count to the word's count.
        cell_letters: Approximate number of letters searched per task. Does not affect the result.

    Returns:
        One row per ``word`` with its ``form``, ``root``, count ``n``, neighbour count ``n_near`` and form count
        ``form_n``. A word with no canonical form has null ``form`` and ``form_n``, and is its own root.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its word, or forms could lead in a circle."
        )
    with managed_intermediate_storage(occurrences.sparkSession) as persist_result:
        eligible_words = occurrences.select("word").where(
            F.length("word") >= max(shortest, 1)
        )
        word_counts = materialize(
            eligible_words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .where(F.col("n") >= fewest)
        )
        neighbours = materialize(
            one_edit_pairs(word_counts, cell_letters=cell_letters)
            .selectExpr(
                "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
            )
            .groupBy("word", "n")
            .agg(
                F.count("*").alias("n_near"),
                F.expr("min(struct(-near_n, near, near_n)) AS best"),
            )
            .select(
                "word",
                "n_near",
                F.when(
                    F.col("best.near_n") >= dominance * F.col("n"), F.col("best")
                ).alias("of"),
            )
            .selectExpr("word", "n_near", "of.near AS form", "of.near_n AS form_n")
        )
        roots = _resolve_root_forms(
            neighbours.where("form IS NOT NULL").selectExpr("word", "form AS root")
        )
        return persist_result(
            word_counts.join(neighbours, "word", "left")
            .join(roots, "word", "left")
            .selectExpr(
                "word",
                "form",
                "coalesce(root, word) AS root",
                "n",
                "zeroifnull(n_near) AS n_near",
                "form_n",
            )
        )


def _resolve_root_forms(edges: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    while True:
        joined_df = lookup_join(edges, edges.toDF("root", "further"), ["root"])
        materialized_df, (num_updated,) = materialize_with_metrics(
            joined_df, "count(further)"
        )
        edges = materialized_df.selectExpr("word", "coalesce(further, root) AS root")
        if not num_updated:
            return edges
