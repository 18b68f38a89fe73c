"""Apply a form's manual correction rules. Each kind of rule takes one join, regardless of the number of rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.cleaning import chains
from nightcatch.forms import Form
from nightcatch.functions.text import sql_literal
from nightcatch.operators.sieve import should_use_bloom_filter
from nightcatch.session import get_size_limit
from nightcatch.sources.storage import input_size_exceeds


@dataclass(frozen=True)
class Corrections:
    """The rules of one form, resolved into a record lookup and a session lookup (empty if the form has no sessions).

    Both are materialized, so Spark knows their sizes when it chooses a join strategy.

    Attributes:
        sifts: Whether the lookups are broadcast, so that a large table can be corrected twice (to prefilter it) instead
            of being shuffled.
        record_fields, session_fields: The columns that each kind of rule sets, or None if not yet collected.
    """

    form: Form
    by_record: DataFrame
    by_session: DataFrame
    sifts: bool = False
    record_fields: frozenset[str] | None = None
    session_fields: frozenset[str] | None = None

    @classmethod
    def of_forms(
        cls, forms: Sequence[Form], rules: DataFrame
    ) -> dict[Form, Corrections]:
        """Resolve the rules of several forms together."""
        rules = rules.where(F.col("form").isin([form.name for form in forms]))
        resolved = chains.resolve_chains(
            chains.build_session_steps(rules).unionByName(
                chains.build_record_steps(rules)
            )
        )
        excluded = f"map_contains_key(chain.patch, '{chains.EXCLUDED}') AS excluded"

        def build_lookup(form: Form, key: str, *columns: str) -> DataFrame:
            form_chains = resolved.where(
                f"form = {sql_literal(form.name)} AND key_column = '{key}'"
            )
            return form_chains.selectExpr(f"key AS {key}", *columns)

        return {
            form: cls(
                form,
                build_lookup(form, "uniqueid", "chain.patch", excluded),
                build_lookup(form, "session_id", "chain"),
            )
            for form in forms
        }

    @classmethod
    def of(cls, form: Form, rules: DataFrame) -> Corrections:
        """Resolve the rules of one form."""
        return cls.of_forms([form], rules)[form]

    def suited_to(self, df: DataFrame) -> Corrections:
        """Return these corrections, with broadcast hints if ``df`` is large and the rules are within the size limit.

        Spark estimates each lookup at the size of all forms' rules combined, so without a hint it would soon fall back
        to a shuffle join. When broadcasting, columns that no rule sets are skipped, because the generated code for
        patching every column is too large for Java to compile.
        """
        max_bytes = get_size_limit(df.sparkSession, "broadcastRuleBytes")
        if not should_use_bloom_filter(df) or input_size_exceeds(
            self.by_record, max_bytes
        ):
            return self
        record_fields_df = self.by_record.selectExpr(
            "explode(map_keys(patch)) AS of_record"
        )
        session_fields_df = self.by_session.selectExpr(
            "explode(map_keys(chain.patch)) AS of_session"
        )
        fields_df = record_fields_df.unionByName(
            session_fields_df, allowMissingColumns=True
        )
        declared_fields = (
            fields_df.where(F.coalesce(*fields_df.columns).isin(*self.form.declared))
            .distinct()
            .collect()
        )
        return replace(
            self,
            by_record=F.broadcast(self.by_record),
            by_session=F.broadcast(self.by_session),
            sifts=True,
            record_fields=frozenset(
                row.of_record for row in declared_fields if row.of_record
            ),
            session_fields=frozenset(
                row.of_session for row in declared_fields if row.of_session
            ),
        )

    def rename_sessions(self, df: DataFrame) -> DataFrame:
        """Apply the session rules."""
        if self.form not in chains.SESSION_FORMS:
            return df
        location_cond = chains.matches_location_sql(
            "chain", "clocation" if self.form in chains.LOCATION_FORMS else "NULL"
        )
        joined = df.join(
            self.by_session.toDF("named", "chain"),
            F.expr(f"session_id = named AND {location_cond}"),
            "left",
        )
        return self._patched(joined, "chain.patch", self.session_fields, df.columns)

    def fix_records(self, df: DataFrame) -> DataFrame:
        """Apply the record rules, and flag the rows that match an exclusion as ``excluded``."""
        joined = df.join(self.by_record, "uniqueid", "left")
        columns = [*df.columns, "coalesce(excluded, false) AS excluded"]
        return self._patched(joined, "patch", self.record_fields, columns)

    def _patched(
        self,
        df: DataFrame,
        patch: str,
        fields: frozenset[str] | None,
        columns: list[str],
    ) -> DataFrame:
        patchable_columns = self.form.declared if fields is None else fields
        return df.selectExpr(
            *(
                (
                    f"IF(map_contains_key({patch}, '{column}'), {patch}['{column}'], {column}) AS {column}"
                    if column in patchable_columns and column != "uniqueid"
                    else column
                )
                for column in columns
            )
        )
