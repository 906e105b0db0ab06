"""Fact corrections for dimensions that are restated by late-arriving changes.

These facts are appended as usual, but retain their source columns and get a row ID. When a fact
later matches different dimension versions, loses its match or gains one, a row is upserted into a
small corrections table and overrides the original on read. The facts are never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innstar.functions.clock import timestamp_ntz_literal
from innstar.operators.facts import fact_columns
from innstar.operators.frames import union_all
from innstar.operators.skew import lookup_join, shared_sample
from innstar.sources.load_log import Load, LoadLog
from innstar.sources.scratch import materialize
from innstar.sources.tables import AppendTable, UpsertTable
from innstar.specs import Fact

CORRECTION_COLUMNS = {"loaded_in": "int", "fault": "string", "action": "string"}


class CorrectedFacts(AppendTable):
    """A fact table whose corrections are merged on read.

    The corrections run number is the sum of the dimensions' run numbers, so it increases whenever
    any dimension is loaded, even if each is fed by a separate stream.
    """

    def __init__(self, log: LoadLog, fact: Fact):
        super().__init__(log, fact.name, fact_columns(fact) | fact.schema, fact.schema)
        self.fact = fact
        self.corrections = UpsertTable(
            log,
            f"{fact.name}_corrections",
            self.columns | CORRECTION_COLUMNS,
            [fact.row_id],
        )

    def read(self, after_run: int = 0, until_run: int | None = None) -> DataFrame:
        matched = self.corrected(after_run, until_run).filter("reason IS NULL")
        return matched.select(*self.columns, "run_number")

    def quarantine(self) -> DataFrame:
        unmatched = self.corrected().filter("reason IS NOT NULL")
        return unmatched.select(*self.fact.schema, "reason", "run_number")

    def corrected(self, after_run: int = 0, until_run: int | None = None) -> DataFrame:
        """Return all facts with corrections applied. Unmatched facts have a ``reason``.

        ``action`` describes the latest correction: 'rekeyed', 'added' or 'withdrawn'. It is
        'kept' for a fact that has never been corrected.
        """
        appended = self.batches(self.attempts(after_run, until_run)).selectExpr(
            *self.columns, "run_number", "reason", "'kept' AS action"
        )
        as_of = None if until_run is None else until_run * len(self.fact.dimensions)
        if not self.log.last_success(self.corrections.name, as_of).change_runs:
            return appended
        changed = self.corrections.read(as_of).selectExpr(
            *self.columns, "loaded_in AS run_number", "fault AS reason", "action"
        )
        unchanged = appended.join(
            changed.select(self.fact.row_id), self.fact.row_id, "left_anti"
        )
        upper_bound = "run_number" if until_run is None else until_run
        in_range = changed.filter(
            f"run_number BETWEEN {after_run + 1} AND {upper_bound}"
        )
        return in_range.unionByName(unchanged)

    def correct(
        self,
        load: Load,
        restated: Mapping[str, DataFrame],
        rekey: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rekey the facts affected by ``restated`` and return the number of corrections written.

        ``restated`` maps each dimension's key column to its newly written rows. The scan skips
        facts older than the earliest change, so changes that arrive on time are cheap.
        """
        fact, changed_at = self.fact, self.fact.changed_at
        changes = union_all(df.select("differs_from") for df in restated.values())
        earliest = changes.agg(F.min("differs_from")).first()[0]
        if earliest is None:
            return 0
        joined = recent = self.corrected().filter(
            col(changed_at) >= timestamp_ntz_literal(earliest)
        )
        with shared_sample(recent.select(*restated)) as sample:
            for key, df in restated.items():
                earliest_by_key = df.groupBy(key).agg(
                    F.min("differs_from").alias(f"_since_{key}")
                )
                joined = lookup_join(joined, earliest_by_key, [key], "left", sample)
        surrogate_keys = [dimension.surrogate_key for dimension in fact.dimensions]
        versions = f"if(reason IS NULL, array({', '.join(surrogate_keys)}), NULL)"
        is_affected = " OR ".join(f"{changed_at} >= _since_{key}" for key in restated)
        candidates = joined.filter(is_affected).selectExpr(
            *(name for name in self.columns if name not in surrogate_keys),
            "run_number AS loaded_in",
            f"{versions} AS _before",
        )
        action = "if(reason IS NOT NULL, 'withdrawn', if(_before IS NULL, 'added', 'rekeyed'))"
        changed = rekey(materialize(candidates)).filter(f"NOT (_before <=> {versions})")
        df = changed.selectExpr(
            *self.columns, "loaded_in", "reason AS fault", f"{action} AS action"
        )
        return self.corrections.write(load, df)["accepted"]
