"""Reconcile the staging layer with its source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from innstar.operators.frames import union_all
from innstar.operators.validation import IS_ORPHAN
from innstar.plans.stage import Extract, Stage
from innstar.sources.feeds import Source
from innstar.sources.load_log import Load
from innstar.sources.sizes import reusable
from innstar.specs import Feed

COUNT_EXPRESSIONS = {
    "missed": "count_if(_missed)",
    "recovered": "count_if(_missed AND reason IS NULL)",
    "released": "count_if(NOT _missed AND reason IS NULL)",
}


def backfill(
    stage: Stage, source: Source, tables: Sequence[Feed], run_time: datetime
) -> list[Load]:
    """Stage missed source rows, and quarantined orphans whose parents now exist, as a new run.

    Full tables are compared on all columns, including duplicates, so a row is found regardless of
    why it was missed. This shuffles both sides, so run it occasionally rather than hourly.
    Watermarks do not advance, and rows backfilled from beyond them are not staged again later.
    """

    def build_extract(table: Feed) -> Extract:
        target = stage.table(table)
        source_df = source.read(table)
        missed = source_df.exceptAll(
            target.held().filter(target.is_typed).select(*source_df.columns)
        )
        missed = union_all(
            [target.stamped(missed, run_time), *target.new_lines(source, run_time)]
        )
        orphans = target.quarantine().filter(IS_ORPHAN).drop("reason", "run_number")
        candidates = missed.selectExpr("*", "true AS _missed").unionByName(
            target.stamped(orphans, run_time).selectExpr("*", "false AS _missed")
        )
        watermark_column = stage.log.last_success(table.name).watermark_column
        if watermark_column is None:
            raise LookupError(f"{table.name} has had no regular load to reconcile")
        return Extract(
            lambda: reusable(candidates),
            watermark_column,
            lambda _: None,
            retries_orphans=True,
            counts=COUNT_EXPRESSIONS,
        )

    return stage.run(source, tables, run_time, build_extract)
