"""Vehicle assignment history, where each new assignment closes the previous one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tripmill.operators.joins import with_group_aggregates
from tripmill.operators.keys import find_new_rows, insert_if_absent
from tripmill.operators.windows import with_bounded_window
from tripmill.plans.operational.tables import VEHICLE_ASSIGNMENTS
from tripmill.schema import Field
from tripmill.scratch import scratch_scope, stage
from tripmill.sources.table import Table

# ``stated_end`` is the end time from the source; ``unassigned_at`` is the effective end time.
VEHICLE_HISTORY = VEHICLE_ASSIGNMENTS.renamed("vehicle_history").with_fields(
    Field("stated_end", "timestamp_ntz", nullable=True)
)
QUARANTINED_ASSIGNMENTS = VEHICLE_ASSIGNMENTS.renamed(
    "set_aside_assignments"
).with_fields(Field("reason", "string"))


@dataclass(frozen=True)
class VehicleHistory:
    """Non-overlapping assignment periods per vehicle, with at most one open, stored under ``root``.

    The result is independent of how the assignments are batched and the order in which they are loaded.
    """

    spark: SparkSession
    root: str

    @property
    def table(self) -> Table:
        return Table.under(self.spark, self.root, VEHICLE_HISTORY)

    @property
    def set_aside(self) -> Table:
        """Quarantined assignments: ``reversed``, or with the ``same_start`` as a lower ID for the same vehicle."""
        return Table.under(self.spark, self.root, QUARANTINED_ASSIGNMENTS)

    def periods(self) -> DataFrame:
        """Return the stored assignments, with ``was_cut`` flagging those truncated by the next assignment."""
        is_truncated = ~F.col("unassigned_at").eqNullSafe(F.col("stated_end"))
        return self.table.read().select(
            *VEHICLE_ASSIGNMENTS.columns, is_truncated.alias("was_cut")
        )

    def apply(self, assignments: DataFrame) -> None:
        """Merge new assignments into the history, rewriting it only for the affected vehicles.

        The history is written last and atomically, so an interrupted load is safe to rerun.
        """
        with scratch_scope(self.spark):
            candidates = find_new_rows(
                self.table, VEHICLE_ASSIGNMENTS.conform(assignments), ["assignment_id"]
            )
            new = stage(
                candidates.join(
                    self.set_aside.read(), "assignment_id", "left_anti"
                ).distinct()
            )
            if new.isEmpty():
                return
            existing = self.table.read().join(
                stage(new.select("vehicle_id").distinct()), "vehicle_id", "left_semi"
            )
            originals = existing.drop("unassigned_at").withColumnRenamed(
                "stated_end", "unassigned_at"
            )
            flagged = stage(_with_quarantine_reason(new.unionByName(originals)))
            insert_if_absent(
                self.set_aside, flagged.filter("reason IS NOT NULL"), ["assignment_id"]
            )
            valid = flagged.filter("reason IS NULL").withColumnRenamed(
                "unassigned_at", "stated_end"
            )
            periods = with_bounded_window(
                valid, ["vehicle_id"], ["assigned_at"], _effective_end, after=1
            )
            self.table.supersede(periods, ["vehicle_id"])


def _with_quarantine_reason(assignments: DataFrame) -> DataFrame:
    is_reversed = F.col("unassigned_at") <= F.col("assigned_at")
    first_id = F.min(F.when(is_reversed, None).otherwise(F.col("assignment_id")))
    with_first_id = with_group_aggregates(
        assignments, ["vehicle_id", "assigned_at"], {"first_id": first_id}
    )
    reason = F.when(is_reversed, "reversed").when(
        F.col("assignment_id") > F.col("first_id"), "same_start"
    )
    return with_first_id.select(*assignments.columns, reason.alias("reason"))


def _effective_end(history: WindowSpec) -> dict[str, Column]:
    return {"unassigned_at": F.least("stated_end", F.lead("assigned_at").over(history))}
