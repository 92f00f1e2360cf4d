"""Merge corrections and newer versions into stored rows. Duplicates and arrival order do not affect the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.execution import materialize
from tablemill.functions.numeric import count_true
from tablemill.primitives.lookup import lookup_join

SET, REMOVE = "set", "remove"


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any ``extra_aggs`` over the key's rows.

    Uses an aggregation rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_newest"), *extra_aggs
    )
    return latest_df.select("*", "_newest.*").drop("_newest")


@dataclass(frozen=True)
class RevisionRules:
    """Merge rules for a change log of ``revision_id, <subject>, change_kind, field_name, new_value, revised_at``.

    A revision applies to every stored row that matches on the ``subject`` column. ``remove`` deletes those rows
    permanently. For each field the latest ``set`` wins, with ties broken by the highest id. It may set null.
    """

    subject: str
    fields: Sequence[str]

    def apply(self, df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        """Apply the revisions and return the remaining rows with ``n_changed``, the number of changed fields."""
        change_kind = F.col("change_kind")
        revision = F.struct("revised_at", "revision_id", "new_value")
        latest_updates = [
            F.max(
                F.when((change_kind == SET) & (F.col("field_name") == name), revision)
            ).alias(name)
            for name in self.fields
        ]
        grouped = revisions_df.dropna(subset=self.subject).groupBy(self.subject)
        patches_df = grouped.agg(
            F.bool_or(change_kind == REMOVE).alias("_removed"),
            F.struct(latest_updates).alias("_patch"),
        )

        joined_df = lookup_join(df, materialize(patches_df), [self.subject]).where(
            ~F.col("_removed").eqNullSafe(True)
        )
        updated_cols = {}
        for name in self.fields:
            update = F.col("_patch")[name]
            updated_cols[name] = F.when(
                update.isNotNull(), update["new_value"]
            ).otherwise(F.col(name))
        n_changed = count_true(
            [~value.eqNullSafe(F.col(name)) for name, value in updated_cols.items()]
        )
        return joined_df.withColumns({**updated_cols, "n_changed": n_changed}).select(
            *df.columns, "n_changed"
        )

    def unusable(self, df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        """Return the revisions ignored because of an unknown change kind, field or subject, with a ``reason``."""
        subjects_df = df.select(self.subject).distinct()
        matched_df = subjects_df.join(
            revisions_df.select(self.subject).distinct(), self.subject, "left_semi"
        )
        known_subjects = materialize(matched_df.withColumn("_known", F.lit(True)))
        change_kind = F.col("change_kind")
        reason = (
            F.when(~change_kind.isin(SET, REMOVE), "unknown_kind")
            .when(
                (change_kind == SET)
                & ~F.col("field_name").isin(*self.fields).eqNullSafe(True),
                "unknown_field",
            )
            .when(F.col("_known").isNull(), f"unknown_{self.subject}")
        )
        checked_df = lookup_join(revisions_df, known_subjects, [self.subject]).select(
            *revisions_df.columns, reason.alias("reason")
        )
        return checked_df.dropna(subset="reason")
