"""Type 2 slowly changing dimensions (SCD2), with one row per key and version.

A version is valid from ``effective_from`` to ``effective_to``, both inclusive. A key's versions
have no overlaps or gaps, and only the latest is open-ended and flagged ``is_current``.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from dialstar.functions.columns import any_of, first_matching_label
from dialstar.functions.dates import OPEN_END_DATE, day_of, coalesce_end_date
from dialstar.operators.latest import latest_per_key


@dataclass(frozen=True)
class Scd2Spec:
    """SCD2 configuration for a dimension.

    A change in any ``tracked`` column starts a new version; comparison is null-safe. A key's first
    version is backdated to its ``born`` date, so facts that predate its first extract still join.
    """

    key: str
    tracked: tuple[str, ...]
    born: str

    def daily_states(self, extracts: DataFrame, ts_col: str) -> DataFrame:
        """Return the latest row per key and day. No other rows affect the version history."""
        df = extracts.select(self.key, *self.tracked, self.born, ts_col)
        with_day = df.withColumn("_day", day_of(ts_col))
        return latest_per_key(with_day, [self.key, "_day"], ts_col).drop("_day")

    def versions(self, extracts: DataFrame, ts_col: str) -> DataFrame:
        """Build the full version history, equivalent to merging the extracts day by day.

        Extracts are first deduplicated to one row per key and day to bound each window partition.
        """
        window = Window.partitionBy(self.key).orderBy(ts_col)
        state = struct(*self.tracked)
        prev = col("_before")
        day = day_of(ts_col)
        changes = (
            self.daily_states(extracts, ts_col)
            .withColumn("_before", lag(state).over(window))
            .filter(~prev.eqNullSafe(state))
        )
        next_change = lead(day).over(window)
        return changes.select(
            self.key,
            *self.tracked,
            when(prev.isNull(), least(self.born, day))
            .otherwise(day)
            .alias("effective_from"),
            coalesce_end_date(date_sub(next_change, 1)).alias("effective_to"),
            next_change.isNull().alias("is_current"),
        )

    def compare(self, snapshot: DataFrame, current: DataFrame) -> DataFrame:
        """Classify each snapshot key as 'new', 'changed' or 'unchanged' in the ``change`` column.

        Each tracked column gets a ``<column>_changed`` flag, which is null for new keys.
        """
        existing = current.select(self.key, struct(*self.tracked).alias("_other"))
        exists = col("_other").isNotNull()
        flags = self._differences()
        change = first_matching_label(
            new=~exists, changed=any_of(flags.values()), otherwise="unchanged"
        )
        return snapshot.join(existing, self.key, "left").select(
            self.key,
            change.alias("change"),
            *(
                when(exists, flag).alias(f"{name}_changed")
                for name, flag in flags.items()
            ),
        )

    def merge(
        self,
        dimension: DataFrame,
        snapshot: DataFrame,
        run_date: date,
        surrogate_key: str,
    ) -> DataFrame:
        """Merge a snapshot with one row per key and return all versions with their ``action``.

        New keys are 'inserted'. For a changed key, the current version is 'closed' and a new one
        'opened', unless it started on ``run_date``, in which case it is 'overwritten'. All other
        versions are 'kept', even if their key is missing from the snapshot. New versions have a
        null surrogate key.
        """
        incoming = snapshot.select(
            self.key, struct(*self.tracked, self.born).alias("_other")
        )
        source = col("_other")
        existing_from = col("effective_from")
        action = col("action")
        is_changed = (
            col("is_current")
            & source.isNotNull()
            & any_of(self._differences().values())
        )
        actions = (
            when(existing_from.isNull(), lit(["inserted"]))
            .when(~is_changed, lit(["kept"]))
            .when(existing_from == run_date, lit(["overwritten"]))
            .otherwise(lit(["closed", "opened"]))
        )
        keep_existing = action.isin("kept", "closed")
        is_closed = action == "closed"
        effective_from = (
            when(action == "inserted", least(source[self.born], lit(run_date)))
            .when(action == "opened", run_date)
            .otherwise(existing_from)
        )
        effective_to = (
            when(is_closed, run_date - timedelta(days=1))
            .when(action == "kept", col("effective_to"))
            .otherwise(OPEN_END_DATE)
        )
        joined = dimension.join(incoming, self.key, "full").withColumn(
            "action", explode(actions)
        )
        return joined.select(
            when(action != "opened", col(surrogate_key)).alias(surrogate_key),
            self.key,
            *(
                when(keep_existing, col(name)).otherwise(source[name]).alias(name)
                for name in self.tracked
            ),
            effective_from.alias("effective_from"),
            effective_to.alias("effective_to"),
            (effective_to == OPEN_END_DATE).alias("is_current"),
            "action",
        )

    def _differences(self) -> dict[str, Column]:
        return {
            name: ~col(name).eqNullSafe(col("_other")[name]) for name in self.tracked
        }
