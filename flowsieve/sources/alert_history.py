"""Versioned alert history storage with support for backfilling individual dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.sources import filesystem
from flowsieve.sources.storage import create_small_table

HISTORY_SCHEMA = (
    "record_id bigint, feed_date date, model_id bigint, prediction double, "
    "attack_probability double"
)


@dataclass(frozen=True)
class AlertHistory:
    """Alerts partitioned by `feed_date`. Each date is read from the latest version covering it."""

    spark: SparkSession
    folder: str

    def replace(self, alerts: DataFrame, dates: Sequence[date] | None = None) -> None:
        """Replace the given date partitions (default: all), even those that now have no alerts."""
        version_dates = None if dates is None else [day.isoformat() for day in dates]
        with filesystem.new_version(
            self.spark, self.folder, dates=version_dates
        ) as version_dir:
            alerts.write.partitionBy("feed_date").parquet(version_dir)

    def read(self) -> DataFrame:
        """Return the current alerts for all dates."""
        history = create_small_table(self.spark, [], HISTORY_SCHEMA)
        feed_date = F.col("feed_date").cast("string")
        seen_dates = []
        for version_dir in filesystem.list_committed_versions(self.spark, self.folder):
            version_dates = filesystem.read_version_metadata(self.spark, version_dir)[
                "dates"
            ]
            alerts = (
                self.spark.read.schema(HISTORY_SCHEMA)
                .parquet(version_dir)
                .filter(~feed_date.isin(seen_dates))
            )
            if version_dates is None:
                return history.unionByName(alerts)
            history = history.unionByName(alerts.filter(feed_date.isin(version_dates)))
            seen_dates = [*seen_dates, *version_dates]
        return history
