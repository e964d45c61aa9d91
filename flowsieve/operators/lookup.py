"""Skew-tolerant joins of per-key aggregates back to their source rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowsieve.functions.aggregates import total
from flowsieve.functions.numbers import all_of
from flowsieve.sources.storage import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024**2
MIN_SLICE_ROWS = 250_000
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and size metrics collected on write."""

    table: DataFrame
    keys: tuple[str, ...]
    count_column: str
    measures: dict

    @classmethod
    def build(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        count_column: str,
        **measures: Column,
    ) -> "Lookup":
        """Materialize `table`, whose `count_column` holds the number of rows each key will match.

        Additional aggregates can be passed as keyword arguments; results are stored in `measures`.
        """
        measures["n_bytes"] = total(_estimate_row_bytes(table))
        measures["n_rows"] = total(F.col(count_column))
        materialized, metrics = materialize_with_metrics(table, measures)
        return cls(materialized, tuple(keys), count_column, metrics)

    @property
    def n_rows(self) -> int:
        """The total number of source rows across all keys."""
        return self.measures["n_rows"]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within `MAX_BROADCAST_BYTES` and any session broadcast threshold."""
        spark = self.table.sparkSession
        limit = MAX_BROADCAST_BYTES
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
            limit = min(limit, spark._jconf.autoBroadcastJoinThreshold())
        return self.measures["n_bytes"] <= limit

    def extend(self, add_columns: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a copy of the lookup with a few derived numeric columns added."""
        return replace(self, table=add_columns(self.table))

    def attach(
        self,
        df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        shuffle: bool = False,
    ) -> DataFrame:
        """Add the lookup's columns to `df` using a null-safe join.

        Small lookups are broadcast. Larger ones use a shuffle join, with hot keys salted by a
        hash of the `spread_by` columns and the source partition ID, so even exact duplicates can
        be spread across tasks. Setting `shuffle` forces a salted shuffle hash join at any size,
        which avoids sorting the rows.
        """
        keys = list(self.keys)
        if self.fits_broadcast and not shuffle:
            table = F.broadcast(self.table)
        else:
            df, table = self._salt(df, spread_by)
            table = table.hint("shuffle_hash") if shuffle else table
            keys.append("_slice")
        aliases = {key: f"_lookup_{key}" for key in keys}
        condition = all_of(
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        )
        joined = df.join(table.withColumnsRenamed(aliases), condition, how)
        return joined.drop("_slice", *aliases.values())

    def _salt(
        self, df: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        # At most MAX_HOT_KEYS keys can exceed this threshold, which bounds the broadcast below.
        rows_per_salt = max(MIN_SLICE_ROWS, self.n_rows // MAX_HOT_KEYS)
        key_hash = F.xxhash64(*self.keys)
        hot_keys = (
            self.table.filter(F.col(self.count_column) > rows_per_salt)
            .groupBy(key_hash.alias("_key_hash"))
            .agg(F.ceil(F.max(self.count_column) / rows_per_salt).alias("_slices"))
        )
        n_salts = F.coalesce("_slices", F.lit(1))

        def with_salt(join_side: DataFrame, salt: Column) -> DataFrame:
            joined = join_side.withColumn("_key_hash", key_hash).join(
                F.broadcast(hot_keys), "_key_hash", "left"
            )
            return joined.withColumn("_slice", salt).drop("_key_hash", "_slices")

        return (
            with_salt(
                df, F.pmod(F.xxhash64(*spread_by, F.spark_partition_id()), n_salts)
            ),
            with_salt(self.table, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Conservatively estimate the in-memory size of one row in a broadcast table."""
    size = F.lit(32 + 16 * len(table.columns)).cast("bigint")
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
