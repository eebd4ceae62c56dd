"""Join a very large, skewed table to a potentially large lookup table with unique keys."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import total
from tillroll.functions.literals import nested_literal
from tillroll.sizing import (
    allows_subset_key_partitioning,
    fits_broadcast,
    fits_hash_join,
    get_target_parallelism,
)
from tillroll.storage.scratch import materialize, materialize_unless_small

log = logging.getLogger(__name__)

# A key is hot if it has at least this many rows and at least this fraction of an average task's rows, which
# allows at most four hot keys per task. Each hot key is split into salt buckets of the threshold size.
HOT_KEY_ROWS = 50_000
HOT_KEY_SHARE = 0.25
KEY_SAMPLE_FRACTION = 0.001

_FILTER_BY_JOIN_TYPE = {
    "left": "true",
    "inner": "_found",
    "left_semi": "_found",
    "left_anti": "_found IS NULL",
}


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Call `join_materialized_lookup` for an unmaterialized lookup, determining its size first."""
    return join_materialized_lookup(
        df, materialize_unless_small(lookup), keys, how, key_sizes
    )


def join_materialized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_sizes: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a materialized `lookup` with at most one row per key.

    The lookup is broadcast only if its size is within `spark.sql.autoBroadcastJoinThreshold`. Otherwise
    both sides are shuffled and hot keys are salted. Hot keys are detected from `key_sizes` (the keys and a
    `row_count`) if provided, or from a sample. This affects only partitioning, not the result.

    `labels`, a materialized lookup keyed on the first join key, is then left-joined without reshuffling the rows.
    """
    keys = list(keys)
    partition_by_first_key = allows_subset_key_partitioning(df.sparkSession)
    joined = df.join(F.broadcast(lookup), keys, how)
    columns = list(
        dict.fromkeys(
            df.columns + joined.columns + ([] if labels is None else labels.columns)
        )
    )
    if not fits_broadcast(lookup):
        sizes = align_key_types(
            _estimate_key_sizes(df, keys) if key_sizes is None else key_sizes, df, keys
        )
        salting = _Salting.of(sizes, keys, keys[:1] if partition_by_first_key else keys)
        joined = salting.join(
            salting.place(df), align_key_types(lookup, df, keys), keys, how
        )
        if labels is not None and partition_by_first_key and not fits_broadcast(labels):
            return salting.join(
                joined, align_key_types(labels, df, keys[:1]), keys[:1], "left"
            ).select(columns)
    if labels is not None:
        joined = join_materialized_lookup(
            joined.drop("_salt"), labels, keys[:1], "left", key_sizes
        )
    return joined.select(columns)


def select_keys_with_sizes(
    keys_df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distinct keys matching `condition` and the estimated `key_sizes` of all rows, in one scan."""
    if fits_broadcast(keys_df):
        return keys_df.filter(condition).distinct(), None
    candidates = keys_df.withColumn(
        "_drawn", F.rand(seed=0) < KEY_SAMPLE_FRACTION
    ).filter(condition | F.col("_drawn"))
    row_count = (F.count_if("_drawn") / KEY_SAMPLE_FRACTION).alias("row_count")
    sizes = materialize(candidates.groupBy(keys_df.columns).agg(row_count))
    return sizes.filter(condition).drop("row_count"), sizes.filter("row_count > 0")


def align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the key columns to their types in `reference_df`, so that equal keys have equal hashes."""
    source_types = dict(df.dtypes)
    target_types = dict(reference_df.dtypes)
    return df.withColumns(
        {
            key: F.col(key).try_cast(target_types[key])
            for key in keys
            if source_types[key] != target_types[key]
        }
    )


@dataclass(frozen=True)
class _Salting:
    """Partitioning for a shuffle join: hash on the `placed_by` columns, plus a salt if any of their values is hot.

    Hashing on customer, product and quantity would spread each customer's lines across partitions, so a later
    per-customer aggregation would reshuffle nearly all of them. If the session allows it, rows are therefore
    partitioned by the first key only. A hot customer is split into salt buckets by the remaining key columns, and
    a hot join key is spread over several of those buckets. `hot_keys` (join keys) and `hot_places` (partition keys)
    map key hashes to bucket counts. A hash collision with a hot key only causes harmless extra salting.
    """

    keys: list[str]
    placed_by: list[str]
    hot_keys: dict[int, int]
    hot_places: dict[int, int]

    @classmethod
    def of(
        cls, key_sizes: DataFrame, keys: list[str], partition_keys: list[str]
    ) -> "_Salting":
        row_count = key_sizes.agg(total("row_count")).first()[0]
        threshold = max(
            HOT_KEY_ROWS,
            row_count / get_target_parallelism(key_sizes.sparkSession) * HOT_KEY_SHARE,
        )
        hot_partition_keys = (
            _compute_hot_key_salt_counts(key_sizes, partition_keys, threshold)
            if row_count >= threshold
            else {}
        )
        hot_keys = (
            _compute_hot_key_salt_counts(key_sizes, keys, threshold)
            if hot_partition_keys and keys != partition_keys
            else hot_partition_keys
        )
        return cls(keys, partition_keys, hot_keys, hot_partition_keys)

    def place(self, df: DataFrame) -> DataFrame:
        # Salt by source partition ID: it can separate even exact duplicates and is stable across task retries.
        return self._shuffled(
            df,
            self._salt(
                F.spark_partition_id() % _salt_bucket_count(self.keys, self.hot_keys)
            ),
        )

    def join(
        self, partitioned_df: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Join partitioned rows on all keys or on `placed_by`, replicating each lookup row to its key's salt buckets."""
        if keys == self.keys:
            salts = F.transform(
                F.sequence(F.lit(0), _salt_bucket_count(keys, self.hot_keys) - 1),
                self._salt,
            )
        else:
            salts = F.sequence(F.lit(0), _salt_bucket_count(keys, self.hot_places) - 1)
        # A shuffle hash join avoids sorting the much larger side.
        join_hint = "shuffle_hash" if fits_hash_join(lookup) else "merge"
        projected_lookup = lookup if how in ("inner", "left") else lookup.select(keys)
        salted_lookup = (
            self._shuffled(projected_lookup, F.explode(salts))
            .withColumn("_found", F.lit(True))
            .hint(join_hint)
        )
        # Catalyst would push a semi or anti join below the repartition, so always use a left join and then filter.
        return (
            partitioned_df.join(salted_lookup, self._salted(keys), "left")
            .filter(_FILTER_BY_JOIN_TYPE[how])
            .drop("_found")
        )

    def _salt(self, bucket_index: Column) -> Column:
        if self.placed_by == self.keys:
            return bucket_index
        return F.pmod(
            F.hash(*self.keys).cast("long") + bucket_index,
            _salt_bucket_count(self.placed_by, self.hot_places),
        )

    def _salted(self, keys: list[str]) -> list[str]:
        """Append the salt unless it is constant: Catalyst would drop it from the join only, forcing a second shuffle."""
        return [*keys, "_salt"] if self.hot_places else keys

    def _shuffled(self, df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_salt", salt) if self.hot_places else df
        return (
            df
            if self.placed_by == self.keys
            else df.repartition(*self._salted(self.placed_by))
        )


def _estimate_key_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    sample = df.select(*keys).sample(KEY_SAMPLE_FRACTION, seed=0)
    return materialize(
        sample.groupBy(*keys).agg(
            (F.count("*") / KEY_SAMPLE_FRACTION).alias("row_count")
        )
    )


def _compute_hot_key_salt_counts(
    key_sizes: DataFrame, keys: list[str], threshold: float
) -> dict[int, int]:
    sizes = key_sizes.groupBy(F.xxhash64(*keys)).agg(F.sum("row_count").alias("size"))
    hot_key_sizes = sizes.filter(F.col("size") >= threshold).collect()
    log.info(
        "shuffling a join with %d hot values of %s", len(hot_key_sizes), ", ".join(keys)
    )
    return {key_hash: math.ceil(size / threshold) for key_hash, size in hot_key_sizes}


def _salt_bucket_count(keys: list[str], salt_counts: dict[int, int]) -> Column:
    """Return the salt bucket count for a row's key. Check set membership first, as Spark map lookups are linear."""
    key_hash = F.xxhash64(*keys)
    count_map = F.map_from_arrays(
        nested_literal(list(salt_counts), "array<bigint>"),
        nested_literal(list(salt_counts.values()), "array<int>"),
    )
    return F.coalesce(
        F.when(key_hash.isin(list(salt_counts)), count_map[key_hash]), F.lit(1)
    )
