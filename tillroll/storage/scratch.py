"""Temporary storage for intermediate results that are read more than once."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import set_missing_configs
from tillroll.sizing import fits_broadcast
from tillroll.storage.folders import resolve_hadoop_path, get_shared_folder

_scoped_materializations: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table in the shared folder and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, and unlike a checkpoint, it is columnar and has a
    known size. It is written to a unique folder, which is deleted when the application exits.
    """
    scratch_folder = get_shared_folder(df.sparkSession).subfolder("tillroll-scratch")
    name = uuid.uuid4().hex
    df.write.parquet(scratch_folder.path(name), mode="errorifexists")
    file_system, path = resolve_hadoop_path(df.sparkSession, scratch_folder.path(name))
    file_system.deleteOnExit(path)
    if (materializations := _scoped_materializations.get()) is not None:
        materializations.append((file_system, path))
    return scratch_folder.read(name, df.schema)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize `df` unless its estimated size is already within the broadcast threshold.

    Spark greatly overestimates the size of filtered or aggregated data, but knows the exact size of a written table.
    """
    return df if fits_broadcast(df) else materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block, so that a long-running stream does not accumulate them."""
    materializations = []
    token = _scoped_materializations.set(materializations)
    try:
        yield
    finally:
        _scoped_materializations.reset(token)
        for file_system, path in materializations:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the session explicitly disables it.

    By default, shuffle files remain until the driver's next garbage collection, so they accumulate across writes.
    """
    applied_keys = set_missing_configs(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
