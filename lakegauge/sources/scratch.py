"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from itertools import batched
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from lakegauge.session import run_concurrently
from lakegauge.sources import files

TABLES_PER_PLAN = 32
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_owner: ContextVar[files.ManagedFolders | None] = ContextVar(
    "scratch_owner", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakegauge-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when the enclosing ``scratch_scope`` (if any) exits."""
    folder = f"{get_scratch_root(spark)}/lakegauge-{uuid.uuid4().hex}"
    owner = _scratch_owner.get()
    if owner:
        owner.claim(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit."""
    owner = files.ManagedFolders(spark)
    token = _scratch_owner.set(owner)
    try:
        yield
    finally:
        _scratch_owner.reset(token)
        owner.release_all()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as each action finishes."""
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the result also
    has accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(files.literal(folder))


def materialize_in_buckets(rows: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so later grouping on it avoids a shuffle.

    Spark reads bucketing metadata only from a catalog, so the table is registered there and
    dropped once it has been loaded.
    """
    spark = rows.sparkSession
    table_name = f"lakegauge_{uuid.uuid4().hex}"
    # A table location cannot be escaped, so disable glob expansion instead.
    options = {
        "path": files.qualify_path(spark, new_scratch_folder(spark)),
        "__globPaths__": "false",
    }
    rows.write.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", **options)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def leaves_only_its_result[**P](
    operator: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        result_path = new_scratch_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return materialize(operator(rows, *args, **kwargs), result_path)

    return wrapper


def map_table_batches(
    spark: SparkSession,
    names: Sequence[str],
    build: Callable[[Sequence[str]], DataFrame],
    progress: str | None = None,
) -> DataFrame:
    """Apply ``build`` to the tables in batches of ``TABLES_PER_PLAN`` to keep query plans small.

    Batches run concurrently. With a persistent ``progress`` folder, a rerun skips the batches that
    have already completed.
    """
    if len(names) <= TABLES_PER_PLAN:
        return build(names)
    folder = progress or new_scratch_folder(spark)

    def write_batch(batch: Sequence[str]) -> str:
        batch_path = f"{folder}/{hashlib.sha256(repr(batch).encode()).hexdigest()}"
        if not files.is_complete(spark, batch_path):
            build(batch).write.parquet(batch_path, "overwrite")
            files.mark_complete(spark, batch_path)
        return files.literal(batch_path)

    tasks = [partial(write_batch, batch) for batch in batched(names, TABLES_PER_PLAN)]
    return spark.read.parquet(*run_concurrently(spark, tasks))
