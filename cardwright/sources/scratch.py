"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cardwright.errors import UnsafeLocationError
from cardwright.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise UnsafeLocationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwright-"))
    return sc.getCheckpointDir()


def new_temp_location(spark: SparkSession) -> Location:
    """Return a unique path under the checkpoint directory."""
    return Location(spark, f"{get_checkpoint_dir(spark)}/cardwright-{uuid4().hex}")


class ScratchSpace:
    """A private directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_location(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        # Cleanup errors must not mask the job's original failure, such as a Spark crash.
        with suppress(Py4JError, ConnectionError):
            self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit. Use for work that writes its results to tables."""
    with ScratchSpace(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse until the enclosing :func:`scratch_scope` ends, or else until process exit."""
    scratch = _current_scratch.get()
    if scratch is None:
        scratch = ScratchSpace(rows.sparkSession)
        atexit.register(scratch.close)
    return scratch.keep(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse. Unlike :func:`materialize`, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
