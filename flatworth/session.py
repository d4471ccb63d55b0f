"""Helpers for Spark session setup, shared storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 5

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_HOTSPOT_METHOD_BYTES = 8000

# These settings only take effect at session startup. The jobs run many similar plans in sequence, so cache
# compiled code, share it across cloned sessions, and disable per-expression call site capture.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "flatworth") -> SparkSession:
    """Return a session for the command line; master and resources come from ``spark-submit``."""
    return configure_codegen_limit(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def configure_codegen_limit(spark: SparkSession) -> SparkSession:
    """Cap generated method size at HotSpot's JIT limit, unless the session already sets a limit.

    Whole-stage codegen fuses a stage into one method. On a wide table that method exceeds the JIT limit and
    is interpreted, about five times slower. With this setting Spark compiles such a stage per operator instead.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _HOTSPOT_METHOD_BYTES)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            # A builder can leave application-level configs in a session, where they have no effect and cannot be set.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="flatworth-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's files."""
    return f"{get_shared_dir(spark)}/flatworth/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Submit independent Spark jobs concurrently and yield their results in the order of ``items``."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs))
