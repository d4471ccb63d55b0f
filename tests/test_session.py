"""Test checkpoint directories, session configuration and concurrent job execution."""

from types import SimpleNamespace

import pytest

from flatworth.session import (
    map_concurrently,
    run_concurrently,
    new_run_dir,
    get_shared_dir,
    configure_codegen_limit,
)


def mock_cluster_session(settings):
    """Return a mock cluster session and a list recording the dummy checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    first = new_run_dir(session, "job")
    second = new_run_dir(session, "job")
    assert (
        first.startswith("hdfs:///shared/")
        and first != second
        and set(checkpoint_dirs) == {"hdfs:///shared"}
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({})[0])


def test_configure_codegen_limit_preserves_user_override(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    assert configure_codegen_limit(spark.newSession()).conf.get(conf_key) == "8000"
    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "65535")
    assert configure_codegen_limit(custom_session).conf.get(conf_key) == "65535"


def test_concurrent_jobs_preserve_order_and_propagate_errors(spark):
    assert list(
        map_concurrently(
            spark, lambda num_rows: spark.range(num_rows).count(), [9, 3, 7]
        )
    ) == [9, 3, 7]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
