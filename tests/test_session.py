"""Tests for intermediate output locations and parallel execution of independent steps."""

from unittest import mock

import pytest

from marketloom.session import run_in_parallel, output_folder, shared_folder


def test_outputs_default_to_the_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in output_folder(spark, None)
    assert output_folder(spark, None) != output_folder(spark, None)


def test_cluster_never_falls_back_to_a_local_folder():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_failing_step_does_not_cancel_parallel_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
