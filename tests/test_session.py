"""Path overlap checks and work folders."""

import pytest

from skyledger.session import checkpoint_dir, paths_overlap, refuse_overlap, work_dir


@pytest.mark.parametrize(
    "a,b,overlap",
    [
        ("/data/landing", "/data/landing/out", True),
        ("/data/landing/", "/data/landing", True),
        ("/data/landing", "/data/landing2", False),
        ("file:/data/landing", "/data/landing/x", True),
        ("file:///data/landing", "/data/out", False),
        ("s3a://bucket/landing/*.json", "s3a://bucket/landing/staged", True),
        ("s3a://bucket/landing", "s3a://bucket/output", False),
        ("/data/out", "/data", True),
        ("hdfs://nn:8020/data/landing", "/data/landing/out", True),
        ("/data/x/../landing/out", "/data/landing", True),
        ("s3a://in/data", "s3a://out/data", False),
    ],
)
def test_paths_overlap(a, b, overlap):
    assert paths_overlap(a, b) is overlap


def test_refuse_overlap_names_both_paths():
    with pytest.raises(ValueError, match="landing"):
        refuse_overlap(["/x", "/data/landing"], ["/data/landing/tables"])
    refuse_overlap("/data/landing", ["/data/out", "/data/tables"])


def test_a_store_without_a_port_may_be_at_any():
    assert paths_overlap("hdfs://nn:8020/data/landing", "hdfs://NN/data/landing/out")
    assert not paths_overlap("hdfs://nn:8020/data", "hdfs://nn:9000/data")
    assert not paths_overlap("s3a://one/data", "s3a://two/data")


def test_work_dirs_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_run_concurrently_runs_all_and_reraises():
    from skyledger.session import run_concurrently

    done = []
    run_concurrently([lambda: done.append(1), lambda: done.append(2)])
    assert sorted(done) == [1, 2]

    def fail():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        run_concurrently([lambda: done.append(3), fail])
    assert 3 in done
