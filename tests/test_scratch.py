from types import SimpleNamespace

import pytest

from doseline.scratch import SHARED_FOLDER_SETTING, shared_folder


def fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_is_read_from_session_config():
    assert (
        shared_folder(
            fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs://lake/shared"})
        )
        == "hdfs://lake/shared"
    )


def test_unconfigured_shared_folder_raises_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(fake_cluster_session({}))
