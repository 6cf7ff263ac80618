"""Where jobs keep work files when the cluster names no folder."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from streamenrich import session


def _session(master, folders):
    context = SimpleNamespace(master=master, getConf=lambda: {}, setCheckpointDir=folders.append)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)


def test_local_session_without_setting_gets_one_private_folder():
    folders = []
    local = _session("local[4]", folders)
    assert session.checkpoint_root(local) == session.checkpoint_root(local)
    assert os.path.isdir(folders[0])


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_without_setting_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_session(master, []))
