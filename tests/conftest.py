import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the library from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from tripflow.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app_name="tripflow-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-test-ckpt-"))
    yield session
    session.stop()
