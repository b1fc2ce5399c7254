import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from occurra.session import build_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    return build_session("local[8]", 8, extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": str(ckpt)})
