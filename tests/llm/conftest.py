from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    """Return the directory of a dataset small enough to brute-force all document pairs."""
    return str(Path(data_dir).with_name("sf0.001"))
