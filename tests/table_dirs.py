"""Where the tests find their tables."""

import os


def data_dir(sf: str = "0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")
