"""Where the test tables lie.

The folder holding the sf0.001 / sf0.01 / sf0.1 / odd table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
