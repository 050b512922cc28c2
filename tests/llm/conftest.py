"""Fixtures shared with the library's other tests."""

from tests.conftest import data_root, scratch_dir, spark
