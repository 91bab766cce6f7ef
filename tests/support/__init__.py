"""Shared test utilities: row and stream builders, and naive reference implementations of jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.sql")
