"""Shared test helpers for building small inputs and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
