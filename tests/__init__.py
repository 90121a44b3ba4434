"""Tests for the library."""

import pytest

pytest.register_assert_rewrite("tests.comparing", "tests.brute_force.laws")
