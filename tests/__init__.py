"""Library test suite. ``TEST_DATA_DIR`` must point to the folder containing the sample stores."""

import pytest

pytest.register_assert_rewrite("tests.support")
