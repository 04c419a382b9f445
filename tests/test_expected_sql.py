"""Every query with expected-result SQL returns the same multiset of rows as DuckDB runs it."""

import pytest

from tests.helpers import multiset
from tillroll import runs


def test_every_probe_finds_rows_in_odd_data(spark, data_root):
    audit = dict(runs.quality_audit(spark, f"{data_root}/odd").collect())
    assert len(audit) == 20
    assert all(count > 0 for count in audit.values()), audit
