"""Test built-in queries that have exact results against their reference SQL."""

import pytest

from tests.compare import assert_tables_equal, run_sql
from ticketloom.queries import (
    current,
    links,
)


def test_configured_view_includes_fields_from_sample_settings(spark, sample):
    expected_sql = f"""select v.*, due_date, effort, reportfile, requested_id, story_points, support_tier
                   from ({current.CURRENT_VIEW_SQL}) v join ({current.CUSTOM_FIELDS_SQL}) using (id)"""
    assert_tables_equal(
        current.configured_ticket_view(spark, sample), run_sql(sample, expected_sql)
    )
