"""Compare each plan that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from auditlake.plans import sql
from auditlake.plans.index import PLANS
from tests.support import assert_same_rows, records, run_sql


@pytest.mark.parametrize("name", sql.list_sql_plans())
def test_plan_matches_reference_sql(spark, data_dir, name):
    result_df = PLANS[name](spark, data_dir)
    expected = run_sql(data_dir, sql.build_statement(name))
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(
        records(result_df), expected.to_pylist(), json_columns=["jurisdiction_json"]
    )
