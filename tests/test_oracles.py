"""Every job with reference SQL equals it on the sf0.01 and odd extracts."""

import tempfile

import pytest

from govtables import jobs
from govtables.oracle import load_sql, sql_names
from tests.helpers import assert_same, data_dir, duck_rows

#: Jobs that publish a table take a store folder.
PUBLISHING = {"raise_review_tasks", "review_report", "task_report", "review_latest_versions", "task_assignment_latest"}


def _run(spark, name, root):
    fn = getattr(jobs, name)
    if name in PUBLISHING:
        return fn(spark, root, store_root=tempfile.mkdtemp(prefix="govtables-store-"))
    return fn(spark, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    if scale == "odd" and name in ODD_FAILS:
        with pytest.raises(Exception, match="several"):
            _run(spark, name, root).count()
        return
    df = _run(spark, name, root)
    cols, rows = duck_rows(root, load_sql(name))
    assert list(df.columns) == list(cols)
    assert_same(df, cols, rows)


#: On the odd extract these jobs reach ambiguous catalogue keys and must fail.
ODD_FAILS = {"task_report", "task_tool_resolution", "cus_rai_tool_lookup", "mrf_sources", "oi_first_model", "model_open_items"}
