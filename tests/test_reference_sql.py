"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from dialsense import jobs
from dialsense.oracles import ORACLE_SQL

from helpers import diff, duck, duck_rows, rows, tables

# Job functions whose name differs from the job's.
FUNCTION_OF = {"vote_tags": jobs.vote_text_tags}


def job(name):
    return FUNCTION_OF.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = tables(data_dir, scale)
    result = job(name)(spark, root)
    rel = duck(root).sql(ORACLE_SQL[name])
    assert result.columns == rel.columns
    got, want = rows(result), duck_rows(rel)
    assert got == want, diff(got, want)
