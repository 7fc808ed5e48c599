"""Tests that the approximate jobs stay within their error bounds."""

import math

import pytest

from cellmill.operators.sketches import estimate_complexity, find_frequent_values
from cellmill.plans import reads
from cellmill.plans.demux_sql import DISTINCT_READS_SQL
from cellmill.plans.reads_sql import COLLAPSE_INSERTS_SQL, trim_reads_sql, with_tags_sql
from tests.compare import rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return {
        key: values
        for key, *values in map(dict.values, run_sql(data_dir, sql).to_pylist())
    }


def test_complexity_estimate_is_within_five_percent(spark, data_dir):
    exact_counts = exact(
        data_dir,
        f"""SELECT run_id, count(DISTINCT insert_seq), count(DISTINCT cr), count(DISTINCT (cr, ur, insert_seq))
        FROM ({with_tags_sql(trim_reads_sql(DISTINCT_READS_SQL))}) WHERE umi_status = 'ok' GROUP BY ALL""",
    )
    estimates = {
        run: values
        for run, *values in rows(reads.approx_library_complexity(spark, data_dir))
    }
    assert estimates == {
        run: pytest.approx(values, rel=0.05, abs=2)
        for run, values in exact_counts.items()
    }


def test_finds_all_frequent_inserts_and_excludes_rare_ones(spark, data_dir):
    exact_counts = {
        insert: n for insert, (n, *_) in exact(data_dir, COLLAPSE_INSERTS_SQL).items()
    }
    error_bound = sum(exact_counts.values()) / 1000
    estimates = dict(rows(reads.approx_frequent_inserts(spark, data_dir)))
    assert {
        insert for insert, n in exact_counts.items() if n >= 2 * error_bound
    } <= set(estimates)
    assert all(
        exact_counts[insert] >= error_bound >= abs(n - exact_counts[insert])
        for insert, n in estimates.items()
    )


def test_depth_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_depths = exact(
        data_dir,
        f"""SELECT run_id, list(n ORDER BY n) FROM (SELECT run_id, cr, count(*) AS n
        FROM ({with_tags_sql(DISTINCT_READS_SQL)}) WHERE cr IS NOT NULL GROUP BY ALL) GROUP BY ALL""",
    )
    estimates = rows(reads.approx_barcode_depth(spark, data_dir))
    assert len(estimates) == 4 * len(exact_depths)
    for run, percentile, n, depth in estimates:
        (depths,) = exact_depths[run]
        min_rank = math.floor((percentile - 0.5) * n / 100)
        max_rank = math.ceil((percentile + 0.5) * n / 100)
        assert n == len(depths) and depth in depths[max(min_rank, 1) - 1 : max_rank]


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "case when id % 500 = 0 then 'just' when id % 1001 = 1 then 'rare' when id % 3 = 0 then 'hot' "
        "else string(id) end as insert_seq",
        "string(id % 50000) as cr",
        "string(id) as ur",
        "'run' as run_id",
    )
    assert dict(rows(find_frequent_values(df, "insert_seq", 0.002))) == pytest.approx(
        {"just": 800, "hot": 132_934}, abs=200
    )
    assert rows(estimate_complexity(df))[0][1:] == pytest.approx(
        (265_870, 50_000, 400_000), rel=0.03
    )
