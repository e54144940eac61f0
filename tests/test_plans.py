"""Physical plan shape: pushdown, pruning, no Python where none is needed."""

from __future__ import annotations

from barflow.plans import bars, curated


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_two_columns_without_exchange(spark, tables):
    p = plan(curated.curated_project_job(spark, tables["sf0.01"]))
    assert "ReadSchema: struct<datetime:timestamp_ntz,close:double>" in p
    assert "Exchange" not in p and "Python" not in p


def test_current_bars_aggregate_partially_before_the_shuffle(spark, tables):
    # A struct maximum runs as a sort-based aggregate; it is still split into
    # a partial step per task before the exchange and a final step after it.
    p = plan(bars._current(spark, tables["sf0.01"]))
    assert "partial_max" in p and p.count("Aggregate") >= 2
    assert p.index("partial_max") > p.index("Exchange")  # printed top-down: partial is below
    assert "IsNotNull(datetime)" in p


def test_window_reports_stay_in_the_jvm(spark, tables):
    for job in (bars.rolling_volatility_24h_job, bars.moving_averages_job,
                bars.bollinger_bands_job, bars.max_drawdown_job, bars.daily_ohlcv_job):
        p = plan(job(spark, tables["sf0.01"]))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_returns_read_raw_once_and_windows_share_one_shuffle(spark, tables):
    p = plan(bars.hourly_log_returns_job(spark, tables["sf0.01"]))
    assert p.count("FileScan") == 1 and "Join" not in p and "Window" in p
    # Rolling volatility adds a window over the same series partitioning.
    p = plan(bars.rolling_volatility_24h_job(spark, tables["sf0.01"]))
    assert p.count("FileScan") == 1
    assert p.count("Exchange hashpartitioning(source") == 2  # bar key, then series
