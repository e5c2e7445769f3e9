"""Shape of the physical plans: pushed filters, no needless shuffles, no Python workers."""

from __future__ import annotations

from logis import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_sales_pushes_filters_and_does_not_shuffle(spark, small_dir):
    from logis.plans.sales import clean_sales

    plan = _plan(clean_sales(jobs._raw_lines(spark, small_dir)))
    assert "PushedFilters" in plan and "EqualTo(nature_mutation,Vente)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_spread_only_rebalances_under_split_inputs(spark, small_dir):
    from logis.operators.partitioning import spread

    cores = spark.sparkContext.defaultParallelism
    one_split = jobs._raw_lines(spark, small_dir)
    assert one_split.rdd.getNumPartitions() < cores
    spread_plan = _plan(spread(one_split))
    assert "RoundRobinPartitioning" in spread_plan and "hashpartitioning" not in spread_plan
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide) is wide
    # filters still reach the scan below the rebalancing
    assert "EqualTo(nature_mutation,Vente)" in _plan(jobs._clean_sales(spark, small_dir))


def test_clean_income_does_not_shuffle(spark, small_dir):
    plan = _plan(jobs._clean_income(spark, small_dir))
    assert "Exchange" not in plan and "StringStartsWith(IRIS,751)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.sales_monthly_volume(spark, small_dir))
    assert "ReadSchema: struct<source_file" not in plan
    assert "lot1_surface_carrez" not in plan


def test_pipelines_stay_in_the_jvm(spark, small_dir):
    for name in ("clean_rent", "clean_social", "clean_population", "sales_price_m2_by_district_year",
                 "district_profile", "sales_assign_district_by_point", "sales_near_social_programmes"):
        fn = getattr(jobs, "_" + name, None) or getattr(jobs, name)
        plan = _plan(fn(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_programmes_are_not_sent_to_every_task(spark, small_dir):
    assert "Broadcast" not in _plan(jobs.sales_near_social_programmes(spark, small_dir))


def test_sales_are_placed_in_districts_without_gathering_them(spark, small_dir):
    plan = _plan(jobs.sales_assign_district_by_point(spark, small_dir))
    assert "hashpartitioning(longitude" not in plan and "SortMergeJoin" not in plan


def test_district_check_gathers_only_counts(spark, small_dir):
    plan = _plan(jobs.sales_district_point_check(spark, small_dir))
    assert "hashpartitioning(longitude" not in plan and "partial_count" in plan


def test_legal_rents_are_found_without_gathering_sales(spark, small_dir):
    plan = _plan(jobs.sales_legal_rent_range(spark, small_dir))
    assert "hashpartitioning(longitude" not in plan and "SortMergeJoin" not in plan


def test_training_parts_do_not_grow_with_the_rows(spark):
    from logis.operators.partitioning import divide

    few = spark.range(0, 1000, 1, 2)
    assert divide(few, 500) is few
    assert divide(few, 100).rdd.getNumPartitions() == 10


def test_only_repeated_lines_are_gathered_whole(spark, small_dir):
    plan = _plan(jobs.sales_exact_duplicates(spark, small_dir))
    assert "LeftSemi" in plan and "RoundRobinPartitioning" not in plan
