"""Physical plans: pruned scans, no Python evaluation, bounded rankings."""

from tillpop.plans import shop


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_jvm_only(plan):
    for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"]:
        assert node not in plan


def test_popularity_scans_one_column_and_splits_once(spark, data_dir):
    df = shop.product_popularity(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    _assert_jvm_only(plan)
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("split(") == 1
    assert "Generate inline" in plan


def test_top_uses_bounded_top_h(spark, data_dir):
    plan = _plan(shop.top_ten(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in plan
    _assert_jvm_only(plan)


def test_listing_sorts_without_single_partition(spark, data_dir):
    plan = _plan(shop.product_listing(spark, f"{data_dir}/sf0.01"))
    assert "rangepartitioning" in plan
    assert "SinglePartition" not in plan


def test_country_ranking_limits_before_shuffle(spark, data_dir):
    plan = _plan(shop.country_top_ten(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan
