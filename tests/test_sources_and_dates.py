"""Source columns, dated writes and the backfill on small tables made for the tests."""

from __future__ import annotations

import shutil

import pandas as pd
import pytest

from campaign_analytics.operators import preparation as prep
from campaign_analytics.plans import feature_runs, listing_runs, storage


@pytest.fixture()
def own_sources(small_dir, scratch):
    """A copy of the small tables that a test may change."""
    return shutil.copytree(small_dir, f"{scratch}/sources", copy_function=shutil.copyfile)


def test_every_embedding_column_is_read(spark, own_sources):
    path = f"{own_sources}/product_snapshots.parquet"
    pd.read_parquet(path).assign(**{f"product_doc2vec_index_{i}_value": float(i) for i in (8, 9)}).to_parquet(path)
    for job in (feature_runs.product_features, feature_runs.listing_features):
        columns = job(spark, own_sources).columns
        assert [c for c in columns if c.startswith("product_doc2vec")] == [f"product_doc2vec_index_{i}_value" for i in range(10)]


def test_absent_source_column_is_an_error(spark, own_sources):
    path = f"{own_sources}/variants.parquet"
    pd.read_parquet(path).rename(columns={"sku": "stock_unit"}).to_parquet(path)
    with pytest.raises(ValueError, match="sku"):
        listing_runs.listing_extract(spark, own_sources)


def test_empty_rerun_clears_only_its_date(spark, scratch):
    rows = spark.range(5)
    for day in ("2022-01-01", "2022-01-02"):
        storage.write_dated(rows, f"{scratch}/t", day)
    storage.write_dated(rows.where("id < 0"), f"{scratch}/t", "2022-01-01")
    assert storage.read_dated(spark, f"{scratch}/t", "2022-01-01").count() == 0
    assert storage.read_dated(spark, f"{scratch}/t", "2022-01-02").count() == 5


def test_cleaned_listing_gates_count_only_cleaned_rows(spark, small_dir):
    found = {r.check_name: r.violations for r in listing_runs.cleaned_listing_gates(spark, small_dir).collect()}
    assert set(found) == {"unique_listing", "none_deleted_before_start"}
    assert found["none_deleted_before_start"] == 0


def test_constant_column_with_gaps_stays_constant(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.1), (3, 0.1), (4, None), (5, None)], "campaign_id long, x double")
    for strategy in ("mean", "median"):
        filled = prep.impute(df, ["x"], strategy)
        assert {r.x for r in filled.collect()} == {0.1}
        for method in ("zscore", "minmax"):
            assert {r.x for r in prep.normalize(filled, ["x"], method).collect()} == {0.0}


def test_median_fill_and_minmax_scale(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 9.0), (5, None)], "campaign_id long, x double")
    filled = prep.impute(df, ["x"], "median")
    assert sorted(r.x for r in filled.collect()) == [1.0, 2.0, 3.0, 4.0, 9.0]
    assert sorted(r.x for r in prep.normalize(filled, ["x"], "minmax").collect()) == [0.0, 0.125, 0.25, 0.375, 1.0]
