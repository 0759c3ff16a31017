"""Queries that count or learn, on tables without rows."""

from failscope.plans import core, models


def test_counts_and_models(spark, sf0001, tmp_dir):
    for name in ("test_executions", "triage_labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert tuple(core.run_counts(spark, tmp_dir).first()) == (0, 0, 0)
    for model in (models.failure_category_classifier, models.flakiness_model):
        empty = model(spark, tmp_dir)
        assert empty.count() == 0 and empty.dtypes == model(spark, sf0001).dtypes
