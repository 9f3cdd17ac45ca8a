import re

import pytest

from tests.support import assert_matches_sql, settings
from tillworks.jobs.bucketing import bucket_by_sale
from tillworks.operators import similarity
from tillworks.plans import recommender, recommender_sql, sales
from tillworks.scratch import materialize
from tillworks.sources.tables import Tables


def count_sale_id_shuffles(df):
    """Count the plan's shuffles on sale_id alone, with auto-broadcast disabled to mimic large inputs."""
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\(sale_id#\d+L, \d+\)", plan))


def test_training_builds_baskets_without_shuffle(
    spark, tiny_tables, tmp_path, monkeypatch
):
    assert bucket_by_sale(Tables(spark, tiny_tables), str(tmp_path))
    shuffle_counts = []
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df, name: shuffle_counts.append(count_sale_id_shuffles(df))
        or materialize(df, name),
    )
    model_df = recommender.train_similarity_model(spark, str(tmp_path))
    assert_matches_sql(model_df, tiny_tables, recommender_sql.TRAIN_SIMILARITY_MODEL)
    assert shuffle_counts == [0, 0]


def test_skips_bucketing_when_a_sale_exceeds_bucket_size(
    spark, awkward_tables, tmp_path
):
    source_tables = Tables(spark, awkward_tables)
    assert bucket_by_sale(source_tables, str(tmp_path), bucket_lines=400) is None
    assert Tables(spark, str(tmp_path)).lines.count() == source_tables.lines.count()
