"""Jobs return what they wrote, and reports and previews keep their types, order and limits."""

import pytest
from pyspark.sql import functions as F

from voltspan.operators import cleaning
from voltspan.plans import backtest, sessions
from voltspan.session import prepare_session, shared_checkpoint_root, stored
from voltspan.sources.results import preview


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        sessions.session_cleaning_job, sessions.cleaning_report, sessions.rejected_sessions, sessions.schema_profile,
        backtest.prediction_errors,
        
    ],
)
def test_result_is_the_written_table(spark, data_dir, job):
    files = job(spark, data_dir).inputFiles()
    assert files and all(shared_checkpoint_root(spark) in f for f in files)


def test_report_keeps_types_and_values(spark, data_dir):
    made = cleaning.cleaning_report(sessions.cleaning_result(spark, data_dir).lines)
    written = sessions.cleaning_report(spark, data_dir)
    assert written.dtypes == made.dtypes and written.collect() == made.collect()


def test_preview_limits(spark):
    assert preview(spark.range(5), 2).collect() == [(0,), (1,)]
    for limit in (0, 10_001):
        with pytest.raises(ValueError):
            preview(spark.range(5), limit)


def test_tasks_share_a_stored_table_of_long_lists(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "source"))
    lists = spark.range(300).coalesce(1).select("id", F.expr("transform(sequence(1, 8000), x -> xxhash64(id, x))").alias("hours"))
    table = stored(prepare_session(spark), "long-lists", str(tmp_path / "source"), lambda: lists)
    rows = [len(part) for part in table.select("id").rdd.glom().collect()]
    assert sum(rows) == 300 and max(rows) < 200
