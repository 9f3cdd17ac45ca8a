import pytest

from tests.support import assert_matches_sql, collect_tuples
from tillworks.errors import RowCountError
from tillworks.jobs.end_to_end import EndToEndRun
from tillworks.plans import orders_sql
from tillworks.schemas import SALES
from tillworks.sources.csv_files import write_order_lines
from tillworks.sources.tables import Tables


@pytest.fixture
def extract(spark, tiny_tables, tmp_path):
    write_order_lines(Tables(spark, tiny_tables).order_extract, f"{tmp_path}/extract")
    return f"{tmp_path}/extract"


def test_end_to_end_run_resumes_after_interruption(
    spark, tiny_tables, extract, tmp_path
):
    class InterruptedRun(EndToEndRun):
        def publish(self):
            super().publish()
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        InterruptedRun(spark, extract, f"{tmp_path}/run").run()
    for _ in range(2):
        pipeline = EndToEndRun(spark, extract, f"{tmp_path}/run")
        pipeline.run()
        assert_matches_sql(
            pipeline.recommendations(),
            tiny_tables,
            orders_sql.EXTRACT_TO_RECOMMENDATIONS,
        )

    products_path = next((tmp_path / "run/entities/products").glob("*.csv"))
    products_path.with_name("unpublished.csv").write_text(products_path.read_text())
    with pytest.raises(RowCountError, match="erp_products"):
        pipeline.ingest()
