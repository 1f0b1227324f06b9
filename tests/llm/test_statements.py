"""Check that reports with a SQL equivalent return exactly the same results as that SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightmart.llm.queries import (
    archive_round_trip,
    jaccard_components,
    repeated_passages,
)
from nightmart.statements import read_statement
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import edge_case_rows


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    source_dir, (ids, texts) = tmp_path_factory.mktemp("odd_corpus"), zip(
        *edge_case_rows()
    )
    pages = {"page_id": ids, "url": pa.nulls(len(ids), pa.string()), "html": texts}
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), source_dir / "documents.parquet"
    )
    pq.write_table(pa.table(pages), source_dir / "pages.parquet")
    return source_dir


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize(
    "report", [archive_round_trip, jaccard_components, repeated_passages]
)
def test_report_matches_reference_sql(request, spark, report, corpus):
    source_dir = request.getfixturevalue(corpus)
    assert_tables_equal(
        report(spark, source_dir), run_sql(read_statement(report), source_dir)
    )
