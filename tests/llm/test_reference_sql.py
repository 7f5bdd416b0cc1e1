"""Exact duplicates and shared lines of the document tables equal their reference SQL, digests included."""

import duckdb
import pytest

from carenet.llm import exact, lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("report,sql", [(exact.exact_duplicates, exact.EXACT_DUPLICATES_SQL), (lines.shared_lines, lines.SHARED_LINES_SQL)])
def test_documents_match_reference_sql(spark, request, folder_name, report, sql):
    folder = request.getfixturevalue(folder_name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    cur = con.execute(sql)
    df = report(spark, folder)
    assert_same_rows(df.collect(), df.columns, cur.fetchall(), [d[0] for d in cur.description])
