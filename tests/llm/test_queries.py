"""Test corpus queries on the shared datasets against reference SQL or held-out labels."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chronomart.llm import definitions, queries
from tests.support import rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_documents, definitions.EXACT_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_documents, definitions.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_vectors, definitions.NEAR_DUPLICATE_VECTORS),
    ],
    ids=["exact", "near", "vectors"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    actual_df = query(spark, small_dir)
    assert actual_df.columns == expected.columns and rows(actual_df) == sorted(
        expected.fetchall()
    )


def test_toxicity_precision_and_recall_on_held_out_data(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    scored_df = scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    true_positives, actual_positives, predicted_positives = scored_df.agg(
        F.sum(expr("toxic * predicted")), F.sum("toxic"), F.sum("predicted")
    ).first()
    assert (
        true_positives / actual_positives > 0.9
        and true_positives / predicted_positives > 0.9
    )


@pytest.mark.parametrize(
    "query, table, columns",
    [
        (
            queries.document_secrets,
            "documents",
            "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
        ),
        (
            queries.archived_pages,
            "pages",
            "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
        ),
        (
            queries.encoded_documents,
            "documents",
            "doc_id:bigint,n_tokens:bigint,ids:array<int>,lossless:boolean",
        ),
    ],
    ids=["secrets", "archives", "pieces"],
)
def test_query_returns_one_row_per_input_row(spark, small_dir, query, table, columns):
    result_df = query(spark, small_dir)
    assert result_df.schema.simpleString() == f"struct<{columns}>"
    input_ids = rows(queries.read_table(spark, small_dir, table), result_df.columns[0])
    assert [row[:1] for row in rows(result_df)] == input_ids
