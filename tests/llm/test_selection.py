import pytest

from cropmart.llm import selection
from cropmart.llm.corpus import doc_key_columns
from cropmart.llm.selection import (
    BITMAP_ROWS,
    select_distinct_documents,
    exclude_documents,
)
from cropmart.storage.scratch import materialize
from tests.support import to_sorted_tuples


def make_documents(spark, count):
    return spark.range(count, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id) AS text", "0 AS _metadata"
    )


@pytest.mark.parametrize("max_bytes", [selection.MAX_BROADCAST_BYTES, 0])
def test_shuffles_documents_only_when_bitmaps_exceed_broadcast_limit(
    spark, monkeypatch, capsys, max_bytes
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_BYTES", max_bytes)
    docs = materialize(make_documents(spark, 3 * BITMAP_ROWS), "documents")
    filtered_df = exclude_documents(
        docs, docs.filter("doc_id % 7 = 0 OR doc_id < 40000").select(*doc_key_columns())
    )
    filtered_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (max_bytes == 0)
    assert to_sorted_tuples(filtered_df) == [
        (n, str(n), 0) for n in range(40_000, 3 * BITMAP_ROWS) if n % 7
    ]


def test_selects_distinct_documents_when_rows_do_not_map_one_to_one_to_storage(spark):
    stored_df = materialize(make_documents(spark, 5).drop("_metadata"), "documents")
    selected_keys = stored_df.filter("doc_id > 2").select(*doc_key_columns())
    exploded_df = stored_df.selectExpr("*", "explode(array(1, 2))")
    for docs in (
        make_documents(spark, 5),
        stored_df.union(stored_df),
        exploded_df,
        stored_df.repartition(3).filter("doc_id > 0"),
    ):
        assert to_sorted_tuples(
            select_distinct_documents(docs, selected_keys), "doc_id"
        ) == [(3,), (4,)]
