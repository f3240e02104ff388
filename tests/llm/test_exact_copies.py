from registrar.llm.exact_copies import DOCUMENT_COPIES_SQL, document_copies, exact_copies
from tests.conftest import assert_same_bag, duck_rows
from tests.llm.samples import ODD, documents


def test_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        assert_same_bag(document_copies(spark, root).collect(), duck_rows(DOCUMENT_COPIES_SQL, root, ("documents",)))


def test_longest_text_then_least_id_stays(spark):
    docs = documents(spark, ["a b", "ab", "a  b", "a\tb\n", *ODD, "c", "c"], ids=[5, 4, 9, 7, *range(20, 30), None, 3])
    rows = {r.doc_id: r for r in exact_copies(docs).collect()}
    assert [rows[i].keep_id for i in (5, 4, 9, 7)] == [7] * 4 and rows[7].kept and not rows[9].kept
    assert rows[20].group_size == 3 and rows[20].keep_id == 22  # null, empty and blank texts
    assert rows[None].keep_id == 3 and not rows[None].kept


def test_repeated_rows_and_large_groups_keep_one(spark):
    docs = documents(spark, ["same text"] * 500 + ["other"] * 2, ids=[*range(500), 900, 900])
    rows = exact_copies(docs).collect()
    assert len(rows) == 502 and sum(r.kept for r in rows) == 2
    assert {r.group_size for r in rows} == {500, 2}
    assert exact_copies(docs.limit(0)).count() == 0
