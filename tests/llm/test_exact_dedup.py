import pytest

from payrisk.llm import jobs, jobs_sql
from payrisk.llm.exact_dedup import (
    DigestIndex,
    compact_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    run_documents_sql,
)
from tests.support import assert_same_rows, index_by_key, collect_records


def test_matches_reference_sql_on_edge_cases_and_skewed_key(spark, as_if_large):
    skewed_rows = [(n, "Same" if n % 2 else "sAME") for n in range(100, 400)]
    docs_df = create_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            *skewed_rows,
            (20, "Éa"),
            (21, "éa"),
            (22, "ÉA"),
            (23, "K"),
            (24, "k"),
        ],
    )
    hex_digest_expr = "lower(hex(digest)) AS text_sha256"
    result_df = find_exact_duplicates(docs_df, batches=3).selectExpr(
        "* EXCEPT (digest, text_key)", hex_digest_expr
    )
    assert_same_rows(
        result_df, run_documents_sql(docs_df, jobs_sql.EXACT_DUPLICATES_SQL)
    )


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_documents_sql(
        jobs.read_texts(spark, small_dir), jobs_sql.EXACT_DUPLICATES_SQL
    )
    assert_same_rows(jobs.exact_copies(spark, small_dir), expected)


def test_index_deduplicates_across_runs_and_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "my index")
    find_exact_duplicates(create_documents_df(spark, [(1, "a"), (2, "b")]), index_dir)
    for _ in range(2):
        result_df = find_exact_duplicates(
            create_documents_df(spark, [(3, "A"), (4, "c"), (5, "c")]), index_dir
        )
        assert index_by_key(result_df, "doc_id", "keep_id") == {3: 1, 4: 5, 5: 5}
    assert spark.read.parquet(f"{index_dir}/digests").count() == 3


def test_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path), buckets=3) as index:
        plan = get_physical_plan(
            index.join(
                spark.range(9).selectExpr("binary(string(id)) AS digest"), "left_anti"
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_preserves_results_and_avoids_index_sort(spark, tmp_path):
    index_dir = str(tmp_path / "grown")
    compacted_dir = str(tmp_path / "compact")
    with pytest.raises(FileNotFoundError):
        compact_index(spark, index_dir, compacted_dir)
    find_exact_duplicates(
        create_documents_df(spark, [(n, str(n)) for n in range(300)]),
        index_dir,
        batches=2,
    )
    compact_index(spark, index_dir, compacted_dir, buckets=3)

    def count_sorts(path: str) -> int:
        with DigestIndex(spark, path) as index:
            digests_df = spark.range(9).selectExpr("binary(string(id)) AS digest")
            return get_physical_plan(index.join(digests_df, "left_anti")).count(
                "Sort ["
            )

    assert (count_sorts(index_dir), count_sorts(compacted_dir)) == (2, 1)
    result_df = find_exact_duplicates(
        create_documents_df(spark, [(1000 + n, str(n)) for n in range(400)]),
        compacted_dir,
    )
    assert index_by_key(result_df, "doc_id", "keep_id") == {
        1000 + n: n if n < 300 else 1000 + n for n in range(400)
    }


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (1, "b"),
        (2, "B"),
        (None, "c"),
        (None, "c"),
        (None, None),
        (3, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated = collect_records(drop_exact_duplicates(docs_df))
    assert sorted((row["text"].lower(), row["doc_id"]) for row in deduplicated) == [
        ("", 3),
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]
    assert all(
        list(row) == docs_df.columns and row["kept"] == "theirs" for row in deduplicated
    )


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, []), batches=2).isEmpty()
