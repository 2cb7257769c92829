import pytest

from skyledger.llm.stages import resume_stages
from tests.llm.corpora import make_df, collect_sorted_rows


def make_stages(last_condition):
    return [
        ("texts", lambda spark, docs, data_dir: docs.filter("text IS NOT NULL")),
        ("chosen", lambda spark, docs, data_dir: docs.filter(last_condition)),
    ]


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    docs = make_df(spark, [(1, "a"), (2, None), (3, "c")])
    work_dir = str(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        resume_stages(
            docs,
            make_stages("assert_true(doc_id < 3, 'stopped') IS NULL"),
            "corpus",
            work_dir,
        )
    assert not list(tmp_path.glob("2-*"))

    first, second = resume_stages(
        make_df(spark, []), make_stages("doc_id > 1"), "corpus", work_dir
    )
    assert (first.reused, second.reused) == (True, False)
    assert collect_sorted_rows(second.docs, "doc_id", "text") == [(3, "c")]
    assert all(
        result.reused
        for result in resume_stages(docs, make_stages("true"), "corpus", work_dir)
    )


def test_recomputed_stage_invalidates_downstream_stages(spark, tmp_path):
    resume_stages(
        make_df(spark, [(1, "a")]), make_stages("true"), "corpus", str(tmp_path)
    )
    for marker in tmp_path.glob("*_finished-1*"):
        marker.unlink()
    empty_df = make_df(spark, [])
    results = resume_stages(empty_df, make_stages("true"), "corpus", str(tmp_path))
    assert not any(result.reused for result in results)
    assert results[-1].docs.isEmpty() and results[-1].docs.dtypes == empty_df.dtypes


def test_rejects_work_dir_of_another_job(spark, tmp_path):
    docs = make_df(spark, [])
    resume_stages(docs, [], "corpus", str(tmp_path))
    for stages, data_dir in (([], "other"), (make_stages("true"), "corpus")):
        with pytest.raises(ValueError, match="another job"):
            resume_stages(docs, stages, data_dir, str(tmp_path))
