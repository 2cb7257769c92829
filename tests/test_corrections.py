"""Test that load rollback and spelling merges recover from a failure before the history rewrite."""

import pytest

from skyledger import cli
from skyledger.plans.corrections import merge_spellings, undo_loads
from skyledger.sources.history import HistoryTable
from tests.builders import (
    at_hour,
    collect_multiset,
    make_clean_batch,
    history,
    read_quarantine,
    collect_rows,
)


def fail_before_rewrite(table, monkeypatch, correction):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "rewrite", lambda *_: 1 / 0)
        correction()


def test_undone_loads_are_quarantined_and_can_be_reloaded(
    spark, workspace, monkeypatch
):
    table = HistoryTable(spark, workspace.history)
    readings = [
        ("A", -1, 1.0),
        ("A", 23, 2.0),
        ("A", 24, 9.0),
        ("B", 25, 99.0),
        ("A", 48, 4.0),
    ]
    table.adopt(history(spark, readings))

    def undo():
        return undo_loads(table, workspace, at_hour(24), at_hour(48))

    fail_before_rewrite(table, monkeypatch, undo)
    for _ in range(2):
        assert sorted(collect_rows(undo())) == [
            ("A", "2024-02", 1, 2, 5.0, 3.0, 2.0),
            ("B", "2024-02", 1, 0, None, None, None),
        ]
    assert sorted(collect_rows(read_quarantine(spark, workspace, "undone"), "id")) == [
        (3,),
        (4,),
    ]
    assert (
        table.load(make_clean_batch(spark, [("A", 23, 0.0), ("A", 24, 0.0)])).inserted
        == 1
    )


def test_merge_keeps_first_spelling_and_first_reading(
    spark, workspace, tmp_path, monkeypatch
):
    table = HistoryTable(spark, workspace.history)
    variant = " SÃO_PAULO_"
    readings = [
        ("São Paulo", 0, 99.0),
        (variant, 0, 1.0),
        (variant, 1, 2.0),
        ("São Paulo", 1, 3.0),
    ]
    table.adopt(
        history(spark, [*readings, ("Sao Paulo", 0, 4.0), ("São  Paulo", 0, 5.0)])
    )
    fail_before_rewrite(table, monkeypatch, lambda: merge_spellings(table, workspace))
    assert cli.main(["respell", str(tmp_path)]) == 0
    assert sorted(
        collect_rows(merge_spellings(table, workspace), "id", "city", "stored_city")
    ) == [
        (1, "São Paulo", "São Paulo"),
        (3, "São Paulo", variant),
        (5, "Sao Paulo", "Sao Paulo"),
        (6, "São  Paulo", "São  Paulo"),
    ]
    duplicates_df = read_quarantine(spark, workspace, "displaced")
    assert collect_multiset(duplicates_df, "id", "temperature_c", "survivor_id") == {
        (2, 1.0, 1): 1,
        (4, 3.0, 3): 1,
    }
