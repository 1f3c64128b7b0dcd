"""Check that publishing releases avoids redundant or unnecessary reads and computation."""

from jobmart.operators.differences import diff_tables
from jobmart.operators.frames import create_small_df
from jobmart.plans import publishing
from jobmart.plans.releases import release_history
from jobmart.sources.workspace import stage
from tests.support import Lake, assert_rows_equal, utc

SCHEMA = "id bigint, text string"


def test_company_matching_reruns_only_when_companies_change(
    spark, tmp_path, output, monkeypatch
):
    """The companies and their review are synthetic test data."""
    lake = Lake.of(
        tmp_path / "lake",
        d_entreprise=[
            (1, "1", "Maison Dupont", None),
            (2, "1", "Maison Dupond", None),
            (3, "1", None, None),
        ],
        new_companies=[(4, "1", "Maison Dupont", "De 1 à 50 employés", 1)],
        f_avis=[(7, None, None, "avis", None, None, 2, utc(2021, 6, 1))] * 2,
    )
    original_find_clusters = publishing.find_clusters
    input_counts = []
    monkeypatch.setattr(
        publishing,
        "find_clusters",
        lambda *args: input_counts.append(args[0].count())
        or original_find_clusters(*args),
    )
    expected = [
        (2, "f_avis", 7, "added", 0, 2, None),
        (3, "f_avis", 7, "changed", 2, 2, "id_entreprise"),
        (3, "d_entreprise", 1, "removed", 1, 0, None),
        (3, "d_entreprise", 4, "added", 0, 1, None),
    ]
    assert_rows_equal(release_history(spark, lake.folder, output), expected)
    assert input_counts == [3, 4]


def test_diff_rereads_only_tables_with_changed_rows(spark):
    def stage_rows(*rows):
        return stage(create_small_df(spark, rows, SCHEMA))

    before = {
        "same": stage_rows((1, None)),
        "grown": stage_rows((1, "a")),
        "edited": stage_rows((None, "a"), (2, None)),
    }
    after = before | {
        "grown": stage_rows((1, "a"), (None, None)),
        "edited": stage_rows((None, None), (2, None), (2, None)),
    }
    diff_df = diff_tables(before, after, dict.fromkeys(after, "id"))
    expected = [
        ("grown", None, "added", 0, 1, None),
        ("edited", None, "changed", 1, 1, "text"),
        ("edited", 2, "changed", 1, 2, ""),
    ]
    assert_rows_equal(diff_df, expected)
    assert [
        name
        for name, df in after.items()
        if set(df.inputFiles()) & set(diff_df.inputFiles())
    ] == ["edited"]


def test_diff_of_new_table_reads_ids_directly_from_source(spark):
    df = stage(
        create_small_df(spark, [(1, "a"), (1, "a"), (1, None), (None, "b")], SCHEMA)
    )
    diff_df = diff_tables(
        {}, {"t": df, "empty": df.limit(0)}, {"t": "id", "empty": "id"}
    )
    assert_rows_equal(
        diff_df, [("t", 1, "added", 0, 3, None), ("t", None, "added", 0, 1, None)]
    )
    assert set(diff_df.inputFiles()) == set(df.inputFiles())


def test_diff_is_empty_for_identical_or_empty_tables(spark):
    df = stage(create_small_df(spark, [(1, "a"), (None, None)], SCHEMA))
    for table_df in (df, df.limit(0)):
        assert (
            diff_tables({"t": table_df}, {"t": table_df}, {"t": "id"}).collect() == []
        )
