from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from airtally.folders import Folder, ScratchFolder, scratch_scope, get_checkpoint_folder
from airtally.operators.constraints import Constraints
from airtally.periods import Period
from airtally.session import run_in_parallel
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store
from tests.building import make_df
from tests.comparing import collect_sorted_rows

EVENTS = TableSpec(
    "events",
    {"id": "string", "at": "timestamp"},
    Constraints(key=("id",)),
    dated_by="at",
)
NOTES = TableSpec("notes", {"id": "string"})
JANUARY = "2026-01"
FEBRUARY = "2026-02"
MARCH = "2026-03"


def make_events_df(spark, **dates_by_id):
    return make_df(
        spark,
        EVENTS.columns,
        [(key, day and f"{day}-01"[:10]) for key, day in dates_by_id.items()],
    )


def make_notes_df(spark, *ids):
    return make_df(spark, NOTES.columns, [[key] for key in ids])


def ids(df):
    return [key for (key,) in collect_sorted_rows(df, "id")]


def test_new_table_is_empty_and_create_is_idempotent(spark, store):
    store.create(EVENTS)
    assert store[EVENTS].read().dtypes == list(EVENTS.columns.items())
    assert ids(store[EVENTS].read()) == [] and not store[EVENTS].was_written()
    store[EVENTS].overwrite(make_events_df(spark, a=JANUARY, undated=None))
    store.create(EVENTS)
    assert ids(Store(spark, store.folder.path)[EVENTS].read()) == ["a", "undated"]


def test_overwrite_replaces_only_specified_partitions_and_drops_empty_ones(
    spark, store
):
    table = store[EVENTS]
    table.overwrite(make_events_df(spark, a=JANUARY, b=FEBRUARY, c=MARCH))
    january_paths = table.paths([JANUARY])
    table.overwrite(make_events_df(spark, d=MARCH), [FEBRUARY, MARCH])
    assert ids(table.read()) == ["a", "d"]
    assert table.parts() == [JANUARY, MARCH] and table.paths([JANUARY]) == january_paths


def test_month_partitioned_by_day_resolves_to_its_daily_partitions(spark, store):
    table = store[EVENTS]
    table.overwrite(
        make_events_df(spark, a=JANUARY, b="2026-03-05", c="2026-03-06"),
        daily_months=[MARCH],
    )
    table.append(make_events_df(spark, d="2026-03-07"))
    assert table.parts(Period.of("2026-01-31", "2026-03-07")) == [
        JANUARY,
        "2026-03-05",
        "2026-03-06",
    ]
    assert ids(table.read([MARCH])) == ["b", "c", "d"]
    table.overwrite(make_events_df(spark, e="2026-03-09"), [MARCH])
    assert table.parts() == [JANUARY, MARCH] and ids(table.read()) == ["a", "e"]


def test_repeated_commits_retain_two_version_files_and_stale_reader_sees_latest(
    spark, store
):
    store[NOTES].overwrite(make_notes_df(spark, "a"), ["0"])
    writer = Store(spark, store.folder.path)[NOTES]
    for label in range(50):
        writer.relabel(str(label), str(label + 1))
    assert (
        len(list(Path(store.folder.path, "notes", "_versions").glob("*.json"))) == 1 + 2
    )
    assert store[NOTES].parts() == ["50"]


def test_append_does_not_rewrite_existing_files(spark, store):
    table = store[EVENTS]
    table.append(make_events_df(spark, a=JANUARY))
    initial_paths = table.paths()
    table.append(make_events_df(spark, b=JANUARY))
    assert ids(table.read()) == ["a", "b"] and set(initial_paths) < set(table.paths())


def test_overwrite_by_label_replaces_only_that_partition(spark, store):
    for label, key in [("monday", "a"), ("tuesday", "b"), ("monday", "c")]:
        store[NOTES].overwrite(make_notes_df(spark, key), [label])
    assert ids(store[NOTES].read()) == ["b", "c"]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store[EVENTS]
    table.overwrite(make_events_df(spark, a=JANUARY))
    with pytest.raises(PySparkException, match="events.id breaks the rule not_null"):
        table.overwrite(
            table.read().union(
                make_df(spark, EVENTS.columns, [(None, "2026-03-01")]).repartition(2)
            )
        )
    with pytest.raises(ValueError, match="outside the parts"):
        table.overwrite(make_events_df(spark, b=JANUARY), [MARCH])
    assert ids(table.read()) == ["a"]


def test_read_fails_on_schema_mismatch(spark, store):
    store.create(EVENTS)
    with pytest.raises(ValueError, match="has the columns"):
        store[EVENTS.with_columns(extra="int")].read()


def test_reader_sees_later_commits_from_another_job(spark, store):
    store[NOTES].overwrite(make_notes_df(spark, "a"))
    for key in "bc":
        Store(spark, store.folder.path)[NOTES].append(make_notes_df(spark, key))
    assert ids(store[NOTES].read()) == ["a", "b", "c"]


def test_concurrent_write_conflict_fails_second_commit_and_preserves_first(
    spark, store
):
    store[NOTES].overwrite(make_notes_df(spark, "a"))
    commit_stale_write = store[NOTES].prepare(make_notes_df(spark, "late"))
    Store(spark, store.folder.path)[NOTES].append(make_notes_df(spark, "b"))
    with pytest.raises(FileExistsError):
        commit_stale_write()
    assert ids(store[NOTES].read()) == ["a", "b"]


def test_last_batch_id_is_preserved_across_other_writes(spark, store):
    store[NOTES].overwrite(make_notes_df(spark, "a"), batch_id=0)
    store[NOTES].append(make_notes_df(spark, "b"))
    assert store[NOTES].has_batch(0) and not store[NOTES].has_batch(1)


def test_run_deletes_only_its_own_superseded_folders(spark, store):
    store[NOTES].overwrite(make_notes_df(spark, "of an earlier run"))
    written_paths = store[NOTES].paths()
    table = Store(spark, store.folder.path)[NOTES]
    for key in "abc":
        table.overwrite(make_notes_df(spark, key))
        written_paths += table.paths()
    assert [Path(path).exists() for path in written_paths] == [True, False, True, True]
    assert set(store.unused_paths()) == {written_paths[0], written_paths[2]}


def test_add_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first ₦")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first ₦"


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleanup_keeps_parent(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchFolder(spark) as scratch:
        assert ids(scratch.keep(make_notes_df(spark, "a"))) == ["a"]
        assert Path(scratch.path).parent == checkpoint_dir
    assert checkpoint_dir.exists() and not Path(scratch.path).exists()


def test_scratch_scope_applies_to_its_parallel_steps_but_not_unrelated_threads(spark):
    def make_scratch_path():
        return Path(ScratchFolder(spark).path)

    with ThreadPoolExecutor(1) as unrelated_pool, scratch_scope(spark):
        scoped_paths = run_in_parallel(spark, make_scratch_path, make_scratch_path)
        unscoped_path = unrelated_pool.submit(make_scratch_path).result()
    assert (
        scoped_paths[0].parent == scoped_paths[1].parent
        and scoped_paths[0].parent.parent
        == unscoped_path.parent
        == make_scratch_path().parent
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
