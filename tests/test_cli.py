"""End-to-end CLI tests, from source tables to search results, on the four-film dataset."""

import shutil

import pyarrow.parquet as pq
import pytest

from reelindex.cli import main
from reelindex.workspace import Workspace
from tests.small_catalogue import LOADED_AT, later, build_small_tables
from tests.support import write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("source"), build_small_tables()).folder


@pytest.fixture(scope="module")
def store(spark, source, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("store"))
    main(
        [
            "poll",
            "--source",
            source,
            "--store",
            store_path,
            "--index",
            "--cycles",
            "2",
            "--pause-seconds",
            "0",
        ]
    )
    return store_path


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*args, "--output", output_path])
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run_command


def test_check_reports_all_acceptance_checks(run, store):
    assert sorted(
        run("check", "--store", store, "--word", "camp", "--actor", "Nora Field")
    ) == [
        ("actor", 2, "f1"),
        ("all", 4, None),
        ("fuzzy", 2, "f1"),
        ("genres", 2, None),
        ("no_director", 3, None),
        ("one_writer", 1, None),
        ("placeholder", 1, "f2"),
    ]


@pytest.mark.parametrize(
    ("arguments", "found"),
    [
        ("--kind fuzzy cmap", "f1"),
        ("книга", "f4"),
        (
            "--kind nested --field actors --clause actors.name Nora --clause actors.name Field",
            "f1",
        ),
    ],
)
def test_search_returns_expected_hit(run, store, arguments, found):
    assert [
        (rank, doc_id)
        for rank, doc_id, *_ in run("search", "--store", store, *arguments.split())
    ] == [(1, found)]


def test_export_and_replay_with_settings_from_environment(
    run, store, tmp_path, monkeypatch
):
    main(["export", "--store", store, str(tmp_path / "files")])
    monkeypatch.setenv("REELINDEX_STORE", str(tmp_path / "restored"))
    main(["replay", str(tmp_path / "files")])
    assert run("facet") == [("Drama", 2, 1), ("Sci-Fi", 2, 2)]


def test_stream_processes_change_feed_directory(run, source, tmp_path):
    (tmp_path / "changes").mkdir()
    changes = write_tables(
        tmp_path / "changes",
        {"change_feed": [("person_data", "p3", later(days=1), later(days=1))]},
    )
    main(
        [
            "stream",
            changes.folder,
            "--source",
            source,
            "--store",
            str(tmp_path / "store"),
            "--until-drained",
        ]
    )
    assert run("facet", "--store", str(tmp_path / "store")) == [("Sci-Fi", 1, 1)]


def test_set_cursor_imports_cursor_from_another_loader(run, source, tmp_path):
    main(
        [
            "set-cursor",
            "--store",
            str(tmp_path),
            "person_data",
            "2024-01-01 03:00:00+03:00",
        ]
    )
    assert run("status", "--store", str(tmp_path), "--source", source) == [
        ("film_work_data", None, 4, LOADED_AT, LOADED_AT),
        ("genre_data", None, 3, LOADED_AT, LOADED_AT),
        ("person_data", LOADED_AT, 0, None, None),
    ]


def test_version_is_obsolete_only_after_index_advances_past_it(
    spark, store, tmp_path, capsys
):
    def list_obsolete_versions():
        main(["obsolete", "--store", workspace.folder])
        return [
            line.removeprefix(f"{workspace.folder}/")
            for line in capsys.readouterr().out.splitlines()
        ]

    workspace = Workspace(spark, shutil.copytree(store, str(tmp_path / "copy")))
    workspace.collection.documents.replace(workspace.documents().filter("id = 'f1'"))
    assert list_obsolete_versions() == ["documents/0000000001-replace"]
    workspace.index.follow(workspace.collection.documents)
    assert {
        "documents/0000000002-replace",
        "index/postings/0000000001-replace-at-2",
    } < set(list_obsolete_versions())


def test_job_command_runs_built_in_job(run, source):
    assert ("f3", "Quiet Harbour", None, None) in run("job", "flat_genres", source)


def test_search_raises_when_store_is_not_indexed(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("search", "--store", str(tmp_path / "mistyped"), "camp")
    assert not (tmp_path / "mistyped").exists()
