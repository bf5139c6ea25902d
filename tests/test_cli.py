import json

import pytest

from apptally.cli import build_parser, main
from apptally.cli.commands import COMMANDS
from apptally.sources.raw_files import read_page_files
from tests.support import catalog_body, make_metric, page_html, tuples


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("apptally.cli.build_session", lambda _: spark)

    def invoke(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return invoke


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: apptally {name}" in capsys.readouterr().out


def test_read_page_files_preserves_full_content(spark, tmp_path):
    contents = {
        "7": " \r\nゲーム\r\r\n",
        "-3": "\ufeff<p>",
        str(2**40): "x" * 10**6,
        "notes": "y",
    }
    for stem, text in contents.items():
        (tmp_path / f"{stem}.html").write_bytes(text.encode())
    (tmp_path / "8.txt").write_text("not a page")
    pages = tuples(read_page_files(spark, str(tmp_path)))
    expected = dict(zip([7, -3, 2**40, None], contents.values()))
    assert {page.app_id: page.html for page in pages} == expected
    assert all(page.status == 200 and page.fetched_at for page in pages)


def test_end_to_end_ingest_report_export_and_restore(run, tmp_path, table_name):
    input_dir = tmp_path / "saved files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "apps.json").write_text(catalog_body((1, "a"), (2, "b")))
    for app_id in (1, 2, 3):
        (input_dir / f"{app_id}.html").write_text(page_html(followers=app_id), "utf-8")
    table_args = "--table", table_name, "--location", tmp_path / "app_metrics.parquet"
    input_args = "--catalog-folder", input_dir, "--pages-folder", input_dir

    assert run("daily-run", *input_args, *table_args, "--output", output_dir) == {
        "valid_ids": 2,
        "pages": {"accepted": 2, "rejected": 0},
        "rows": {"inserted": 2, "updated": 0, "affected": 2},
    }
    capped = run(
        "ingest-current-catalog",
        *input_args,
        *table_args,
        "--max-apps",
        1,
        "--output",
        output_dir / "a",
    )
    assert (capped["valid_ids"], capped["succeeded"], capped["rows"]["updated"]) == (
        1,
        1,
        1,
    )
    assert (
        run("ingest-watchlist", *input_args, *table_args, "--ids", 3, 9)["succeeded"]
        == 1
    )
    assert run("report", *table_args, "--output", output_dir)["top_followers"] == 3
    assert run(
        "query", "top_followers", "--data", tmp_path, "--output", output_dir / "top"
    ) == {"rows": 3}
    run("export-csv", *table_args, "--output", output_dir / "csv")
    assert run("roll-up", *table_args) == {"rows": 3}
    assert len(run("delete-day", *table_args)["removed"]) == 1
    restored = run(
        "load-staging",
        "--staging-folder",
        output_dir / "csv",
        *table_args,
        "--rejects",
        output_dir / "x",
    )
    assert restored["inserted"] == 3


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("report --table {table} --output {folder}/out", "there is no table"),
        (
            "query review_bombs --data {data} --output {folder}/out --day 2024-01-01",
            "has no day",
        ),
        ("query top_followers --data {data} --output {folder}", "refusing to replace"),
        ("create-table --table {table} --location {folder}", "refusing to replace"),
    ],
)
def test_invalid_commands_exit_without_side_effects(
    run, capsys, data_root, tmp_path, table_name, line, complaint
):
    (tmp_path / "notes.txt").write_text("not a result")
    with pytest.raises(SystemExit):
        run(
            *line.format(
                data=data_root / "sf0.001", folder=tmp_path, table=table_name
            ).split()
        )
    assert complaint in capsys.readouterr().err
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    "line",
    [
        "create-table --rows {data}/app_metrics.parquet {table}",
        "ingest-batch {catalog} {pages} {table} {rejects} --max-apps 100000 --drop-blocked",
        "worklist {catalog} {output} {rejects} --max-apps 2",
        "collect-records --watchlist {data}/watchlist.parquet {pages} {output} {rejects}",
        "quarantine-pages {pages} {output}",
        "load-records --records {data}/scraped_records.parquet {table} {rejects}",
        "merge-batches --staged {data}/staged_metrics.parquet {table}",
        "merge-if-newer --staged {data}/staged_metrics.parquet {table} {rejects}",
        "expire {table} --retention-days 7",
        "reload-day {pages} {table} --day 2024-01-30",
        "backfill {pages} {table}",
        "compact {table}",
        "stream-pages --landing {data}/page_snap* {stream} {rejects}",
        "stream-records --landing {data}/scraped_rec* {stream} {rejects}",
        "stream-follower-trend --landing {data}/staged_met* {stream}",
        "stream-fetch-health --landing {data}/page_snap* {stream}",
        "stream-retry-bursts --landing {data}/page_snap* {stream} {output}",
        "stream-new-apps --landing {data}/catalog_doc* {stream}",
        "query top_followers --data {data} {output} --day 2024-01-29",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_dispatch_to_jobs(run, data_root, tmp_path, store, line):
    data_dir = data_root / "sf0.001"
    table_name = store([make_metric(770, 30), make_metric(770, 30)]).name
    command = line.format(
        data=data_dir,
        catalog=f"--catalog {data_dir}/catalog_docs.parquet",
        pages=f"--pages {data_dir}/page_snapshots.parquet",
        table=f"--table {table_name}",
        stream=f"--table {table_name}_streamed --progress {tmp_path}/progress",
        output=f"--output {tmp_path}/output",
        rejects=f"--rejects {tmp_path}/rejects",
    )
    result = run(*command.split())
    assert result and result != {"rows": 0}
