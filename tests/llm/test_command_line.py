import inspect
import json

from apptally.llm import command_line, queries
from tests.llm.support import documents


def test_all_queries_are_registered():
    functions = (
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    )
    jobs = {
        job
        for job in functions
        if [*inspect.signature(job).parameters] == ["spark", "folder"]
    }
    assert jobs == set(queries.NAMED_QUERIES)


def test_writes_output_and_prints_row_count(
    spark, vocabulary, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    documents(spark, [(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    path_args = "--data", str(tmp_path), "--output", str(tmp_path / "counts")
    command_line.run_command(
        queries.NAMED_QUERIES, ["section_token_counts", *path_args]
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"rows": 3}
    assert spark.read.parquet(path_args[-1]).count() == 3
