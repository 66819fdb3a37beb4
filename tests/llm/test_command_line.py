import pyarrow.parquet as pq

from halfstar.llm import __main__ as command_line
from tests.llm.made_up_corpus import write_corpus


def test_main_writes_query_result_and_output_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_corpus(
        tmp_path, pages=[(7, "http://example.org/", "<p>Made up</p>")]
    )
    command_line.main(["warc_round_trip", data_dir, str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out/result")["page_id"].to_pylist() == [7]
    assert sorted(file.suffix for file in (tmp_path / "out/files").iterdir()) == [
        ".gz",
        ".jsonl",
    ]
