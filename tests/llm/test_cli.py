import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latebird.llm.cli import JOBS, main
from latebird.llm.warc import read_archive
from latebird.sources.store import Store

# Synthetic test page.
PAGE = {
    "page_id": 1,
    "url": "https://example.com/a",
    "html": "<nav>Home</nav><p>One, two.</p>",
}


def run_cli_job(spark, data_dir, job_name):
    pq.write_table(pa.Table.from_pylist([PAGE]), data_dir / "pages.parquet")
    main([job_name, "--data", str(data_dir), "--output", str(data_dir / "out")])
    return Store(spark, str(data_dir / "out"))


def test_job_writes_output_table(spark, tmp_path, capsys):
    assert (
        run_cli_job(spark, tmp_path, "page_texts").read("page_texts").first().text
        == "One, two."
    )
    assert capsys.readouterr().out.startswith("1 rows written to")


def test_writes_archives_to_output_dir(spark, tmp_path):
    archive_dir = run_cli_job(spark, tmp_path, "archived_pages").current(
        "archived_pages_files"
    )
    assert [
        record.page_id for record in read_archive(spark, archive_dir).collect()
    ] == [1]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
