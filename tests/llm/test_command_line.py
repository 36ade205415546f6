import pyarrow.parquet as pq
import pytest

from tests.support import read_records
from watchstats.llm.__main__ import JOBS, main


def test_save_writes_all_result_rows(spark, small, tmp_path):
    main(["host_verdicts", "--source", small, "--save", f"{tmp_path}/out"])
    ids = [doc["doc_id"] for doc in read_records(small, "documents")]
    assert sorted(pq.read_table(tmp_path / "out")["doc_id"].to_pylist()) == sorted(ids)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
