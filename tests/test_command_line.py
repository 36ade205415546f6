import pyarrow.parquet as pq
import pytest

from tests.support import read_records
from watchstats.__main__ import find_jobs, main


def test_passes_command_line_arguments_to_job(spark, odd, tmp_path):
    main(
        [
            "producer_catalog",
            "--source",
            odd,
            "--producer-id",
            "3",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    expected = [
        row["name"] for row in read_records(odd, "movie") if row["producer_id"] == 3
    ]
    assert (
        sorted(pq.read_table(tmp_path / "out")["movie"].to_pylist())
        == sorted(expected)
        != []
    )


def test_help_lists_all_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
    assert {"load_weekly", "stream_all_calls", "check_unique"} <= find_jobs().keys()
    assert "weekly_steps" not in help_text
