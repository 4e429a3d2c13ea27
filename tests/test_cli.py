import pyarrow.parquet as pq
import pytest

from tickloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_accepts_options_and_exports_result(small_data, tmp_path):
    cli.main(["rsi", small_data, "periods=[3, 7]", "--export", str(tmp_path / "rsi")])
    assert pq.read_table(tmp_path / "rsi").column_names == [
        "symbol",
        "ts",
        "rsi_3",
        "rsi_7",
    ]


def test_help_documents_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(
        name in help_tokens and job.__doc__ for name, job in cli.find_jobs().items()
    )


def test_rejects_malformed_option(small_data):
    with pytest.raises(SystemExit):
        cli.main(["rsi", small_data, "periods"])
