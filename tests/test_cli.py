"""Test the CLI on synthetic input files."""

import pytest

from backhaul.cli import main
from backhaul.sources.formats import read_csv
from tests.helpers import to_multiset


@pytest.fixture
def inputs(tmp_path):
    orders = tmp_path / "o.csv"
    returns = tmp_path / "r.csv"
    orders.write_text(
        "Order ID,Customer ID,Product ID,Order Date\nA,Ada,P,2024-01-01\nB,Bo,P,\n"
    )
    returns.write_text("Order ID,Return Reason,Return Date\nA,Torn,2024-01-05\n")
    return ["--orders", str(orders), "--returns", str(returns)]


def test_publish_then_preview_query_and_export(spark, inputs, out, capsys, caplog):
    assert main(["preview", "--output-dir", out]) == 1
    assert "No processed data found" in caplog.text

    assert main(["publish", *inputs, "--output-dir", out, "--strict-dates"]) == 0
    assert main(["--rows", "1", "preview", "--output-dir", out]) == 0
    stdout = capsys.readouterr().out
    assert "Ada" in stdout and "Bo" not in stdout

    query = 'SELECT "Customer ID" FROM "sales"."kept" WHERE return_source IS NULL'
    assert (
        main(
            [
                "sql",
                query,
                "--output-dir",
                out,
                "--database",
                "sales",
                "--table",
                "kept",
            ]
        )
        == 0
    )
    assert "Bo" in capsys.readouterr().out

    assert main(["export", "--output-dir", out, "--to", f"{out}/sample"]) == 0
    assert read_csv(spark, f"{out}/sample").count() == 2


def test_upload_is_archived_byte_for_byte(spark, inputs, tmp_path, out):
    payload = b"\xef\xbb\xbfOrder ID,Customer ID,Order Date\r\nA,Ada,2024-01-01,surplus"
    (tmp_path / "o.csv").write_bytes(payload)
    assert (
        main(["upload", *inputs, "--landing-dir", str(tmp_path), "--output-dir", out])
        == 0
    )
    (archived_file,) = (tmp_path / "orders").glob("orders_*.csv")
    assert archived_file.read_bytes() == (tmp_path / "o.csv").read_bytes() == payload


def test_job_accepts_parameters_as_cli_options(spark, awkward_dir, out):
    job_args = ["run", "forecast_product_returns", "--data-dir", awkward_dir]
    assert (
        main(
            ["--save", out, "--format", "csv", *job_args, "--first-week", "2025-03-03"]
        )
        == 0
    )
    weeks = to_multiset(read_csv(spark, out), "return_week")
    assert sorted(weeks) == [(f"2025-03-{day:02}",) for day in (3, 10, 17, 24)]
