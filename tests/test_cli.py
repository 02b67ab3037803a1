"""End-to-end tests for CLI commands, from argument parsing to the printed summary."""

from pathlib import Path

import pytest

from tests.shops import HEADER
from tests.support import at, write_inbox_file, make_event, line
from tillwise.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args: str) -> str:
        main([*args, "--output", str(tmp_path / "out")])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_analyze_csv_file(run, worked_example_csv, tmp_path):
    options = ("--clusters", "2", "--snapshot", "2011-04-01")
    stdout = run("analyze", "--csv", worked_example_csv, *options)
    assert "|14|8|5|165.0|2011-01-03~2011-03-01|8.2|38.1|" in stdout
    [customers_csv] = (tmp_path / "out" / "rfm_results").glob("*.csv")
    assert "105,30,2,60.0,5,5,5,15,Champion,1\n" in customers_csv.read_text()


def test_clean_and_ingest_exports_directory(run, worked_example_csv):
    exports_dir = str(Path(worked_example_csv).parent)
    assert "|price_outlier|2|" in run("clean", "--exports", exports_dir)
    assert "|accepted|1|" in run("ingest", "--exports", exports_dir)


def test_merge_requires_history_only_on_first_run(run, data_dirs):
    data_dir = data_dirs["one_sale"]
    command = ("merge", "monthly-sales", "--feed", f"{data_dir}/invoice_feed.parquet")
    stdout = run(*command, "--history", f"{data_dir}/invoice_lines.parquet")
    assert "|2024-01|5.0|1|1|5.0|updated|" in stdout
    assert run(*command) == stdout


def test_stream_processes_available_files(run, data_dirs, tmp_path):
    inbox = write_inbox_file(
        tmp_path / "inbox", "invoice_feed", [line(line_id=1, sent_at=at("2024-02-01"))]
    )
    history = f"{data_dirs['one_sale']}/invoice_lines.parquet"
    stdout = run("stream", "daily-sales", "--inbox", inbox, "--history", history)
    assert "|2024-01-10|2.5|1|1|1|2.5|" in stdout


def test_stream_drains_backlog_in_micro_batches(run, tmp_path):
    for i, time in enumerate(["2024-01-10 09:00", "2024-01-10 09:10"]):
        inbox = write_inbox_file(
            tmp_path / "inbox", "funnel_events", [make_event(i, "visit", time)]
        )
    options = ("--files-per-batch", "1", "--state-partitions", "2")
    assert "|2|visit|" in run("stream", "sessions", "--inbox", inbox, *options)
    batches = (tmp_path / "out" / "checkpoint" / "sources" / "0").glob("[0-9]")
    assert len(list(batches)) == 2
    assert "sessions/version=1|" in run("compact", "sessions")


def test_query_writes_result_and_rejects_unknown_name(
    run, spark, data_dirs, tmp_path, capsys
):
    assert "|2024-01|2.5|" in run(
        "query", "sales.monthly_sales", "--data", data_dirs["one_sale"]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "monthly_sales")).count() == 1
    with pytest.raises(SystemExit):
        run("query", "sales.yearly_sales", "--data", data_dirs["one_sale"])
    assert "no such query" in capsys.readouterr().err


@pytest.mark.parametrize("source", ["--table", "--csv", "--exports"])
def test_missing_input_exits_with_error_message(run, tmp_path, capsys, source):
    with pytest.raises(SystemExit) as exc_info:
        run("analyze", source, str(tmp_path / "nowhere"))
    assert exc_info.value.code == 1
    assert "input not found" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_ingest_csv_quarantines_malformed_records(run, spark, tmp_path):
    records = [f"1,A,MUG,1,,{price},101,France" for price in ("4.75", "4,75")]
    (tmp_path / "sales.csv").write_text("\n".join([HEADER, *records]))
    assert "|too_long|1|" in run("ingest", "--csv", str(tmp_path / "sales.csv"))
    assert spark.read.parquet(str(tmp_path / "out" / "lines")).count() == 1


def test_campaigns_uses_custom_labels_and_overwrites_previous_lists(
    run, data_dirs, tmp_path
):
    table_path = f"{data_dirs['odd']}/invoice_lines.parquet"
    assert "|Champion|" in run("campaigns", "--table", table_path)
    assert "|früh|" in run(
        "campaigns", "--table", table_path, "--labels", *["früh"] * 6
    )
    assert [path.name for path in tmp_path.glob("out/campaign_lists/list=*")] == [
        "list=1"
    ]
