"""In-process tests for every CLI command."""

import shlex

import pytest

from tallyworks.cli import main
from tallyworks.registry import QUERIES
from tests.support import write_lines

# Command line -> text expected in stdout. $ is the data directory; OUT is a new output directory.
COMMANDS = {
    "query sum_of_squares $": "square_sum",
    "retail-report $/product_lines.parquet $/purchase_lines.parquet OUT --discount-rate 0.5": (
        "highest_spend"
    ),
    "backfill $ OUT --days 2024-01-02": "2024-01-02",
    "not-sold $ --day 2024-01-02": "product_name",
    "push-report $/archive_lines.parquet $/employee_logins.parquet": "employees",
    "word-summary p,q,p 2,3,4": "[4, 8]",
    "word-summary $/word_list.parquet $/number_list.parquet": "doubled_values",
    "key-layout $/int_pairs.parquet --partitions 3": "gathered",
    "key-layout $/int_pairs.parquet --contents": "pair_value|partition_id",
    "key-layout $/int_pairs.parquet --lists": "value_list|partition_id",
    "pushes $/archive_lines.parquet": "event",
    "price-check $/product_lines.parquet $/purchase_lines.parquet OUT": "price_gap",
    "sales-cube $/purchases.parquet OUT": "rolled_up",
    "load-warehouse $/repo_events.parquet OUT": "push_count",
    "even-layout $/number_list.parquet --partitions 3": "67",
    "load-purchases $/purchase_lines.parquet OUT": "total_price",
    "merge-catalog $/product_lines.parquet OUT --initial $/products.parquet": "kept",
    "merge-events $/archive_lines.parquet OUT": "archive",
    "merge-daily-sales $/purchase_lines.parquet OUT": "revenue",
    "stream-promotions $/purchase_lines.parquet OUT --gift-item 4242 --rows 999": "4242",
    "stream-customers $/purchases.parquet OUT": "last_day",
    "stream-revenue $/purchases.parquet $/products.parquet OUT": "product_name",
    "stream-employees $/archive_lines.parquet $/employee_logins.parquet OUT": "last_push_at",
    "stream-sessions $/repo_events.parquet OUT": "session_end",
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_prints_expected_output(awkward_dir, tmp_path, capsys, command):
    command_line = command.replace("OUT", str(tmp_path / "out")).replace(
        "$", awkward_dir
    )
    assert main(shlex.split(command_line)) == 0
    assert COMMANDS[command] in capsys.readouterr().out


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_push_report_saves_hour_range_to_parquet(spark, tmp_path):
    for hour in range(3):
        # Synthetic event.
        push_event = '{"type":"PushEvent","actor":{"login":"ann"}}'
        write_lines(tmp_path / f"2024-04-22-{hour}.json.gz", [push_event])
    employees_path = write_lines(tmp_path / "staff.txt", ["ann"])
    output_path = str(tmp_path / "boards")
    hour_args = ["--hours", "2024-04-22T01", "2024-04-22T05"]
    assert (
        main(
            [
                "push-report",
                str(tmp_path),
                employees_path,
                *hour_args,
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert [row.pushes for row in spark.read.parquet(output_path).collect()] == [2, 2]


def test_failure_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["push-report", str(tmp_path), str(tmp_path / "missing.txt")]) == 1
    assert "missing.txt does not exist" in capsys.readouterr().err


def test_table_maintenance_commands(spark, tmp_path, capsys):
    # Synthetic input with one malformed line.
    feed_path, output_dir = (
        write_lines(tmp_path / "catalog.txt", ["1#kettle#2#3", "oops"]),
        tmp_path / "out",
    )
    steps = {
        f"load-products {feed_path} {output_dir}": "kettle",
        f"table {output_dir} quarantine": "oops",
        f"compact {output_dir} products": "kettle",
        f"unused {output_dir}": f"{output_dir}/products/commit=0000000001",
    }
    for command, expected_output in steps.items():
        assert main(shlex.split(command)) == 0
        assert expected_output in capsys.readouterr().out
