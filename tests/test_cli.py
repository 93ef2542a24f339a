"""Tests that each CLI command dispatches to its job with the correct arguments."""

import inspect

import pyarrow.parquet as pq
import pytest

from tests.samples import NOON, make_arrow_table, customer, header, sale
from tillstar import cli
from tillstar.sources.schemas import SALE_COLUMNS

INPUTS = {
    "fact_sales": [sale("O1", amount=123), sale("O2", amount=1000)],
    "dim_orders": [header("O1", channel="Kiosk")],
    "dim_customers": [customer("C1")],
    "order_updates": [
        header("O1", "Returned", update_id=1, changed_at=NOON, is_deleted=False)
    ],
    "customer_updates": [customer("C1", "goa", update_id=1, changed_at=NOON)],
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout. ``@`` expands to the sample input folder."""
    for table_name, rows in INPUTS.items():
        (tmp_path / table_name).mkdir()
        pq.write_table(
            make_arrow_table(table_name, rows), tmp_path / table_name / "rows.parquet"
        )
    (tmp_path / "outlets").mkdir()
    (tmp_path / "outlets/sales.csv").write_text(",".join(SALE_COLUMNS) + "\nO1,C1\n")

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("ingest @/outlets @/out", "shape"),
        ("merge-sales @/fact_sales @/out --batch 7", "1123.0"),
        (
            "merge-orders @/dim_orders @/order_updates @/out --batch 2024-06-01",
            "Returned",
        ),
        (
            "merge-customers @/dim_customers @/customer_updates @/out --batch 2024-06-01",
            "Goa",
        ),
        ("stream-sales @/fact_sales @/out", "123.00"),
        ("stream-quality @/fact_sales @/out", "1123.0"),
        ("stream-customers @/fact_sales @/out", "1123.0"),
        ("stream-revenue @/fact_sales @/dim_orders @/out", "Kiosk"),
        ("stream-matches @/fact_sales @/dim_orders @/out --ended", "false"),
    ],
)
def test_feed_commands_print_expected_output(run, command, shown):
    assert shown in run(command)


@pytest.mark.parametrize(
    "command", "refresh etl elt bi-refresh analyses eda kpi publish-dashboards".split()
)
def test_batch_command_options_match_job_signatures(command):
    options = vars(cli.build_parser().parse_args([command, "from", "to"]))
    job = options.pop("job")
    inspect.signature(job).bind(
        None, **{name: options[name] for name in options.keys() - cli.COMMON_OPTIONS}
    )


def test_runs_query_by_name(run, awkward):
    assert "micro" in run(f"query band_distribution {awkward}")
    with pytest.raises(SystemExit, match="monthly_growth"):
        run(f"query no_such_query {awkward}")


def test_save_does_not_overwrite_existing_output(run, awkward, tmp_path):
    run(f"query band_distribution {awkward} --save @/bands.csv")
    (output_file,) = (tmp_path / "bands.csv").glob("*.csv")
    with pytest.raises(Exception, match="already exists"):
        run(f"query dq_audit {awkward} --save @/bands.csv")
    assert output_file.read_text().startswith("revenue_band,orders\n")
