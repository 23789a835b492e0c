"""Test the CLI end to end, from the initial load to warehouse validation."""

import pytest

from tests.small_chain import RUN_DAY
from tillstar import cli
from tillstar.star.layout import FACT

pytestmark = pytest.mark.usefixtures("few_rows")


@pytest.fixture
def command(spark, warehouse):
    def run(*args):
        dir_args = (
            "--staging",
            warehouse.staging_dir,
            "--warehouse",
            warehouse.warehouse_dir,
        )
        cli.main([*args, *dir_args], spark)

    return run


def test_load_refresh_and_check(command, chain, capsys):
    command("load", "--source", chain.source().root, "--date", "2024-06-09")
    chain.add("sale_transactions", ("s7", "ann", "H1", RUN_DAY))
    chain.add("sold_lines", ("tent", "s7", 1), ("unlisted", "s7", 1))
    source_dir = chain.source().root
    command("nightly", "--source", source_dir, "--date", "2024-06-12")
    command("rejects", "--source", source_dir)
    command("compact")
    command("check")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|Sales|product|1|" in output
    assert "|fact_revenue_load|13|13|1806.15|" in output
    assert output.count("1806.15") == 5
    assert "|dim_product|productid|6|0|6|4|6|" in output


def test_rewind_lets_daily_refresh_backfill_skipped_day(command, chain, warehouse):
    command("load", "--source", chain.source().root, "--date", "2024-06-12")
    chain.add("sale_transactions", ("s7", "ann", "H1", RUN_DAY))
    chain.add("sold_lines", ("tent", "s7", 1))
    daily_args = "daily", "--source", chain.source().root, "--date", "2024-06-13"
    fact_table = warehouse[FACT]
    command(*daily_args)
    assert fact_table.staged().count() == 12
    command("rewind")
    command(*daily_args, "--stage-only")
    assert (fact_table.staged().count(), fact_table.published().count()) == (13, 12)
    command(*daily_args)
    assert (fact_table.staged().count(), fact_table.published().count()) == (13, 13)


def test_nightly_requires_date_argument(command, capsys):
    with pytest.raises(SystemExit):
        command("nightly", "--source", "anywhere")
    assert "--date" in capsys.readouterr().err
