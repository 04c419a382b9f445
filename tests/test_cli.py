"""The command-line runner lists every job and runs one."""

from tillroll import __main__ as cli
from tillroll import runs


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert "warehouse_refresh" in listed and "quality_audit" in listed
    assert listed == set(cli.job_names())
    assert all(callable(getattr(runs, name)) for name in listed)


def test_runs_a_job(spark, data_root, capsys):
    assert cli.main(["revenue_by_year", f"{data_root}/sf0.001", "--show", "3"]) == 0
    assert "total_revenue" in capsys.readouterr().out
