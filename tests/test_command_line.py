from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cardscope import cli
from cardscope.catalog import JOBS


def parse_cli_args(*argv):
    return cli.build_parser().parse_args([str(arg) for arg in argv])


def test_every_job_is_listed_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if name not in help_text or name not in readme] == []


def test_omitted_options_fall_back_to_job_defaults():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        options = cli.get_job_options(parser.parse_args([name, "tables"]))
        assert all(value in job.__defaults__ for value in options.values()), name


def test_prints_result_to_stdout(spark, odd_dir, capsys):
    cli.run(
        spark,
        parse_cli_args("lookup_merchant_listings", odd_dir, "--merchant-id", "M_2"),
    )
    assert capsys.readouterr().out.count("M_2") == 9


def test_writes_result_without_overwriting_existing_directory(spark, odd_dir, tmp_path):
    args = parse_cli_args(
        "target_histogram",
        odd_dir,
        "--bins",
        4,
        "--result",
        tmp_path / "bins",
        "--format",
        "csv",
    )
    cli.run(spark, args)
    assert spark.read.csv(str(tmp_path / "bins"), header=True).count() == 4
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run(spark, args)
