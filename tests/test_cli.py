import pytest

from tests.helpers import row_counts
from tillwise import cli, workspace


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())
    assert {"build_sales_fact", "forecast_ml", "stream_daily_sales"} < set(
        cli.find_jobs()
    )


def test_passes_options_to_job_and_writes_result(spark, small_shop, tmp_path):
    member_args = [
        "--members",
        "category=Sports, Outdoors",
        "category=Toys",
        "region_name=South",
    ]
    date_args = ["--start", "2023-01-01", "--end", "2025-01-01"]
    cli.main(
        [
            "category_growth_report",
            small_shop,
            "--output-dir",
            str(tmp_path),
            *date_args,
            *member_args,
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/category_growth_report")
    assert set(row_counts(report_df.select("order_year"))) == {(2023,), (2024,)}
    assert set(row_counts(report_df.select("category"))) == {
        ("Sports, Outdoors",),
        ("Toys",),
    }


def test_publishing_job_writes_its_own_tables(spark, small_shop, tmp_path):
    options = [
        "--output-dir",
        str(tmp_path),
        "--keys",
        "category",
        "segment",
        "--horizon",
        "2",
    ]
    cli.main(["forecast_sales", small_shop, *options])
    assert {path.name for path in tmp_path.iterdir()} == {"scores", "forecasts"}
    assert set(row_counts(spark.read.parquet(f"{tmp_path}/forecasts").select("h"))) == {
        (1,),
        (2,),
    }


def test_prints_result_when_output_dir_is_omitted(spark, small_shop, capsys):
    cli.main(["top_movers", small_shop, "--n", "3"])
    assert "revenue_change" in capsys.readouterr().out


def test_run_cleans_up_only_its_own_staging_dirs(
    spark, small_shop, tmp_path, monkeypatch
):
    other_run_dir = tmp_path / "shared/stage-of-another-run"
    other_run_dir.mkdir(parents=True)
    monkeypatch.setattr(
        workspace, "shared_folder", lambda session: str(other_run_dir.parent)
    )
    cli.main(["abc_classes", small_shop, "--output-dir", f"{tmp_path}/out"])
    assert list(other_run_dir.parent.iterdir()) == [other_run_dir]
    assert spark.read.parquet(f"{tmp_path}/out/abc_classes").count() > 0
