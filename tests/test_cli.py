"""The command-line runner lists every job and runs one to a Parquet folder."""

from __future__ import annotations

from starhouse.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out
    assert "sales_by_month" in printed and "build_fact_rebuy_sales" in printed
    assert len(job_names()) >= 60


def test_run_writes_the_result(spark, data_dir, scratch):
    out = scratch / "top"
    assert main(["top_selling_titles", str(data_dir / "sf0.001"), "--output", str(out)]) == 0
    got = spark.read.parquet(str(out))
    assert got.columns == ["rank", "title", "lines", "orders", "revenue"]
    assert got.count() == 20
