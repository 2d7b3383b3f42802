from cadenza import cli


def test_report_job_writes_rows(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "report")
    assert cli.main(["daily-active-users", "--input", sf0001, "--output", out]) == 0
    printed = capsys.readouterr().out.strip().split("\t")
    assert printed[0] == "daily-active-users"
    assert int(printed[1]) == spark.read.parquet(out).count() > 0


def test_loader_job_prints_table_counts(spark, sf0001, tmp_path, capsys):
    assert cli.main(["keyed-star", "--input", sf0001, "--output", str(tmp_path / "star")]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert {line.split("\t")[0] for line in lines} == {"songs", "artists", "time", "users", "songplays"}


def test_every_job_name_is_unique():
    assert not set(cli.LOADERS) & set(cli.REPORTS)
