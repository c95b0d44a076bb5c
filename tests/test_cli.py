import tempfile

from washbay.__main__ import jobs, main


def test_every_job_is_listed_with_its_purpose(capsys):
    found = jobs()
    assert "catalogue_chained_cleaning" in found and "typed_feed" in found and "stream_missing_profile" in found
    main(["list"])
    out = capsys.readouterr().out
    assert all(name in out for name in found)


def test_run_writes_a_new_output_folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["run", "catalogue_release_year", sf0001, "--out", out])
    result = spark.read.parquet(out)
    assert result.columns[-1] == "title_date_year_extracted"
    assert result.count() == spark.read.parquet(f"{sf0001}/movies.parquet").count()
