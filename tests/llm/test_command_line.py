from jobtide.llm.__main__ import main


def test_cli_runs_named_query_and_writes_result(
    spark, small_dir, small_texts, tmp_path
):
    main(["quality_selection", small_dir, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(small_texts)
