from tilth.llm.__main__ import main
from tilth.llm.tables import load


def test_job_writes_parquet_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tilth.llm.__main__.start_session", lambda: spark)
    main(["formatted_conversations", small_dir, f"{tmp_path}/chats"])
    conversations = load(spark, small_dir, "conversations").select("conv_id").distinct()
    assert spark.read.parquet(f"{tmp_path}/chats").count() == conversations.count()
