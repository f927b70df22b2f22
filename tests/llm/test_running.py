"""Test the operator CLI, recovery from lost shuffle output and Arrow memory release."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from showledger.llm import queries
from showledger.llm.__main__ import OPERATORS, main
from showledger.llm.texts import rebatch_by_bytes
from tests.llm.corpora import get_data_folder, read_test_table
from tests.support import collect_sorted


def test_help_lists_all_operators(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(operator.__name__ in stdout for operator in OPERATORS)


def test_writes_result_as_parquet(spark, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", "--data", str(get_data_folder()), "--output", output_path])
    assert spark.read.parquet(output_path).count() == len(
        read_test_table("pages", "page_id")
    )


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.packed_pieces])
def test_recomputes_same_rows_after_shuffle_output_loss(spark, query):
    result_df = query(spark, str(get_data_folder("sf0.001")))
    original_rows = collect_sorted(result_df)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert original_rows and collect_sorted(result_df) == original_rows


def test_releases_unused_memory_after_last_batch(monkeypatch):
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    batch = pa.record_batch({"text": ["one", "two"]})
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))

    assert [len(chunk) for chunk in rebatch_by_bytes([batch], size=1)] == [1, 1]
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
