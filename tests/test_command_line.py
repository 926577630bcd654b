"""The command line runs one query into a Parquet folder and checks its options."""

import pytest

from shelfwatch import runs
from shelfwatch.__main__ import main

from .conftest import data_dir


def test_query_writes_the_same_rows_as_the_library(spark, tmp_path):
    source = str(data_dir() / "sf0.01")
    out = tmp_path / "gained"
    main(["--run-date", "2025-01-13", "--conf", "spark.sql.shuffle.partitions=8",
          "query", "gained_stores", "--source", source, "--output", str(out)])
    got = sorted(spark.read.parquet(str(out)).collect())
    assert got == sorted(runs.gained_stores(spark, source).collect())
    assert got


def test_conf_needs_key_and_value():
    with pytest.raises(SystemExit):
        main(["--conf", "no-equals-sign", "query", "chain_sizes", "--source", "unused"])
