import pytest

from sparkfin.sources.warehouse import reader_options


def test_partitioned_read_options():
    opts = reader_options("jdbc:postgresql://warehouse/db", "account_revenue", query_timeout_sec=300,
                          partition_column="user_id", lower_bound=1, upper_bound=1000, num_partitions=16,
                          properties={"user": "reader"})
    assert opts["queryTimeout"] == "300" and opts["numPartitions"] == "16" and opts["user"] == "reader"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"]) == ("user_id", "1", "1000")


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        reader_options("jdbc:x", "t", partition_column="user_id", lower_bound=1)
