import pytest

from tabulark.sources.growing_table import TieredTable
from tests.support import collect_rows

ROW_SCHEMA = "key INT, version INT"


@pytest.fixture
def growing(spark, tmp_path):
    def get_latest_records(df):
        return df.groupBy("key").max("version").toDF("key", "version")

    return TieredTable(spark, str(tmp_path), ROW_SCHEMA, get_latest_records, fan_in=2)


def test_missing_table_reads_as_empty(growing):
    growing.compact()
    assert growing.read().columns == ["key", "version"] and growing.read().isEmpty()


def test_compaction_merges_full_tiers_into_next_tier(growing, table):
    tier_history = []
    for version in range(5):
        assert collect_rows(
            growing.append(table([(version % 2, version)], ROW_SCHEMA))
        ) == [(version % 2, version)]
        growing.compact()
        tier_history.append(sorted(growing.current_runs().values()))
    assert tier_history == [[0], [1], [0, 1], [2], [0, 2]]
    assert collect_rows(growing.read(), "version") == [(0, 2), (1, 3), (0, 4)]


def test_recovers_from_interrupted_compaction_without_data_loss(
    growing, table, tmp_path
):
    for key in range(2):
        growing.append(table([(key, 0)], ROW_SCHEMA))
    # Simulate a crash on an object store by writing a run without its commit marker.
    table([(0, 0)], ROW_SCHEMA).write.parquet(f"{tmp_path}/run=3")
    growing.append(table([(2, 0)], ROW_SCHEMA))
    growing.compact()
    assert growing.current_runs() == {"run=5": 1}
    assert collect_rows(growing.read(), "key") == [(0, 0), (1, 0), (2, 0)]
