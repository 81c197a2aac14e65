import pytest

from circulo.operators.key_changes import KEYED_TABLES
from circulo.plans import backup, jobs
from circulo.sources.storage import run_folder
from circulo.sources.tables import read_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_backup_restores_its_tables_and_holds_only_changes(spark):
    """Keys come, change, go, and come back."""
    versions = [
        [("a", 1, None), ("b", 2, "x"), ("c", None, "3")],
        [("a", 1, None), ("b", 2, None), ("d", 4, "y")],
        [("a", None, "1"), ("c", None, "3"), ("d", 4, "y")],
        [],
        [("b", 2, "x")],
    ]
    tables = [spark.createDataFrame(v, "key string, n int, s string") for v in versions]
    folder = run_folder(spark, "backup-test")
    report = [backup.back_up({"t": df}, folder, i)[0][2:] for i, df in enumerate(tables, 1)]
    assert report == [(3, 3, 0, 0), (3, 1, 1, 1), (3, 1, 1, 1), (0, 0, 0, 3), (1, 1, 0, 0)]
    for i, version in enumerate(versions, 1):
        assert rows(backup.restore(spark, folder, "t", i)) == sorted(version, key=repr)
        backup.verify({"t": tables[i - 1]}, folder, i)
    assert rows(spark.read.parquet(f"{folder}/t/2/rows")) == [("b", 2, None), ("d", 4, "y")]
    with pytest.raises(backup.BackupFailed):
        backup.verify({"t": tables[0]}, folder, 2)


def test_backups_around_key_changes(spark, sf0001):
    t = read_tables(spark, sf0001)
    out = run_folder(spark, "backup-test")
    report = {(r.backup, r.table_name): r for r in jobs.incremental_backup(t, out).collect()}
    assert len(report) == 20
    for (number, name), r in report.items():
        now = before = {x[0]: tuple(x) for x in t.get(name).collect()}
        if number == 1:
            before = {}
        elif name in KEYED_TABLES:
            now = {x[0]: tuple(x) for x in spark.read.parquet(f"{out}/tables/{name}").collect()}
        changed = sum(before[k] != now[k] for k in before.keys() & now.keys())
        assert tuple(r)[2:] == (len(now), len(now.keys() - before.keys()), changed, len(before.keys() - now.keys()))
