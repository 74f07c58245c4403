import pytest
from tillstar.sinks.warehouse import replace_catalog_table, replace_jdbc_table


def test_replace_twice_keeps_only_the_new_rows(spark, scratch):
    types = {"k": "INT", "name": "VARCHAR(5)"}
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    replace_catalog_table(spark, first, "scratchdb.t1", types, root=scratch)
    second = spark.createDataFrame([(3, "c")], "k int, name string")
    out = replace_catalog_table(spark, second, "scratchdb.t1", types, root=scratch)
    assert sorted(tuple(r) for r in out.collect()) == [(3, "c")]


def test_too_long_text_fails_and_keeps_previous_table(spark, scratch):
    types = {"k": "INT", "name": "VARCHAR(5)"}
    ok = spark.createDataFrame([(1, "short")], "k int, name string")
    replace_catalog_table(spark, ok, "scratchdb.t2", types, root=scratch)
    bad = spark.createDataFrame([(2, "far too long")], "k int, name string")
    with pytest.raises(Exception):
        replace_catalog_table(spark, bad, "scratchdb.t2", types, root=scratch)
    assert [tuple(r) for r in spark.table("scratchdb.t2").collect()] == [(1, "short")]


def test_replacement_takes_the_new_columns(spark, scratch):
    old = spark.createDataFrame([(1, "a")], "k int, name string")
    replace_catalog_table(spark, old, "scratchdb.t3", {"k": "INT", "name": "VARCHAR(5)"}, root=scratch)
    new = spark.createDataFrame([("b", 2.5)], "label string, share double")
    out = replace_catalog_table(spark, new, "scratchdb.t3", {"label": "VARCHAR(5)", "share": "DOUBLE"}, root=scratch)
    assert out.columns == ["label", "share"]
    assert [tuple(r) for r in out.collect()] == [("b", 2.5)]


def test_invalid_text_fails_before_the_database_is_reached(spark):
    rows = spark.createDataFrame([("far too long",)], "name string")
    with pytest.raises(Exception, match="name longer than 5 characters"):
        replace_jdbc_table(rows, "people", {"name": "VARCHAR(5)"}, "jdbc:nowhere:there")


class Recorded:
    """Made up for the test: notes what a database connection is asked to do, and fails at one statement."""

    def __init__(self, log, fails_at=None):
        self.log, self.fails_at = log, fails_at

    def createStatement(self):
        return self

    def execute(self, sql):
        self.log.append(sql)
        if self.fails_at and self.fails_at in sql:
            raise RuntimeError("refused")

    def __getattr__(self, name):
        return lambda *args: self.log.append(name)


@pytest.mark.parametrize("fails_at", [None, "RENAME"])
def test_a_database_table_is_exchanged_in_one_transaction(spark, fails_at):
    log = []
    def replace():
        replace_jdbc_table(spark.range(3).toDF("k"), "star.people", {"k": "INT"}, "jdbc:made:up",
                           write=lambda rows, table, *_: log.append(f"WRITE {rows.count()} {table}"),
                           connect=lambda *_: Recorded(log, fails_at))
    if fails_at:
        with pytest.raises(RuntimeError, match="refused"):
            replace()
    else:
        replace()
    staging = log[0].split()[2]
    begun = [f"WRITE 3 {staging}", "setAutoCommit", "DROP TABLE IF EXISTS star.people", f"ALTER TABLE {staging} RENAME TO people"]
    undone = ["rollback", "close", "setAutoCommit", f"DROP TABLE IF EXISTS {staging}", "commit", "close"]
    assert log == begun + (undone if fails_at else ["commit", "close"])
