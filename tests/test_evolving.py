"""Tables whose columns and types grow with the files loaded into them."""

from __future__ import annotations

import pytest

from tripmart.sinks.evolving import LayoutConflict, load_files, read_evolving


def _file(spark, scratch, name, *columns):
    folder = f"{scratch}/{name}"
    spark.range(1).selectExpr(*columns).write.mode("overwrite").parquet(folder)
    return folder


def _rows(spark, path):
    table = read_evolving(spark, path)
    return table.schema.simpleString(), sorted(map(tuple, table.collect()), key=repr)


def test_columns_are_added_and_types_widened_in_any_order_of_loading(spark, scratch):
    old = _file(spark, scratch, "old", "1 as id", "2L as riders")
    new = _file(spark, scratch, "new", "3L as ID", "4.5D as riders", "'x' as Note")
    respelled = _file(spark, scratch, "respelled", "5L as id", "null::double as riders", "'y' as note")
    files = {"old": old, "new": new, "respelled": respelled}
    for order in (["old", "new", "respelled"], ["respelled", "new", "old"]):
        path = f"{scratch}/table-{order[0]}"
        for name in order:
            load_files(spark, path, name, files[name])
        assert _rows(spark, path) == ("struct<id:bigint,riders:double,note:string>",
                                      [(1, 2.0, None), (3, 4.5, "x"), (5, None, "y")])


def test_stored_files_are_not_rewritten_and_a_repeated_load_replaces_its_rows(spark, scratch):
    path = f"{scratch}/table"
    load_files(spark, path, "2019", _file(spark, scratch, "a", "1 as id"))
    before = set(read_evolving(spark, path).inputFiles())
    load_files(spark, path, "2020", _file(spark, scratch, "b", "2L as id", "true as late"))
    assert before < set(read_evolving(spark, path).inputFiles())
    load_files(spark, path, "2020", _file(spark, scratch, "c", "3L as id", "false as late"))
    assert _rows(spark, path)[1] == [(1, None), (3, False)]


def test_types_without_a_common_one_are_refused_and_change_nothing(spark, scratch):
    path = f"{scratch}/table"
    load_files(spark, path, "numbers", _file(spark, scratch, "a", "1 as id"))
    with pytest.raises(LayoutConflict, match="column id: "):
        load_files(spark, path, "text", _file(spark, scratch, "b", "'one' as id"))
    assert _rows(spark, path) == ("struct<id:int>", [(1,)])
    with pytest.raises(FileNotFoundError):
        read_evolving(spark, f"{scratch}/elsewhere")
