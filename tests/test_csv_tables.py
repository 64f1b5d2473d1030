"""CSV files keep every value; all texts here are made up, some of them awkward on purpose."""

import glob
import math
import os

from alpenglow.plans import exports, panel
from alpenglow.sources.csv_tables import column_differences, load_csv_dump, read_csv, write_csv

TEXTS = ["a,b", '"', 'say "x"', "\\", "ends\\", '\\"', "x\ny", "x\r\ny", "\r", " é ", "  ", "", "NA", None, "#c",
         "null", '","', "\t", "-"]


def test_round_trip_of_awkward_values(spark, tmp_path):
    numbers = [0.1, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, None, 1e22, 123456789.123456789]
    rows = [(i, t, numbers[i % len(numbers)], None if i % 3 else 2 ** 62 + i) for i, t in enumerate(TEXTS * 20)]
    df = spark.createDataFrame(rows, "k int, name string, x double, n long")
    path = str(tmp_path / "out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_csv(df, path, ["k"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = read_csv(spark, path, df.schema)
    found = sorted(map(tuple, back.collect()))
    assert [(k, t, n) for k, t, _, n in found] == [(k, t, n) for k, t, _, n in rows]
    assert [x and x.hex() for _, _, x, _ in found] == [x and x.hex() for _, _, x, _ in rows]
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    texts = [open(f, encoding="utf-8", newline="").read() for f in files]
    assert len(files) > 1 and all(t.startswith("k,name,x,n\n") for t in texts)
    lasts = [read_csv(spark, f, df.schema).agg({"k": "max"}).first()[0] for f in files]
    assert lasts == sorted(lasts)
    assert {r.different for r in column_differences(df, back, ["k"]).collect()} == {0}


def test_differences_are_counted_per_column(spark):
    schema = "k int, a string, b double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, "", None), (3, "z", math.nan), (4, "only", 0.0)], schema)
    new = spark.createDataFrame([(1, "x", 1.5), (2, None, None), (3, "z", math.nan)], schema)
    assert {tuple(r) for r in column_differences(old, new, ["k"]).collect()} == {("k", 1), ("a", 2), ("b", 2)}


def test_dump_with_na_tokens_and_broken_records(spark, tmp_path):
    (tmp_path / "dump.csv").write_text('id,name,age\n1,NA,"NA"\n2,"",\n3," NA ",7\n4,na,\\\n5,short\n'
                                       '6,"two\nlines ""q""",8\n7,long,1,2\nx,text,3\n', encoding="utf-8")
    schema = spark.createDataFrame([], "id long, name string, age int").schema
    loaded = load_csv_dump(spark, str(tmp_path), schema)
    assert sorted(map(tuple, loaded.rows.collect())) == [(1, None, None), (2, None, None), (3, " NA ", 7),
                                                         (6, 'two\nlines "q"', 8)]
    assert sorted(r.record for r in loaded.rejected.collect()) == ["4,na,\\", "5,short", "7,long,1,2", "x,text,3"]


def test_master_table_survives_the_export(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    back = exports.csv_panel_export(spark, root)
    master = panel.master_panel(spark, root)
    assert back.schema == master.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, master.collect()))
    differences = panel.build(spark, root).store.read("master_csv_differences").collect()
    assert len(differences) == len(master.columns) and {d.different for d in differences} == {0}


def test_geojson_lines_are_written(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    features = {r.feature for r in exports.choropleth_geojson_export(spark, root).collect()}
    store = panel.build(spark, root).store
    path = f"{store.folder}/map_geojson/{store.version('map_geojson')}"
    assert features and {r.value for r in spark.read.text(path).collect()} == features
