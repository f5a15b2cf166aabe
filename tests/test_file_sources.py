"""Reading landing files and a model drop directory from real files the test writes."""

from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.sources import landing
from models_for_tests import LIN_A, TREE_A


def test_landing_text_lines(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # made-up landing files: a header, padded fields, a CRLF line, an empty line, a final line feed
    (folder / "a.csv").write_bytes(b'"h1";"h2"\n7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5\r\n\n'
                                   b' 8 ;0.5;0.1;2;0.05;10;30;0.99;3.3;0.6;10;6\n')
    (folder / "b.csv").write_bytes(b"7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5")
    lines = landing.read_landing_text(spark, str(folder))
    got = {(r["path"].rsplit("/", 1)[-1], r["line_no"]): r["line"] for r in lines.collect()}
    assert got == {
        ("a.csv", 1): '"h1";"h2"',
        ("a.csv", 2): "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5\r",
        ("a.csv", 3): "",
        ("a.csv", 4): " 8 ;0.5;0.1;2;0.05;10;30;0.99;3.3;0.6;10;6",
        ("b.csv", 1): "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5",
    }
    recs = landing.read_records_csv(lines)
    assert recs.count() == 3 and recs.filter(F.col("fixed_acidity") == 8.0).count() == 1


def test_model_drop_directory(spark, tmp_path):
    drop = tmp_path / "drop" / "d1"
    drop.mkdir(parents=True)
    (drop / "lin.pmml").write_bytes(LIN_A)
    (drop / "tree one.pmml").write_bytes(TREE_A)
    (drop / "empty.pmml").write_bytes(b"")
    (drop / "notes.txt").write_bytes(b"not a model")
    files = landing.read_model_drop(spark, f"file:{drop}")
    ups = landing.model_files_updates(files, f"file:{tmp_path}/drop")
    val = {r["name"]: (r["status"], r["family"]) for r in registry.validate_models(ups).collect()}
    assert val == {"lin": ("ok", "regression"), "tree one": ("ok", "tree"), "empty": ("load_failed", None)}
