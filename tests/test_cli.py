"""The command-line job and the names kept for callers of the original API."""

import os

from snapdiff import __main__ as cli
from snapdiff.compat import compute_row_hash, get_non_key_cols, run_cdc


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_cli_writes_partitioned_audit(spark, workdir, capsys):
    prev, curr = os.path.join(workdir, "prev.csv"), os.path.join(workdir, "curr.csv")
    write(prev, "emp_id,name,salary\n1,Ann,100\n2,Bob,200\n")
    write(curr, "emp_id,name,salary\n1,Ann,100\n2,Bob,250\n3,Cy,300\n")
    out = os.path.join(workdir, "audit")
    assert cli.main(["--prev", prev, "--curr", curr, "--keys", "emp_id", "--schema",
                     "emp_id bigint, name string, salary bigint", "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "previous rows: 2" in printed and "current rows:  3" in printed
    flags = {r.emp_id: r.cdc_flag for r in spark.read.parquet(out).collect()}
    assert flags == {1: "NC", 2: "U", 3: "I"}


def test_compat_names(spark):
    df = spark.createDataFrame([(1, "Alice", 50000)], "id bigint, name string, salary bigint")
    assert get_non_key_cols(df, ["id"]) == ["name", "salary"]
    h = compute_row_hash(df, ["name", "salary"]).first().row_hash
    assert h == "cc4eae2acabc0691c49dd490127339eabc605adc360aa7d0bfa967585de3d80a"
    ins, upd, same = run_cdc(df, df, ["id"])
    assert (ins.count(), upd.count(), same.count()) == (0, 0, 1)


def test_cli_prints_audit_in_key_order(spark, workdir, capsys):
    prev, curr = os.path.join(workdir, "prev.csv"), os.path.join(workdir, "curr.csv")
    write(prev, "emp_id,name\n2,Bob\n")
    write(curr, "emp_id,name\n3,Cy\n2,Rob\n")
    assert cli.main(["--prev", prev, "--curr", curr, "--schema", "emp_id bigint, name string", "--show", "5"]) == 0
    out = capsys.readouterr().out
    assert out.index("Rob") < out.index("Cy")


def test_work_folders_live_under_the_checkpoint_folder(spark):
    from snapdiff.sources.snapshots import new_work_dir, scratch_root

    root = scratch_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
