"""Raw JSON Lines feeds: arrival order, gzip and plain files, against the line tables."""

import gzip
import os
import tempfile

from tidyfeed.sources import feeds


def test_gzip_round_trip_keeps_arrival_order(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    lines = [r.line for r in feeds.read_post_lines(spark, src).orderBy("seq").select("line").collect()]
    folder = tempfile.mkdtemp(prefix="feed-")
    cut = [0, len(lines) // 3, 2 * len(lines) // 3, len(lines)]
    for k in range(3):
        with gzip.open(os.path.join(folder, f"batch-{k}.jsonl.gz"), "wt", encoding="utf-8", newline="\n") as f:
            f.write("".join(line + "\n" for line in lines[cut[k]:cut[k + 1]]))
    got = feeds.read_jsonl(spark, folder).orderBy("seq").collect()
    assert [r.line for r in got] == lines
    assert len({r.seq for r in got}) == len(got)
    files = [os.path.basename(r.source_file) for r in got]
    assert files == sorted(files)


def test_plain_file_with_crlf_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    # Made-up lines for the test.
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8", newline="") as f:
        f.write('{"id": 1}\r\n\r\n   \n{"id": 2}\n')
    got = feeds.read_jsonl(spark, folder, delivered_at="2023-03-02 00:00:00").orderBy("seq").collect()
    assert [r.line for r in got] == ['{"id": 1}', "", "   ", '{"id": 2}']
    assert {str(r.delivered_at) for r in got} == {"2023-03-02 00:00:00"}


def test_order_over_splits_and_files(spark):
    """Plain files in many splits, some of them packed together, and a name that needs quoting."""
    folder = tempfile.mkdtemp(prefix="feed-")
    want = []
    for name, count in (("a b.jsonl", 3), ("b.jsonl", 9000), ("c.jsonl", 1), ("d.jsonl", 4000), ("e.jsonl", 0)):
        lines = [f"{name} {i} {'x' * (i % 50)}" for i in range(count)]
        want += lines
        with open(os.path.join(folder, name), "w") as f:
            f.writelines(line + "\n" for line in lines)
    settings = {"maxPartitionBytes": "20000", "openCostInBytes": "3000"}
    before = {k: spark.conf.get(f"spark.sql.files.{k}") for k in settings}
    for k, v in settings.items():
        spark.conf.set(f"spark.sql.files.{k}", v)
    try:
        read = feeds.read_jsonl(spark, folder)
        plan = read._jdf.queryExecution().executedPlan().toString()
        got = read.orderBy("seq").collect()
        assert read.rdd.getNumPartitions() > 20
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.files.{k}", v)
    assert [r.line for r in got] == want and len({r.seq for r in got}) == len(want)
    # The text is scanned once, and its lines are not moved to find their place.
    assert plan.count("FileScan text") == 1 and "SortMergeJoin" not in plan
