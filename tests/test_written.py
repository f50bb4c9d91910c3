"""Jobs that store their results: files and tables hold what the plain jobs return."""

from __future__ import annotations

import os

import csv_reference as ref
import dump_reference
import pytest
from conftest import rows, scale_path
from tabsift.plans import breaches, credentials, csv_profiling, profiling, segments, transfers, written
from tabsift.sources.files import csv_files

JOBS = [
    (written.order_table_inds, profiling.order_table_inds),
    (written.order_table_report, profiling.order_table_ind_lines),
    (written.csv_folder_inds, csv_profiling.csv_folder_inds),
    (written.csv_ragged_rows, csv_profiling.csv_ragged_rows),
    (written.segment_bitmaps, segments.segment_bitmaps),
    (written.changed_segment_bitmaps, segments.changed_segment_bitmaps),
    (written.breach_filter, breaches.build_breach_filter),
    (written.merged_breach_filter, breaches.merge_breach_filters),
    (written.payload_chunks, transfers.chunk_payloads),
    (written.reassembled_payloads, transfers.reassemble_payload_chunks),
    (written.quarantined_dump_lines, credentials.quarantine_dump_lines),
]


@pytest.mark.parametrize(("write", "plain"), JOBS, ids=[w.__name__ for w, _ in JOBS])
def test_stored_results(spark, data_root, write, plain):
    folder = scale_path(data_root, "odd")
    found, expected = write(spark, folder), plain(spark, folder)
    assert found.columns == expected.columns and len(found.inputFiles()) > 0
    assert rows(found) == rows(expected)


def test_folders_of_files(spark, tmp_path):
    # made-up files: names with spaces, dots and leading signs, other extensions, folders in folders
    files = {
        ("a", "stops.csv"): 'town;wharf\nHarbour;7\nHarbour;8\n', ("a", "_lines.csv"): "city;dock\r\nHarbour;7\r\n", ("a", ".x y.v2.csv"): "q\nHarbour\n",
        ("a", "README.txt"): "no;table\n", ("a", "LEGACY.CSV"): "z\n7\n", ("a", "empty.csv"): "", ("a/_b", "é.csv"): "m;n\n1;1\n", ("c d", "k.csv"): "k;v\n;null\n", ("a", "_x=1.csv"): "w\n7\n"}
    for (folder, name), text in files.items():
        os.makedirs(tmp_path / folder, exist_ok=True)
        (tmp_path / folder / name).write_text(text, encoding="utf-8", newline="")
    tables = {k: v for k, v in files.items() if k[1].endswith(".csv") and v}
    found = csv_files(spark, str(tmp_path))
    assert {(r.folder, r.file_name): r.content for r in found.collect()} == tables and found.count() == len(tables)
    report = str(tmp_path / "report")
    pairs = csv_profiling.file_folder_inds(spark, str(tmp_path), report)
    assert rows(pairs) == sorted(set(ref.inds([(i, *k, v) for i, (k, v) in enumerate(tables.items())])), key=repr)
    lines = {r.value for r in spark.read.text(report).where("folder = 'a'").collect()}
    assert "city < q, town" in lines and "dock < w, wharf" in lines
    with pytest.raises(ValueError, match="no \\*.csv tables"):
        csv_profiling.file_folder_inds(spark, report, str(tmp_path / "none"))


def test_the_plan_for_files_does_not_grow_with_them(spark, tmp_path):
    sizes = []
    for n in (2, 40):
        os.makedirs(tmp_path / str(n))
        for i in range(n):
            (tmp_path / str(n) / f"t{i}.csv").write_text(f"a{i};b\n1;2\n")
        plan = csv_files(spark, str(tmp_path / str(n)))._jdf.queryExecution().optimizedPlan().toString()
        sizes.append(plan.count("\n"))
    assert sizes[0] == sizes[1]


def made_up_dumps(spark):
    """A repeated record, a ragged row, a bad id, blank lines, and a dump with nothing but its header, all made up."""
    sha, head = dump_reference.sha, "ID;Name;PasswordChars;PasswordLength;Password;Hint1"
    lines = [("d", 1, head), ("d", 2, f"1;Ann;AB;2;{sha('AB')};"), ("d", 3, f"1;Ann;AB;2;{sha('AB')};"), ("d", 4, "2;short"), ("d", 5, f"x;Bo;AB;2;{sha('AB')};"),
             ("d", 6, " "), ("d", 7, ""), ("d", 8, f"3;Cy;AB;2;{sha('ZZ')};"), ("e", 1, head)]
    return spark.createDataFrame(lines, "dump string, line_no int, line string")


def test_stored_audits(spark, tmp_path):
    folder = str(tmp_path)
    made_up_dumps(spark).write.parquet(f"{folder}/dump_lines.parquet")
    for write, plain in ((written.hint_candidates, credentials.hint_candidate_digests), (written.recovered_dumps, credentials.recover_hashed_dumps)):
        found = write(spark, folder)
        assert rows(found) == rows(plain(spark, folder)) and found.count() == 2 and len(found.inputFiles()) > 0
    assert credentials.publish_dump_audit(spark, folder).count() == 2
