"""CSV exports without line numbers: order of records, odd files and columns.  File contents are made up for the tests."""

from __future__ import annotations

from mercato import jobs
from mercato.sources.raw import csv_files, read_raw_table
from mercato.operators.cleaners import CLEANERS

HEADER = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"


def test_the_first_record_stays_across_files_and_line_breaks(spark, tmp_path):
    folder = tmp_path / "customers.csv"
    folder.mkdir()
    # The second file is the larger one, so Spark reads it first; a line break in a field moves all later lines.
    (folder / "part-0.csv").write_text(HEADER + 'a,u,00001,"two\nlines, ""quoted""",sp\na,u,2,x,sp\nb,u,3,x,sp\n')
    (folder / "part-1.csv").write_text(HEADER + "b,u,4,x,sp\nc,u,5,x,sp\n" + "".join(f"n{i},u,7,x,sp\n" for i in range(2000)) + "c,u,6,x,sp\n")
    raw = read_raw_table(spark, str(tmp_path), "customers", "csv")
    kept = {r.customer_id: r.customer_zip_code_prefix for r in CLEANERS["customers"](raw).where("length(customer_id) = 1").collect()}
    assert kept == {"a": "00001", "b": "00003", "c": "00005"}


def test_first_records_come_from_csv_exports(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(HEADER + "a,u,2,x,sp\na,u,1,x,sp\n")
    (tmp_path / "product_categories.csv").write_text("product_category_name,product_category_name_english\nz, toys\na,toys \n")
    got = sorted(map(tuple, jobs.first_records(spark, str(tmp_path)).collect()))
    assert got == [("customers", "a", "u", "00002"), ("product_categories", "toys", None, "z")]


def test_any_csv_file_of_a_folder_is_profiled(spark, tmp_path):
    (tmp_path / "odd name.csv").write_text('a.b,`x`,c\n1,"é, !\né",NA\n1,"é, !\né",""\n,plain,null\n')
    (tmp_path / "notes.txt").write_text("a\n1\n")
    (tmp_path / "below").mkdir()
    (tmp_path / "below" / "other.csv").write_text("a\n1\n")
    assert list(csv_files(spark, str(tmp_path))) == ["odd name.csv"]
    got = sorted(map(tuple, jobs.profile_csv_folder(spark, str(tmp_path)).collect()), key=str)
    name = "odd name.csv"
    assert got == sorted(
        [(name, "*", "duplicate_rows", 1, None), (name, "a.b", "nulls", 1, None), (name, "`x`", "nulls", 0, None), (name, "c", "nulls", 3, None), (name, "`x`", "unwanted_rows", 2, "!é")],
        key=str,
    )
