"""Tests for CSV uploads. The data is synthetic, and some lines are deliberately malformed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tillwise.plans import ingestion
from tillwise.sources import uploads
from tillwise.sources.tables import read_table


def upload_folder(tmp_path):
    files = {
        "layout=1/jan.csv": "\r\n".join(
            ["order_id,date_raw,amount_raw", '1,2020-01-05,"1,200"', "", "2,oops", ""]
        ),
        "layout=3/feb.csv": ",".join(uploads.LAYOUTS[3])
        + '\n04/02/2021,1,2, low ,7,"5"" a\\b\n',
        "layout=8/new.csv": "some,other\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_read_uploads_unions_files_by_column_name(spark, tmp_path):
    assert row_counts(uploads.read_uploads(spark, upload_folder(tmp_path))) == Counter(
        [
            ("jan.csv", "1", None, "2020-01-05", "1,200", None, None, None),
            ("jan.csv", *[None] * 6, "2,oops"),
            ("feb.csv", "1", "2", "04/02/2021", "7", " low ", '5" a\\b', None),
            ("new.csv", *[None] * 6, "some,other"),
        ]
    )


def test_corrupt_records_are_detected_regardless_of_column_pruning(spark, tmp_path):
    raw_df = uploads.read_uploads(spark, upload_folder(tmp_path))
    assert raw_df.filter(F.col("corrupt_record").isNotNull()).count() == 2
    assert row_counts(raw_df.select("order_id")) == {("1",): 2, (None,): 2}


def test_uploaded_files_can_be_preprocessed_directly(spark, empty_shop, tmp_path):
    result_df = ingestion.preprocess_extracts(
        spark, empty_shop, uploads_dir=upload_folder(tmp_path)
    )
    assert row_counts(
        result_df.select("order_id", "revision", "amount", "priority")
    ) == {(1, 2, 7, "LOW"): 1}


def test_multi_file_export_matches_parsed_archive(spark, odd_shop, tmp_path):
    archive_df = read_table(spark, odd_shop, "csv_lines")
    uploads.export_archive(archive_df.repartition(5), str(tmp_path))
    exported_df = uploads.read_export(spark, str(tmp_path))
    assert row_counts(exported_df) == row_counts(
        uploads.parse_archive(archive_df).drop("layout")
    )
    headers = [
        file.read_bytes().split(b"\n")[0] for file in tmp_path.glob("layout=1/part-*")
    ]
    assert headers == [b"upload,order_id,date_raw,amount_raw"] * 5


def test_read_uploads_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        uploads.read_uploads(spark, f"{tmp_path}/missing")


def test_file_and_archive_parsers_agree_on_unclosed_quotes_and_oversized_lines(
    spark, shop_of
):
    oversized_line = "," * 1_000_005
    raw_lines = [
        "header",
        '1,2020-01-01,"',
        '2,,"a""',
        '3,"",""""',
        oversized_line,
        '4,"' + "x," * 600_000,
    ]
    records = [
        {"file_name": "a.csv", "line_no": line_no, "layout": 1, "raw_line": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]
    shop = shop_of(csv_lines=records)
    columns = ("order_id", "date_raw", "amount_raw")
    valid_rows = Counter(
        [("1", "2020-01-01", None), ("2", None, 'a"'), ("3", None, '"')]
    )
    assert (
        row_counts(ingestion.union_extracts(spark, shop).select(*columns)) == valid_rows
    )
    raw_df = ingestion.read_raw_csv(spark, shop)
    assert row_counts(raw_df.select(*columns)) == valid_rows + Counter({(None,) * 3: 2})
    assert row_counts(raw_df.select("corrupt_record").dropna()) == {
        (oversized_line,): 1,
        (raw_lines[-1],): 1,
    }
