"""Tests for the detail report's output files."""

import csv
import gzip

from scoreloom.plans import reports


def test_detail_report_is_gzipped_csv_with_header(spark, season_dir, tmp_path):
    report_df = reports.report_full_stats(spark, season_dir, str(tmp_path))
    part_files = list(tmp_path.glob("part-*"))
    row_count = 0
    for part_file in part_files:
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == report_df.columns
        row_count += len(rows)
    assert row_count == report_df.count() > 0
    assert sum(part_file.stat().st_size for part_file in part_files) < 50 * row_count
