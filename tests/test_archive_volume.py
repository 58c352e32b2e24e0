"""Tests for the shuffle volume of download archive writes."""

from scoreloom import League
from scoreloom.stores.downloads import DownloadArchive
from tests.measuring import shuffled


def test_archive_shuffles_each_document_once_per_write(spark, season_dir, tmp_path):
    league = League.from_tables(spark, season_dir)
    archive = DownloadArchive(spark, str(tmp_path))
    with shuffled(spark) as baseline_metrics:
        league.map_deliveries().repartition(8).write.format("noop").mode(
            "append"
        ).save()
    for write in (archive.start, archive.add):
        with shuffled(spark) as write_metrics:
            write(league)
        assert write_metrics.bytes < 1.2 * baseline_metrics.bytes
        assert (
            archive.behind(league).map_deliveries().count()
            == league.map_documents().count()
        )
