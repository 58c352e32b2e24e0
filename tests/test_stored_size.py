"""Tests for the on-disk size of materialized map documents."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from scoreloom import League
from scoreloom.sources.landing import LandingZone
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.workspace import materialize
from tests.seasons import make_single_week_season, make_map_document, make_player_line
from tests.test_publishing import write_landing_files


@pytest.fixture
def season():
    randrange = random.Random(1).randrange

    def make_lines():
        return [
            make_player_line(n, "h", damage=randrange(10**7) / 1000) for n in range(100)
        ]

    documents = [make_map_document(i, i, 1, *make_lines()) for i in range(100)]
    return (
        dict.fromkeys(TABLE_SCHEMAS, [])
        | make_single_week_season(100)
        | {"map_stats": documents}
    )


def size(df):
    return sum(Path(urlparse(path).path).stat().st_size for path in df.inputFiles())


def test_parsed_documents_are_stored_compactly(spark, season, tmp_path):
    league = League.from_landing(
        LandingZone(spark, write_landing_files(tmp_path, season))
    )
    latest_df = league.map_documents()
    assert latest_df.count() == 100
    assert size(latest_df) < 0.9 * size(materialize(league.map_deliveries()))
