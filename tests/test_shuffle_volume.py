"""Shuffle bytes per downloaded map for each job, with automatic broadcast joins disabled."""

import pytest

from scoreloom import League
from scoreloom.plans.catalog import JOBS
from scoreloom.sources.workspace import materialize
from tests.measuring import shuffled

# For reference, shuffling a single map document takes about 800 bytes.
BYTES_PER_DOWNLOAD = {
    "stat_readings": 200,
    "wide_stats_table": 200,
    "replay_season_history": 3000,
    "opponent_adjusted_points": 1400,
    "points_rollup": 2400,
    "composition_results": 1000,
    "report_fantasy_weekly": 2800,
}


@pytest.mark.parametrize("job", BYTES_PER_DOWNLOAD)
def test_job_stays_within_shuffle_budget(spark, configure, season_dir, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_downloads = League.from_tables(spark, season_dir).table("map_stats").count()
    with shuffled(spark) as shuffle_metrics:
        materialize(JOBS[job](spark, season_dir))
    assert shuffle_metrics.bytes / num_downloads < BYTES_PER_DOWNLOAD[job]
