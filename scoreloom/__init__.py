"""Fantasy e-sports analytics on Spark: from raw feed responses to scored weekly reports."""

from scoreloom.functions.scoring import Weights
from scoreloom.league import League
from scoreloom.session import build_session

__all__ = ["League", "Weights", "build_session"]
