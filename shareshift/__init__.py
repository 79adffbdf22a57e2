"""Election-returns analytics on Spark: changes in vote share and turnout by state and county."""

from shareshift.config import DEFAULT, DEMOCRAT, REPUBLICAN, Comparison, Party
from shareshift.session import build_session

__all__ = ["DEFAULT", "DEMOCRAT", "REPUBLICAN", "Comparison", "Party", "build_session"]
