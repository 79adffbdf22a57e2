"""Comparison configuration: the two elections, the two parties and their labels in the returns."""

from __future__ import annotations

from dataclasses import dataclass

CYCLE_YEARS = 4

# Region that includes every state, regardless of the presets.
ALL_STATES = "All States"
SWING_STATES = "Swing States"

# Kept in the marts but excluded from all reports.
EXCLUDED_STATES = ("DISTRICT OF COLUMBIA",)


@dataclass(frozen=True)
class Party:
    """A party's label in the returns, its column prefix and its display names for report text."""

    label: str
    prefix: str
    members: str
    adjective: str

    def __post_init__(self) -> None:
        if not (self.prefix.isascii() and self.prefix.isidentifier()):
            raise ValueError(f"{self.prefix!r} cannot start a column name")

    @property
    def votes(self) -> str:
        return f"{self.prefix}_votes"

    @property
    def share(self) -> str:
        return f"{self.prefix}_share"

    @property
    def shift(self) -> str:
        return f"{self.prefix}_shift"

    def share_in(self, election: int | str) -> str:
        """Return the name of the mart column for the party's vote share in the given election."""
        return f"{self.prefix}_{election}"


DEMOCRAT = Party("DEMOCRAT", "dem", "Democrats", "Democratic")
REPUBLICAN = Party("REPUBLICAN", "rep", "Republicans", "Republican")


@dataclass(frozen=True)
class Comparison:
    """Settings for comparing two elections from the focus party's perspective.

    Column names are derived from these settings: the defaults give ``dem_2016``, ``dem_2020`` and ``dem_shift``.
    ``total_mode`` marks rows holding a total across all voting channels; any other mode is a single channel.
    """

    base_year: int = 2016
    target_year: int = 2020
    focus: Party = DEMOCRAT
    rival: Party = REPUBLICAN
    total_mode: str = "TOTAL"

    def __post_init__(self) -> None:
        if self.base_year == self.target_year:
            raise ValueError("a comparison needs two different years")
        if (
            self.focus.label == self.rival.label
            or self.focus.prefix == self.rival.prefix
        ):
            raise ValueError(
                "a comparison needs two parties with different labels and prefixes"
            )

    @property
    def years(self) -> tuple[int, int]:
        return self.base_year, self.target_year

    @property
    def parties(self) -> tuple[Party, Party]:
        return self.focus, self.rival

    @property
    def prefixes(self) -> tuple[str, str]:
        return self.focus.prefix, self.rival.prefix

    @property
    def shift(self) -> str:
        return self.focus.shift

    @property
    def focus_shares(self) -> list[str]:
        return [self.focus.share_in(year) for year in self.years]

    @property
    def shares(self) -> list[str]:
        return [party.share_in(year) for party in self.parties for year in self.years]

    @property
    def shifts(self) -> list[str]:
        return [party.shift for party in self.parties]


DEFAULT = Comparison()
