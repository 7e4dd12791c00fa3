"""Build the clean layer and the star from a raw table, each table at most once.

A :class:`Star` holds the raw rows and the venue rules and builds the other
tables on first use. All of them take the match numbers from one stored
numbering of light columns; reports on balls are grouped by document where the
documents lie, and get their match numbers last.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasekit.operators.lookup import sized
from creasekit.operators.places import PLACE, with_place
from creasekit.plans import clean, dims, facts, venues
from creasekit.schemas import TABLE_COLUMNS
from creasekit.session import checkpoint_root, run_folder
from creasekit.sources.layers import write_table


class Star:
    def __init__(self, raw: DataFrame, rules: list[venues.Rule]):
        self.raw = with_place(raw)
        self.rules = rules

    @cached_property
    def numbers(self) -> DataFrame:
        """The match number of every raw row, by its place."""
        return clean.match_numbers(self.raw)

    # clean layer
    @cached_property
    def matches(self) -> DataFrame:
        """Clean matches, checkpointed once: every dimension and fact reads them."""
        checkpoint_root(self.raw.sparkSession)
        numbered = clean.number_raw(self.raw, clean.MATCH_SOURCE, self.numbers)
        return clean.match_details(numbered, self.rules).checkpoint(eager=True)

    @cached_property
    def rosters(self) -> DataFrame:
        return clean.player_rosters(self.raw, self.numbers)

    @cached_property
    def deliveries(self) -> DataFrame:
        return clean.deliveries(self.raw, self.numbers)

    # reports per match
    def per_match(self, report, fanned: bool = False) -> DataFrame:
        """``report(balls)`` with match numbers as its ``match_id``.

        The report groups its balls by ``match_id``, here the place of the
        document; with ``fanned`` it gets a row per extra kind and wicket.
        """
        docs = self.raw.select(F.col(PLACE).alias("match_id"), "innings")
        balls = clean.explode_balls(docs, ["match_id"])
        numbers = self.numbers.withColumnRenamed(PLACE, "match_id")
        return (report(clean.fan_out(balls) if fanned else balls).join(numbers, "match_id")
                            .withColumn("match_id", F.col("match_number")).drop("match_number"))

    def one_match(self, number: int) -> DataFrame:
        """The raw row of one match, with its ``match_number``."""
        # Match numbers are unique, so at most one row is broadcast.
        return self.raw.join(F.broadcast(self.numbers.where(F.col("match_number") == number)), PLACE)

    # dimensions
    @cached_property
    def dims(self) -> "_Dims":
        """The ten dimensions by name, each built on first use."""
        return _Dims(self)

    # facts
    @cached_property
    def match_fact(self) -> DataFrame:
        return facts.match_fact(self.matches, self.per_match(facts.team_partials, fanned=True), self.dims)

    @cached_property
    def delivery_fact(self) -> DataFrame:
        return facts.delivery_fact(self.deliveries, self.dims["team_dim"], self.dims["player_dim"])

    def delivery_fact_team_aware(self) -> DataFrame:
        return facts.delivery_fact(clean.deliveries(self.raw, self.numbers, internal=True),
                                   self.dims["team_dim"], self.dims["player_dim"], team_aware=True)


class StarTables(dict):
    """The clean and consumption tables by name, each built when it is first asked for.

    Facts are stored, as checks read them several times. The others are plans, of which
    Spark computes only the columns that a check reads.
    """

    def __init__(self, star: Star):
        super().__init__()
        self._star = star
        self._folder = run_folder(star.raw.sparkSession, "star")

    def __contains__(self, name: object) -> bool:
        return name in TABLE_COLUMNS

    def __missing__(self, name: str) -> DataFrame:
        if name in DIMENSIONS:
            return self._star.dims[name]
        own = {"match_docs": "raw", "clean_match_details": "matches", "clean_player_rosters": "rosters", "clean_deliveries": "deliveries"}
        table = getattr(self._star, own.get(name, name))
        self[name] = table if name in own else write_table(table, self._folder, name)
        return self[name]


DIMENSIONS = ("date_dim", "referee_dim", "tv_umpire_dim", "umpires_dim", "team_dim",
              "season_dim", "player_dim", "venue_dim", "match_type_dim", "play_off_dim")


class _Dims(dict):
    """A dict of dimensions that builds and stores each one when first asked for."""

    def __init__(self, star: Star):
        super().__init__()
        self._star = star

    def __missing__(self, name: str) -> DataFrame:
        if name not in DIMENSIONS:
            raise KeyError(name)
        if name in dims.VALUE_DIMENSIONS:
            self.update(dims.value_dimensions(self._star.matches))
            return self[name]
        source = self._star.rosters if name == "player_dim" else self._star.matches
        value = sized(getattr(dims, name)(source))
        self[name] = value
        return value
