"""Shared inputs of the named queries: landed tables and the frames most
queries start from (staged members, the current dimension, the fact)."""

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import dimension, quality, ranking, redemptions, staging
from tierline.operators.skew import hot_keys
from tierline.sources.landed import read_member_tables, read_table

# Defaults for the run parameters: the day after the last daily batch, and a
# fixed run timestamp at its midnight so results never read the clock.
DEFAULT_AS_OF = "2024-07-01"
DEFAULT_RUN_TS = _dt.datetime(2024, 7, 1, 0, 0, 0)


@dataclass
class Inputs:
    spark: SparkSession
    folder: str
    as_of: str = DEFAULT_AS_OF
    run_ts: _dt.datetime = DEFAULT_RUN_TS
    _memo: dict = field(default_factory=dict, repr=False)

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def table(self, name: str) -> DataFrame:
        return self._once(("t", name), lambda: read_table(self.spark, self.folder, name))

    def member_tables(self, layouts=None) -> dict:
        return read_member_tables(self.spark, self.folder, layouts)

    def staged(self, layouts=None) -> DataFrame:
        key = ("staged", tuple(layouts or ()))
        return self._once(key, lambda: staging.stage_all(self.member_tables(layouts), self.as_of))

    def flagged(self) -> DataFrame:
        return quality.with_flags(self.staged(), self.as_of)

    def eligible(self, layouts=None) -> DataFrame:
        return quality.eligible(self.staged(layouts), self.as_of)

    def latest_valid(self, layouts=None) -> DataFrame:
        return ranking.latest_valid_record(self.eligible(layouts))

    def current(self) -> DataFrame:
        """The current dimension: the stored table upserted with each member's
        latest valid staged record."""
        return self._once(
            "current",
            lambda: dimension.upsert(self.table("member_current"), self.latest_valid(), self.run_ts),
        )

    def rebuilt(self) -> DataFrame:
        return dimension.rebuild(self.table("member_current"), self.eligible(), self.as_of)

    def fact(self) -> DataFrame:
        return self._once(
            "fact",
            lambda: redemptions.fact_rows(self.table("redemption_docs"), self.table("redemption_json")),
        )

    def flat_docs(self) -> DataFrame:
        return redemptions.flatten_outer(self.table("redemption_docs"))

    def hot_members(self) -> dict:
        """Members with a large share of the redemptions of both feeds."""
        ids = redemptions.document_members(self.table("redemption_docs"), self.table("redemption_json"))
        return self._once("hot_members", lambda: hot_keys(ids, "member_id"))
