"""Load the tables in a data directory and prepare them as query inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastetrail.models.clustering import Centers, assign_to_nearest
from tastetrail.models.factors import FactorModel
from tastetrail.ratings.splits import TimeSplits
from tastetrail.sources.catalog import load_table
from tastetrail.traffic.groups import host_counts
from tastetrail.traffic.heatmaps import (
    leader_requests,
    top_host_domains,
    with_day_and_hour,
)
from tastetrail.traffic.parsing import parse_lines
from tastetrail.traffic.rollup import GroupRollup


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    def requests(self) -> DataFrame:
        return parse_lines(self.table("access_log"))

    def groups(self) -> DataFrame:
        return self.table("host_groups")

    def host_counts(self) -> DataFrame:
        return host_counts(self.requests(), self.groups())

    def leader_traffic(self) -> DataFrame:
        """Return the requests from each group's top domain, with day and hour columns."""
        return with_day_and_hour(
            leader_requests(self.requests(), top_host_domains(self.host_counts()))
        )

    def leader_hours(self) -> DataFrame:
        """Count the requests from each group's top domain by day and hour in a single scan of the log."""
        return GroupRollup(self.requests(), self.groups()).leader_hours()

    def ratings(self) -> DataFrame:
        return self.table("ratings")

    def movies(self) -> DataFrame:
        return self.table("movies")

    def splits(self) -> TimeSplits:
        return TimeSplits.of(self.ratings())

    def user_vectors(self) -> DataFrame:
        return self.table("user_vectors")

    def stored_model(self) -> FactorModel:
        return FactorModel.of(self.user_vectors(), self.table("movie_vectors"))

    def stored_centers(self) -> Centers:
        return Centers.from_frame(self.table("segment_centers"))

    def stored_segments(self) -> DataFrame:
        """Assign each user in the stored model to the nearest stored cluster center."""
        return assign_to_nearest(self.user_vectors(), self.table("segment_centers"))
