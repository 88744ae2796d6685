"""Find IPs that repeatedly request the same URL in the same time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.graph import connected_components
from botsieve.operators.joins import LookupTable
from botsieve.operators.windows import find_bot_windows
from botsieve.rule import Rule
from botsieve.session import materialize


class Lockstep:
    """Detects coordinated IPs from co-occurring requests.

    A *cell* is a (URL, window) pair. Cells with more than ``max_cell_size`` IPs are too popular to be informative and
    are ignored. Two IPs are in lockstep if they share at least ``min_shared_cells`` of the remaining cells, and each
    IP's ratio of total to shared cells is at most ``max_cell_ratio``.

    Oversized cells are filtered out by count before IPs are collected per cell. No group therefore exceeds
    ``max_cell_size``, and the number of candidate pairs grows linearly with the input.
    """

    def __init__(
        self,
        requests: DataFrame,
        rule: Rule,
        max_cell_size: int = 50,
        min_shared_cells: int = 3,
        max_cell_ratio: int = 5,
    ) -> None:
        self.least_shared = min_shared_cells
        self.one_in = max_cell_ratio
        cell_keys = ("url", "window_start")
        visits = materialize(
            requests.filter("url IS NOT NULL")
            .select(
                "url", floor_to("event_time", rule.window_s).alias("window_start"), "ip"
            )
            .distinct()
        )
        oversized_cells = (
            visits.groupBy(*cell_keys).count().filter(f"count > {max_cell_size}")
        )
        filtered_visits = LookupTable(oversized_cells, *cell_keys).join_to(
            visits, "left_anti"
        )
        candidates = (
            filtered_visits.groupBy("ip")
            .agg(F.expr("count(*) AS cells"))
            .filter(f"cells >= {min_shared_cells}")
        )
        self._cells = materialize(
            LookupTable(candidates, "ip")
            .join_to(filtered_visits, "inner")
            .groupBy(*cell_keys)
            .agg(F.expr("sort_array(collect_list(struct(ip, cells))) AS members"))
            .filter("size(members) > 1")
            .select("url", "members")
        )

    def pairs(self) -> DataFrame:
        """Return the lockstep pairs, with ``ip_a < ip_b``, and their ``shared_cells`` count."""
        return (
            self._meetings()
            .groupBy("ip_a", "ip_b")
            .agg(
                F.expr("count(*) AS shared_cells"),
                F.expr("max(most_cells) AS most_cells"),
            )
            .filter(
                f"shared_cells >= {self.least_shared} AND shared_cells * {self.one_in} >= most_cells"
            )
            .drop("most_cells")
        )

    def pairs_with_urls(self) -> DataFrame:
        """Add ``shared_urls`` to the pairs in a second pass, to avoid shuffling URLs for chance co-occurrences."""
        return (
            LookupTable(self.pairs(), "ip_a", "ip_b")
            .join_to(self._meetings(), "inner")
            .groupBy("ip_a", "ip_b", "shared_cells")
            .agg(F.expr("count(DISTINCT url) AS shared_urls"))
        )

    def _meetings(self) -> DataFrame:
        """Generate the IP pairs in each cell, pruning those whose cell counts differ too much to be in lockstep."""
        return (
            self._cells.selectExpr(
                "url", "members", "posexplode(members) AS (position, a)"
            )
            .selectExpr(
                "url", "a", "explode(slice(members, position + 2, size(members))) AS b"
            )
            .filter(
                f"least(a.cells, b.cells) * {self.one_in} >= greatest(a.cells, b.cells)"
            )
            .selectExpr(
                "url",
                "a.ip AS ip_a",
                "b.ip AS ip_b",
                "greatest(a.cells, b.cells) AS most_cells",
            )
        )


def find_botnets(requests: DataFrame, rule: Rule) -> DataFrame:
    """Group IPs into connected components of lockstep pairs. Each ``botnet`` is identified by its minimum IP."""
    members = connected_components(
        Lockstep(requests, rule).pairs().select("ip_a", "ip_b")
    ).toDF("ip", "component")
    flagged_ips = (
        find_bot_windows(requests, rule)
        .selectExpr("ip", "true AS is_flagged")
        .distinct()
    )
    botnets = (
        members.join(flagged_ips, "ip", "left")
        .groupBy("component")
        .agg(
            F.expr("min(ip) AS botnet"),
            F.expr("count(*) AS members"),
            F.expr("count(is_flagged) AS flagged_members"),
        )
    )
    return LookupTable(botnets, "component").join_to(members).drop("component")
