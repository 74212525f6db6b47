"""Congestion Impact Index (CII): the traffic impact of parking at a hotspot, from 0 to 100.

Traffic is not measured directly, so the index and all derived metrics are flagged as estimates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import band, clamp, round_half_even
from kerbwatch.operators import junctions
from kerbwatch.operators.ranking import get_top_k_rows
from kerbwatch.operators.roads import OTHER_CAPACITY_LOSS

# Right-inclusive bin edges for the CII bands. The first edge is below the minimum possible score.
BAND_EDGES = (-1, 20, 40, 70, 101)
BAND_NAMES = ("Low", "Medium", "High", "Critical")

# Rescales the junction multiplier and mean severity to roughly the range of the other factors.
_MULTIPLIER_SCALE = 20

CONGESTION_COLUMNS = [
    "cluster_id",
    "junction_name",
    "violation_count",
    "density_score",
    "junction_multiplier",
    "peak_hour_concentration",
    "vehicle_severity_avg",
    "road_capacity_score",
    "choke_score",
    "road_class",
    "nearby_poi_type",
    "cii",
    "cii_band",
    "is_estimated_metric",
]


@dataclass(frozen=True)
class CongestionWeights:
    """Weights of the six CII factors."""

    density: float = 0.25
    junction: float = 0.15
    peak: float = 0.15
    severity: float = 0.10
    road: float = 0.20
    choke: float = 0.15

    def index(self) -> Column:
        """Build the CII expression from the six factor columns."""
        terms = [
            (F.col("density_score"), self.density),
            (F.col("junction_multiplier") * _MULTIPLIER_SCALE, self.junction),
            (F.col("peak_hour_concentration"), self.peak),
            (F.col("vehicle_severity_avg") * _MULTIPLIER_SCALE, self.severity),
            (F.col("road_capacity_score"), self.road),
            (F.col("choke_score"), self.choke),
        ]
        return round_half_even(
            clamp(sum(factor * weight for factor, weight in terms), 0.0, 100.0), 1
        )


DEFAULT_WEIGHTS = CongestionWeights()


def congestion_impact(
    clean_df: DataFrame,
    hotspots: DataFrame,
    weights: CongestionWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute the CII score and band for each hotspot.

    Peak-hour concentration and severity are joined on junction name. Cluster names match no
    tickets, so clusters use defaults; :func:`cluster_member_scores` scores them more accurately.
    Missing road attribute columns default to an average road with no choke point.
    """
    road_defaults = {
        "road_class": F.lit(None).cast("string"),
        "nearby_poi_type": F.lit(None).cast("string"),
        "road_capacity_loss_factor": F.lit(OTHER_CAPACITY_LOSS),
        "choke_proximity_score": F.lit(0.0),
    }
    missing_cols = [
        value.alias(name)
        for name, value in road_defaults.items()
        if name not in hotspots.columns
    ]
    junction_stats = clean_df.groupBy("junction_name").agg(
        *junctions.peak_severity_aggregates(clean_df)
    )
    default_stats = {
        "peak_hour_concentration": 0.0,
        "vehicle_severity_avg": junctions.OTHER_VEHICLE_SEVERITY,
    }
    factors = {
        "junction_multiplier": junctions.junction_multiplier(F.col("junction_name")),
        "road_capacity_score": F.col("road_capacity_loss_factor") * 100,
        "choke_score": F.col("choke_proximity_score") * 100,
    }
    return (
        hotspots.select("*", *missing_cols)
        .withColumnsRenamed(
            {"top_junction": "junction_name", "risk_score": "density_score"}
        )
        .join(junction_stats, "junction_name", "left")
        .fillna(default_stats)
        .withColumns(factors)
        .withColumns({"cii": weights.index(), "is_estimated_metric": F.lit(True)})
        .withColumn("cii_band", band(F.col("cii"), BAND_EDGES, BAND_NAMES))
        .select(CONGESTION_COLUMNS)
    )


def volume_vs_impact(congestion: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hotspots by volume with their CII, to show where the two diverge."""
    top_hotspots = get_top_k_rows(
        congestion, [F.desc("violation_count"), "cluster_id"], k, "volume_rank"
    )
    return top_hotspots.select(
        "cluster_id",
        "volume_rank",
        "junction_name",
        "violation_count",
        "cii",
        "cii_band",
    )


def cluster_member_scores(
    clean_df: DataFrame,
    members: DataFrame,
    hotspots: DataFrame,
    weights: CongestionWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each cluster's CII from its member tickets, alongside its standard CII.

    The member-based score treats the cluster as a mid-block road segment.

    :param members: the clustered tickets, with their cluster's ``anchor``.
    :param hotspots: the hotspots detected from those members, with ``anchor`` and road attributes.
    """
    member_stats = members.groupBy("anchor").agg(
        *junctions.peak_severity_aggregates(members), *junctions.regularity_aggregates()
    )
    clusters = hotspots.select("cluster_id", "anchor").join(member_stats, "anchor")
    return (
        congestion_impact(clean_df, hotspots, weights)
        .drop("peak_hour_concentration", "vehicle_severity_avg")
        .join(clusters, "cluster_id")
        .withColumn("junction_multiplier", F.lit(junctions.MID_BLOCK_MULTIPLIER))
        .select(
            "cluster_id",
            "junction_name",
            "violation_count",
            "peak_hour_concentration",
            "vehicle_severity_avg",
            junctions.active_day_ratio(clean_df).alias("chronicity"),
            "hour_std",
            "cii",
            weights.index().alias("member_cii"),
        )
    )
