"""Table paths within the lakehouse's Bronze, Silver and Gold zones."""

from dataclasses import dataclass

from hydrolake.sources.storage import join_path

BRONZE_ZONE = "bronze"
SILVER_ZONE = "silver"
GOLD_ZONE = "gold"


@dataclass(frozen=True)
class Lakehouse:
    """Root paths of the three zones, each a bucket or directory."""

    bronze: str
    silver_zone: str
    gold_zone: str

    @classmethod
    def under(cls, root: str) -> "Lakehouse":
        """Create a lakehouse whose zones are subdirectories of `root`."""
        return cls(
            *(join_path(root, zone) for zone in (BRONZE_ZONE, SILVER_ZONE, GOLD_ZONE))
        )

    @property
    def silver(self) -> str:
        return join_path(self.silver_zone, "telemetry_parquet")

    @property
    def gold(self) -> str:
        return join_path(self.gold_zone, "telemetry_gold_parquet")

    @property
    def model(self) -> str:
        return join_path(self.gold_zone, "risk_model")

    @property
    def unit_models(self) -> str:
        return join_path(self.gold_zone, "unit_risk_models")
