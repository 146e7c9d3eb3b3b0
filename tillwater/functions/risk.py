"""The rule for classifying a country-year's water risk."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

RISK_MEASURES = ["groundwater_depletion", "agri_use", "rainfall"]


@dataclass(frozen=True)
class RiskRule:
    """Exclusive thresholds for depletion (%), agricultural share (%) and yearly rainfall (mm)."""

    depletion_above: float = 3.0
    agri_above: float = 50.0
    rainfall_below: float = 1000.0

    def criteria(self) -> dict[str, Column]:
        """Return the predicates by criterion name; each is null when its measure is null."""
        return {
            "high_depletion": F.col("groundwater_depletion") > self.depletion_above,
            "high_agri": F.col("agri_use") > self.agri_above,
            "low_rainfall": F.col("rainfall") < self.rainfall_below,
        }

    def condition(self) -> Column:
        """Return a filter that requires all three criteria and allows predicate pushdown."""
        high_depletion, high_agri, low_rainfall = self.criteria().values()
        return high_depletion & high_agri & low_rainfall

    def flag(self) -> Column:
        """Return the condition as a non-null boolean; a missing measure means not at risk."""
        return F.coalesce(self.condition(), F.lit(False))


DEFAULT_RISK_RULE = RiskRule()
