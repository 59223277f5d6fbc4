"""panelkit: municipal panels, treatment arms, matching and effect estimation on Spark.

The library turns administrative municipal data (employer census, business register,
instant-payment reports, census-style covariates) into balanced panels, assigns treatment
arms by early payment adoption, selects comparison units with a spatial buffer and greedy
Mahalanobis matching, and estimates difference-in-differences effects.  Every step is a
DataFrame -> DataFrame function; the pipelines in ``panelkit.plans`` compose them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
