"""Activity sectors from activity divisions (the first two digits of an activity code).

Three rule presets exist because the sources classify differently:

* ``JOBS_RULES`` (employer census): first match wins and unknown divisions are the
  residual sector ``Outros``.
* ``REGISTRY_RULES`` (business register): the same first three rules, and everything else,
  null included, is ``Servicos``.
* ``OVERWRITE_RULES`` (memory-saving census variant): rules are applied in order and later
  ones overwrite earlier ones, so division 84 ends up ``Servicos``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four detailed sectors of every panel, in output order, and the aggregate label.
SECTORS = ["Agro", "Industria", "Servicos", "Setor Publico"]
TOTAL = "Total"
RESIDUAL = "Outros"

# (low, high, label) division ranges, first match wins; then the default label.
JOBS_RULES = ([(1, 3, "Agro"), (5, 33, "Industria"), (84, 84, "Setor Publico"), (35, 99, "Servicos")], RESIDUAL)
REGISTRY_RULES = ([(1, 3, "Agro"), (5, 33, "Industria"), (84, 84, "Setor Publico")], "Servicos")
# Applied in order with later rules overwriting earlier ones.
OVERWRITE_RULES = ([(1, 3, "Agro"), (5, 33, "Industria"), (84, 84, "Setor Publico"), (35, 99, "Servicos")], RESIDUAL)


def sector(division, rules=JOBS_RULES) -> Column:
    """First matching range wins; a null division takes the default label."""
    ranges, default = rules
    d = F.col(division) if isinstance(division, str) else division
    expr = None
    for lo, hi, label in ranges:
        cond = d.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def sector_overwrite(division, rules=OVERWRITE_RULES) -> Column:
    """Rules applied in order, each overwriting the previous: equivalent to first match
    over the reversed rule list."""
    ranges, default = rules
    return sector(division, (list(reversed(ranges)), default))
