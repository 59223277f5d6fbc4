"""Table operators: panels, ranking and arms, spatial joins, matching and effect estimators."""
