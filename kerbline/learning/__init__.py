"""Trip duration models, trained with each data pass shared across all folds and candidates.

The estimators are in `linear`, `svr`, `forest`, `boosting` and `adaboost`; `selection` handles
cross-validation and tuning. In each pass, tasks reduce their partitions to a few rows of partial
sums, which Spark then aggregates. `growth` builds trees from such passes over a `training_set`.
"""
