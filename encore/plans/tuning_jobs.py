"""Jobs over the tuning-trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import tuning
from encore.sources.trials import read_trials


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.best_config(read_trials(spark, data_dir))


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tuning_report(read_trials(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

_OK_TRIALS_SQL = """(select * from (select distinct on (trial_id) * from tuning_trials) where status = 'ok')"""

BEST_CONFIG_SQL = f"""
with ok as {_OK_TRIALS_SQL},
long as (
  select sweep_id, 'map' as metric, trial_id, grid_position, rank, reg_param, alpha, started_at, map as value, -map as k
  from ok where model = 'implicit'
  union all
  select sweep_id, 'precision_at_k', trial_id, grid_position, rank, reg_param, alpha, started_at, precision_at_k, -precision_at_k
  from ok where model = 'implicit'
  union all
  select sweep_id, 'rmse', trial_id, grid_position, rank, reg_param, alpha, started_at, rmse, rmse
  from ok where model = 'explicit')
select sweep_id, metric, trial_id, grid_position, rank, reg_param, alpha, value from (
  select *, row_number() over (partition by sweep_id, metric order by k, grid_position, started_at, trial_id) as rn
  from long where value is not null and not isnan(value))
where rn = 1
"""

TUNING_REPORT_SQL = f"""
select rank, reg_param,
  avg(map) filter (where alpha = 1) as map_alpha_1, avg(map) filter (where alpha = 5) as map_alpha_5,
  avg(map) filter (where alpha = 10) as map_alpha_10,
  avg(precision_at_k) filter (where alpha = 1) as precision_alpha_1,
  avg(precision_at_k) filter (where alpha = 5) as precision_alpha_5,
  avg(precision_at_k) filter (where alpha = 10) as precision_alpha_10,
  count(distinct trial_id) as n_trials
from {_OK_TRIALS_SQL} where model = 'implicit' group by rank, reg_param
"""
