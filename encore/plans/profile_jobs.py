"""Jobs that read the play splits and describe, check, filter or reshape them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import cleaning, lookup, metrics, profiling, validation
from encore.operators.id_repair import repair_ids
from encore.session import scratch_path
from encore.sources.plays import PLAY_COLUMNS, SPLITS, label_splits, read_split, read_splits


def ingest_validate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-check the three splits, then write valid rows to a play table and the rest, with a
    reason, to a quarantine table, in one pass. Returns every row with its split and reason."""
    labeled = validation.label_reasons(label_splits(read_splits(spark, data_dir)))
    root = scratch_path(spark, "ingest")
    routed = labeled.withColumn("table", F.when(F.col("reason").isNull(), "plays").otherwise("quarantine"))
    routed.write.mode("overwrite").partitionBy("table", "split").parquet(root)
    # one read with a given schema, as either table is missing when no row went there
    return spark.read.schema(routed.schema).parquet(root).select("split", *PLAY_COLUMNS, "reason")


def repair_play_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mend damaged ids in all splits together; rows that stay damaged go to a quarantine table. Returns the mended rows."""
    out = out_dir or scratch_path(spark, "repaired-plays")
    # 'table' and 'split' become folders, so each split is a play table of its own
    mended = repair_ids(label_splits(read_splits(spark, data_dir))).withColumn("table", F.when(F.col("sound"), "plays").otherwise("quarantine"))
    mended.drop("sound").write.partitionBy("table", "split").parquet(out)
    found = spark.read.schema(mended.drop("sound").schema).parquet(out).where(F.col("table") == "plays")
    return found.select("split", *PLAY_COLUMNS, "repaired")


def label_plays_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three splits stacked with a split column, without the index column."""
    return label_splits(read_splits(spark, data_dir), keep_index=False)


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    report = profiling.split_statistics(label_splits(read_splits(spark, data_dir)))
    return profiling.with_empty_splits(report, SPLITS)


def play_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.play_count_distribution(label_splits(read_splits(spark, data_dir)))


def approx_distinct_users_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_users(label_splits(read_splits(spark, data_dir)))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_count_quantiles(label_splits(read_splits(spark, data_dir)))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.user_activity(read_split(spark, data_dir, "train"))


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.track_popularity(read_split(spark, data_dir, "train"))


def duplicate_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_pair_report(label_splits(read_splits(spark, data_dir)))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = read_splits(spark, data_dir)
    held_out = label_splits({"validation": splits["validation"], "test": splits["test"]})
    return profiling.with_empty_splits(profiling.cold_start_report(splits["train"], held_out), SPLITS[1:])


def holdout_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_splits(spark, data_dir)
    return profiling.holdout_leak_report(s["train"], s["validation"], s["test"])


def collapse_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse train to one row per pair and store it; returns the stored table."""
    collapsed = cleaning.collapse_repeated_pairs(read_split(spark, data_dir, "train"))
    path = scratch_path(spark, "collapsed-train")
    collapsed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def filter_play_count(
    spark: SparkSession, data_dir: str, min_count: int | None = None, max_count: int | None = 1
) -> DataFrame:
    """Rows with a count within the bounds; by default count <= 1, 0 and negative included."""
    return cleaning.filter_play_count(read_split(spark, data_dir, "train"), min_count=min_count, max_count=max_count)


def preview_plays(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return lookup.preview(read_split(spark, data_dir, "train"), n)


def _heaviest(spark: SparkSession, train: DataFrame) -> str:
    row = lookup.heaviest_user(train).first()
    if row is None:
        raise ValueError("plays_train has no user")
    return row["user_id"]


def user_history(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """History of one user, by default the one with the most train rows."""
    train = read_split(spark, data_dir, "train")
    return lookup.user_history(train, user_id or _heaviest(spark, train))


def unheard_tracks_for_user(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Catalog tracks that one user has never played, by default the user with the most train rows."""
    train = read_split(spark, data_dir, "train")
    return lookup.unheard_tracks(train, user_id or _heaviest(spark, train))


def train_users_not_in_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.users_except(read_split(spark, data_dir, "train"), read_split(spark, data_dir, "validation"))


def ground_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ground_truth_lists(read_split(spark, data_dir, "test"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_SPLITS_SQL = """(select 'train' as split, * from plays_train
  union all select 'validation' as split, * from plays_validation
  union all select 'test' as split, * from plays_test)"""

INGEST_REASONS_SQL = f"""
select split, user_id, count, track_id, __index_level_0__,
  case when user_id is null or track_id is null then 'null_key'
       when count is null then 'null_count'
       when count < 1 then 'bad_count' end as reason
from {_SPLITS_SQL}
"""

LABELED_PLAYS_SQL = f"select split, user_id, count, track_id from {_SPLITS_SQL}"

SPLIT_STATISTICS_SQL = f"""
select split, count(*) as n_rows, count(distinct user_id) as n_users, count(distinct track_id) as n_tracks,
  min(count) as min_count, max(count) as max_count
from {_SPLITS_SQL} group by split
"""

PLAY_COUNT_DISTRIBUTION_SQL = f"select split, count, count(*) as n_rows from {_SPLITS_SQL} group by split, count"

USER_ACTIVITY_SQL = """
select user_id, count(*) as n_rows, count(distinct track_id) as n_tracks,
  sum(count)::bigint as total_plays, max(count) as max_count
from plays_train where user_id is not null group by user_id
"""

TRACK_POPULARITY_SQL = """
select track_id, n_rows, n_listeners, total_plays,
  row_number() over (order by n_listeners desc, total_plays desc nulls last, track_id) as popularity_rank
from (select track_id, count(*) as n_rows, count(distinct user_id) as n_listeners, sum(count)::bigint as total_plays
      from plays_train where track_id is not null group by track_id)
"""

DUPLICATE_PAIRS_SQL = f"""
with g as (
  select split, user_id, track_id, count, __index_level_0__, count(*) as g
  from {_SPLITS_SQL} where user_id is not null and track_id is not null
  group by split, user_id, track_id, count, __index_level_0__)
select split, user_id, track_id, sum(g)::bigint as n_rows, sum(g - 1)::bigint as n_exact_repeats,
  count(distinct count) as n_distinct_counts, sum(count * g)::bigint as total_count
from g group by split, user_id, track_id having sum(g) >= 2
"""

COLD_START_SQL = """
with ku as (select distinct user_id as ku from plays_train where user_id is not null),
kt as (select distinct track_id as kt from plays_train where track_id is not null),
h as (select 'validation' as split, * from plays_validation union all select 'test' as split, * from plays_test),
f as (select h.split, h.user_id, (h.user_id is not null and h.track_id is not null) as keyed,
        ku.ku is null as cold_u, kt.kt is null as cold_t
      from h left join ku on h.user_id = ku.ku left join kt on h.track_id = kt.kt)
select split, count(*) as n_rows,
  count(*) filter (where not keyed) as n_null_key,
  count(*) filter (where keyed and cold_u) as n_cold_user,
  count(*) filter (where keyed and cold_t) as n_cold_track,
  count(*) filter (where keyed and (cold_u or cold_t)) as n_cold_either,
  count(distinct user_id) filter (where user_id is not null and cold_u) as n_cold_users
from f group by split
"""

HOLDOUT_LEAK_SQL = """
with tp as (select distinct user_id, track_id from plays_train where user_id is not null and track_id is not null),
v as (select * from plays_validation where user_id is not null and track_id is not null),
t as (select * from plays_test where user_id is not null and track_id is not null)
select 'validation' as split, count(*) as n_rows, count(tp.user_id) as n_pairs_in_train,
  count(distinct v.user_id) as n_users, count(distinct case when o.u is not null then v.user_id end) as n_users_in_other
from v left join tp on v.user_id = tp.user_id and v.track_id = tp.track_id
  left join (select distinct user_id as u from t) o on v.user_id = o.u
union all
select 'test' as split, count(*), count(tp.user_id), count(distinct t.user_id),
  count(distinct case when o.u is not null then t.user_id end)
from t left join tp on t.user_id = tp.user_id and t.track_id = tp.track_id
  left join (select distinct user_id as u from v) o on t.user_id = o.u
"""

COLLAPSED_PAIRS_SQL = """
select user_id, track_id, sum(count)::bigint as count, count(*) as n_source_rows
from (select distinct user_id, count, track_id, __index_level_0__ from plays_train
      where user_id is not null and track_id is not null and count is not null and count >= 1)
group by user_id, track_id
"""

LOW_COUNT_ROWS_SQL = "select * from plays_train where count is not null and count <= 1"

_HEAVIEST_TRAIN_USER_SQL = """(select user_id from plays_train where user_id is not null
  group by user_id order by count(*) desc, user_id limit 1)"""

HEAVIEST_USER_HISTORY_SQL = f"select track_id, count from plays_train where user_id = {_HEAVIEST_TRAIN_USER_SQL}"

HEAVIEST_USER_UNHEARD_SQL = f"""
select distinct track_id from plays_train where track_id is not null
except
select track_id from plays_train where user_id = {_HEAVIEST_TRAIN_USER_SQL}
"""

TRAIN_USERS_NOT_IN_VALIDATION_SQL = """
select distinct user_id from plays_train where user_id is not null
  and user_id not in (select user_id from plays_validation where user_id is not null)
"""

TEST_TRUTH_LISTS_SQL = """
select user_id, coalesce(list_sort(list_distinct(list(track_id))), []::varchar[]) as true_tracks
from plays_test where user_id is not null group by user_id
"""

REPAIRED_IDS_SQL = """
with p as (
    select 'train' as split, * from plays_train union all select 'validation', * from plays_validation union all select 'test', * from plays_test
), clean as (
    select *, translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as u,
        translate(trim(track_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as t
    from p
), whole as (
    select left(t, 17) as cut, min(t) as w from clean where regexp_full_match(t, 'TR[A-Z]{5}[0-9A-F]{11}') group by 1 having count(distinct t) = 1
), mended as (select c.*, coalesce(w, t) as m from clean c left join whole on c.t = whole.cut)
select split, u as user_id, count, m as track_id, __index_level_0__, u <> user_id or m <> track_id as repaired
from mended where regexp_full_match(u, '[0-9a-f]{40}') and regexp_full_match(m, 'TR[A-Z]{5}[0-9A-F]{11}')
"""
