"""Jobs over stored factor tables: export and decode vectors, score pairs, rank tracks, measure lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import metrics, profiling, scoring, validation
from encore.operators.bootstrap import resampled_means
from encore.operators.fold_in import fold_in
from encore.operators.topk import top_k_inner_product
from encore.session import checkpoint, scratch_path
from encore.sources.factors import (
    CSV_OPTIONS,
    classify_vector_lines,
    factors_as_text,
    read_factor_lines,
    read_track_factors,
    read_user_factors,
    write_csv,
)
from encore.sources.plays import read_split

K = 500


def export_factors_text(spark: SparkSession, data_dir: str, include_id: bool = True) -> DataFrame:
    """Write every user vector as '[...]' text, with its id, to CSV with a header; return the text rows.

    Part files are written in parallel, each with its own header line.
    """
    text = factors_as_text(read_user_factors(spark, data_dir), "user_id", include_id)
    path = scratch_path(spark, "user-vectors-csv")
    write_csv(text, path)
    return spark.read.options(**CSV_OPTIONS).schema(text.schema).csv(path)


def export_split_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vectors of users present in the test split as text CSV; return the text rows."""
    test_users = read_split(spark, data_dir, "test").where(F.col("user_id").isNotNull()).select("user_id")
    subset = read_user_factors(spark, data_dir).join(test_users, "user_id", "left_semi")
    text = factors_as_text(subset, "user_id")
    path = scratch_path(spark, "test-user-vectors-csv")
    write_csv(text, path)
    return spark.read.options(**CSV_OPTIONS).schema(text.schema).csv(path)


def parse_lines(spark: SparkSession, data_dir: str, rank: int = 20) -> tuple[DataFrame, DataFrame]:
    """(valid (line_no, features array<float>), quarantine (line_no, features text, reason))."""
    classified = classify_vector_lines(read_factor_lines(spark, data_dir), rank)
    valid = classified.where(F.col("reason").isNull()).select("line_no", F.col("vector").alias("features"))
    bad = classified.where(F.col("reason").isNotNull()).select("line_no", "features", "reason")
    return valid, bad


def parse_factor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode vector text; invalid lines go to a quarantine table. Returns the decoded vectors."""
    valid, bad = parse_lines(spark, data_dir)
    bad.write.mode("overwrite").parquet(scratch_path(spark, "factor-line-quarantine"))
    return valid


def validate_factor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    users = validation.factor_table_health(read_user_factors(spark, data_dir), "user_id", "user_factors")
    tracks = validation.factor_table_health(read_track_factors(spark, data_dir), "track_id", "track_factors")
    return users.unionByName(tracks)


def _scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    test = read_split(spark, data_dir, "test").select("user_id", "track_id", "count")
    return scoring.score_pairs(test, read_user_factors(spark, data_dir), read_track_factors(spark, data_dir))


def score_pairs_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_test(spark, data_dir)


def rmse_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rmse(_scored_test(spark, data_dir))


def top_predicted_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.top_scored_tracks(_scored_test(spark, data_dir), 10)


def _test_recs(spark: SparkSession, data_dir: str, exclude_train: bool = False, truth: DataFrame | None = None) -> DataFrame:
    test = read_split(spark, data_dir, "test")
    seen = None
    if exclude_train:
        seen = read_split(spark, data_dir, "train").select("user_id", "track_id")
    return scoring.recommend(
        test, read_user_factors(spark, data_dir), read_track_factors(spark, data_dir), K, exclude_seen=seen, truth=truth
    )


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_recs(spark, data_dir)


def recommend_unheard_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_recs(spark, data_dir, exclude_train=True)


def _rows_of_known_users(plays: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, _n): rows of each user with a vector; counted first, so that users are joined and not their plays."""
    return plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).join(users.select("user_id"), "user_id", "left_semi")


def suggest_unheard_for_user(spark: SparkSession, data_dir: str, k: int = 10, user_id: str | None = None) -> DataFrame:
    """``k`` unheard tracks for one user, by default the factor-table user with the most train rows."""
    train = read_split(spark, data_dir, "train")
    users = read_user_factors(spark, data_dir)
    top = _rows_of_known_users(train, users).orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(1).select("user_id")
    if user_id is not None:
        top = users.where(F.col("user_id") == user_id).select("user_id")
    recs = scoring.recommend(
        top, users, read_track_factors(spark, data_dir), k, exclude_seen=train.select("user_id", "track_id")
    )
    return recs.select("rank", "track_id", "score")


def per_user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    truth = metrics.truth_pairs(read_split(spark, data_dir, "test"))
    return metrics.per_user_ranking_metrics(_test_recs(spark, data_dir, truth=truth), truth, K)


def ranking_metrics_factor_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_ranking_metrics(per_user_ranking_metrics(spark, data_dir)).select(
        "n_users", "precision_at_k", "map"
    )


def recommend_unheard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality of the test users' lists as they are, and without the tracks played in train.

    A user whose list is empty, as every track was played, counts with 0.
    """
    truth = metrics.truth_pairs(read_split(spark, data_dir, "test"))
    vectors = read_user_factors(spark, data_dir).where(F.col("features").isNotNull())
    users = truth.select("user_id").distinct().join(vectors, "user_id", "left_semi")

    def report(name: str, exclude_train: bool) -> DataFrame:
        scored = metrics.per_user_ranking_metrics(_test_recs(spark, data_dir, exclude_train, truth), truth, K)
        every = users.join(scored, "user_id", "left").fillna(0.0, ["precision_at_k", "average_precision"])
        return metrics.mean_ranking_metrics(every).select(F.lit(name).alias("lists"), "*")

    return report("all", False).unionByName(report("unheard", True))


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 most-listened train tracks, as one list for every test user, scored against test truth."""
    popular = profiling.most_popular(read_split(spark, data_dir, "train"), K)
    truth = metrics.truth_pairs(read_split(spark, data_dir, "test"))
    per_user = metrics.shared_list_metrics(popular, truth, K)
    return metrics.mean_ranking_metrics(per_user).select("n_users", "precision_at_k", "map")


def compare_model_to_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ranking metrics of the model's lists and of the popular list, on the same users, with a 95% interval for the mean difference."""
    truth = metrics.truth_pairs(read_split(spark, data_dir, "test"))
    known = read_user_factors(spark, data_dir).where(F.col("features").isNotNull())
    names = {"precision_at_k": "precision_at_k", "map": "average_precision"}
    popular = metrics.shared_list_metrics(profiling.most_popular(read_split(spark, data_dir, "train"), K), truth, K)
    side = lambda df, name: df.select("user_id", *[F.col(c).alias(f"{name}_{m}") for m, c in names.items()])
    both = side(popular, "baseline").join(known, "user_id", "left_semi").join(side(per_user_ranking_metrics(spark, data_dir), "model"), "user_id", "left")
    both = checkpoint(both.fillna(0.0).withColumns({m: F.col(f"model_{m}") - F.col(f"baseline_{m}") for m in names}))
    means = both.agg(F.count(F.lit(1)).alias("n_users"), *[F.avg(f"{s}_{m}").alias(f"{s}_{m}") for s in ("model", "baseline") for m in names])
    drawn = resampled_means(both, "user_id", list(names)).agg(*[F.percentile(m, F.array(F.lit(0.025), F.lit(0.975))).alias(m) for m in names])
    rows = [
        F.struct(F.lit(m).alias("metric"), "n_users", F.col(f"model_{m}").alias("model"), F.col(f"baseline_{m}").alias("baseline"), F.get(m, F.lit(0)).alias("low"), F.get(m, F.lit(1)).alias("high"))
        for m in names
    ]
    return means.crossJoin(drawn).select(F.inline(F.array(*rows)))


def fold_in_users(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Vectors for train users without one, from the stored track vectors; written to ``path`` like user_factors.

    Rows of the play table that are equal in every column count once.
    """
    known = read_user_factors(spark, data_dir).select("user_id")
    plays = read_split(spark, data_dir, "train").join(known, "user_id", "left_anti").distinct()
    path = path or scratch_path(spark, "folded-in-users")
    found = checkpoint(fold_in(plays, read_track_factors(spark, data_dir)))
    found.select("user_id", "features").write.parquet(path)
    return found


def mips_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_inner_product(
        read_user_factors(spark, data_dir), read_track_factors(spark, data_dir), K, "user_id", "track_id"
    )


def user_to_user_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_user_factors(spark, data_dir)
    return top_k_inner_product(
        users, users.withColumnRenamed("user_id", "neighbor_id"), K, "user_id", "neighbor_id"
    )


# Reference SQL (DuckDB) for the jobs above. Inner products are summed left to right in double,
# which makes them bit-identical to the Spark results.


def _dot_sql(a: str, b: str) -> str:
    return (
        f"list_reduce(list_transform(range(1, len({a}) + 1), lambda i: {a}[i]::DOUBLE * {b}[i]::DOUBLE), "
        "lambda x, y: x + y)"
    )


_NUMBER_SQL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

VALID_VECTOR_LINES_SQL = rf"""
with t as (select line_no, regexp_replace(features, '^\s+|\s+$', '', 'g') as s from factor_lines),
p as (select line_no, list_transform(string_split(regexp_replace(s, '^\[|\]$', '', 'g'), ','),
        lambda x: try_cast(trim(x) as FLOAT)) as v
      from t where regexp_full_match(s, '^\[ *{_NUMBER_SQL}(?: *, *{_NUMBER_SQL}){{19}} *\]$'))
select line_no, v as features from p
where len(v) = 20 and not list_bool_or(list_transform(v, lambda x: x is null or isnan(x) or isinf(x)))
"""

_HEALTH_SQL = """
select '{name}' as table_name, count(*) as n_rows, count(distinct {key}) as n_ids,
  count(*) filter (where {key} is null) as n_null_ids, (select l from lens)::int as rank,
  count(*) filter (where features is null or len(features) <> (select l from lens)) as n_bad_length,
  count(*) filter (where features is not null
                   and list_bool_or(list_transform(features, lambda x: isnan(x) or isinf(x)))) as n_non_finite,
  min(nrm) filter (where good) as min_norm, max(nrm) filter (where good) as max_norm
from (select {key}, features,
        sqrt(list_reduce(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE), lambda a, b: a + b)) as nrm,
        features is not null and len(features) = (select l from lens)
          and not list_bool_or(list_transform(features, lambda x: isnan(x) or isinf(x))) as good
      from {name})
"""

FACTOR_TABLE_HEALTH_SQL = (
    "with lens as (select len(features) as l from user_factors where features is not null "
    "group by 1 order by count(*) desc, 1 limit 1) "
    + _HEALTH_SQL.format(name="user_factors", key="user_id")
    + " union all (with lens as (select len(features) as l from track_factors where features is not null "
    "group by 1 order by count(*) desc, 1 limit 1) "
    + _HEALTH_SQL.format(name="track_factors", key="track_id")
    + ")"
)

TEST_PAIR_SCORES_SQL = f"""
select p.user_id, p.track_id, p.count,
  coalesce({_dot_sql('u.features', 't.features')}, 'NaN'::DOUBLE) as prediction
from plays_test p left join user_factors u on p.user_id = u.user_id left join track_factors t on p.track_id = t.track_id
"""

TEST_RMSE_SQL = f"""
select count(*) as n_rows, sqrt(avg(power(abs(round(prediction)) - count, 2))) as rmse,
  sqrt(avg(power(prediction - count, 2))) as raw_rmse
from ({TEST_PAIR_SCORES_SQL}) where not isnan(prediction) and count is not null
"""

TOP_PREDICTED_TRACKS_SQL = f"""
select (row_number() over (order by best_score desc, track_id))::int as rank, track_id, best_score
from (select track_id, max(prediction) as best_score from ({TEST_PAIR_SCORES_SQL})
      where track_id is not null and not isnan(prediction) group by track_id)
order by best_score desc, track_id limit 10
"""

_TEST_RECS_SQL = """
select user_id, rank::int as rank, track_id, score from (
  select q.user_id, t.track_id, {dot} as score,
    row_number() over (partition by q.user_id order by {dot} desc, t.track_id) as rank
  from (select * from user_factors where user_id in (select user_id from plays_test where user_id is not null)) q,
       track_factors t
  {where})
where rank <= 500
"""

TEST_TOP_500_SQL = _TEST_RECS_SQL.format(dot=_dot_sql("q.features", "t.features"), where="")

TEST_UNHEARD_TOP_500_SQL = _TEST_RECS_SQL.format(
    dot=_dot_sql("q.features", "t.features"),
    where="where not exists (select 1 from plays_train p where p.user_id = q.user_id and p.track_id = t.track_id)",
)

HEAVIEST_FACTOR_USER_SUGGESTIONS_SQL = f"""
with u as (select p.user_id from plays_train p join user_factors f on p.user_id = f.user_id
           group by p.user_id order by count(*) desc, p.user_id limit 1)
select rank::int as rank, track_id, score from (
  select t.track_id, {_dot_sql('q.features', 't.features')} as score,
    row_number() over (order by {_dot_sql('q.features', 't.features')} desc, t.track_id) as rank
  from (select * from user_factors where user_id in (select user_id from u)) q, track_factors t
  where not exists (select 1 from plays_train p where p.user_id = q.user_id and p.track_id = t.track_id))
where rank <= 10
"""

_PER_USER_METRICS_SQL = """
with recs as ({recs}),
truth as (select distinct user_id, track_id from plays_test where user_id is not null and track_id is not null),
nt as (select user_id, count(*) as n_truth from truth group by user_id),
h as (select r.user_id, r.rank, t.track_id is not null as hit
      from recs r left join truth t on r.user_id = t.user_id and r.track_id = t.track_id),
c as (select *, sum(hit::int) over (partition by user_id order by rank) as cum from h)
select c.user_id, nt.n_truth, sum(hit::int)::bigint as n_hits, sum(hit::int) / 500.0 as precision_at_k,
  coalesce(sum(case when hit then cum / rank end), 0) / nt.n_truth as average_precision
from c join nt on c.user_id = nt.user_id group by c.user_id, nt.n_truth
"""

TEST_PER_USER_METRICS_SQL = _PER_USER_METRICS_SQL.format(recs=TEST_TOP_500_SQL)

TEST_MEAN_METRICS_SQL = f"""
select count(*) as n_users, avg(precision_at_k) as precision_at_k, avg(average_precision) as map
from ({TEST_PER_USER_METRICS_SQL})
"""

UNHEARD_METRICS_SQL = " union all ".join(
    f"""
select '{name}' as lists, count(*) as n_users, avg(coalesce(m.precision_at_k, 0)) as precision_at_k,
  avg(coalesce(m.average_precision, 0)) as map
from (select distinct t.user_id from plays_test t join user_factors f on f.user_id = t.user_id
      where t.track_id is not null and f.features is not null) u
left join ({_PER_USER_METRICS_SQL.format(recs=recs)}) m on m.user_id = u.user_id
"""
    for name, recs in (("all", TEST_TOP_500_SQL), ("unheard", TEST_UNHEARD_TOP_500_SQL))
)

POPULARITY_BASELINE_SQL = """
with pop as (select track_id, row_number() over (order by n_listeners desc, total_plays desc nulls last, track_id) as rank
             from (select track_id, count(distinct user_id) as n_listeners, sum(count) as total_plays
                   from plays_train where track_id is not null group by track_id)),
lst as (select * from pop where rank <= 500),
truth as (select distinct user_id, track_id from plays_test where user_id is not null and track_id is not null),
nt as (select user_id, count(*) as n_truth from truth group by user_id),
h as (select t.user_id, l.rank from truth t join lst l on t.track_id = l.track_id),
c as (select user_id, rank, row_number() over (partition by user_id order by rank) as j from h),
pu as (select nt.user_id, nt.n_truth, count(c.rank) as n_hits, coalesce(sum(c.j / c.rank), 0) as ap_sum
       from nt left join c on nt.user_id = c.user_id group by nt.user_id, nt.n_truth)
select count(*) as n_users, avg(n_hits / 500.0) as precision_at_k, avg(ap_sum / n_truth) as map from pu
"""

_ALL_PAIRS_TOP_500_SQL = """
select user_id, rank::int as rank, {item} as {item_out}, score from (
  select q.user_id, i.{item}, {dot} as score,
    row_number() over (partition by q.user_id order by {dot} desc, i.{item}) as rank
  from user_factors q, {items} i)
where rank <= 500
"""

ALL_USERS_TOP_500_TRACKS_SQL = _ALL_PAIRS_TOP_500_SQL.format(
    item="track_id", item_out="track_id", items="track_factors", dot=_dot_sql("q.features", "i.features")
)

ALL_USERS_TOP_500_NEIGHBORS_SQL = _ALL_PAIRS_TOP_500_SQL.format(
    item="neighbor_id",
    item_out="neighbor_id",
    items="(select user_id as neighbor_id, features from user_factors)",
    dot=_dot_sql("q.features", "i.features"),
)
