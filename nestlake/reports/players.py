"""Player statistics aggregated across matches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches, scoring
from nestlake.operators.joins import salted_join
from nestlake.operators.ordered import with_running_aggregates
from nestlake.reports.scorecards import (
    BATTING_FIELDS,
    BOWLING_FIELDS,
    batter_rows,
    compute_bowling_figures,
)
from nestlake.sources import ball_csv, grains, tables

FORM_FIELDS = ("batter", "runs.batter")
FORM_MATCHES = 5
FORM_DAYS = 365


def get_career_innings(docs_df: DataFrame) -> DataFrame:
    """Return the innings that count in career records (no super overs), with ``match_type`` and ``season``."""
    match_type = F.coalesce("info.match_type", F.lit("unknown"))
    innings_df = grains.innings_rows(
        docs_df, match_type.alias("match_type"), matches.season().alias("season")
    )
    return innings_df.filter(~F.col("super_over").eqNullSafe(True))


def career_span_aggregates() -> list[Column]:
    """Return the aggregates shared by all career records: first season, last season and match count."""
    return [
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("match_id").alias("matches"),
    ]


def build_batting_careers(docs_df: DataFrame) -> DataFrame:
    """Aggregate career batting statistics per match type and batter."""
    batter_innings_df = batter_rows(get_career_innings(docs_df)).withColumns(
        {
            "score": arrays.total(F.col("received.runs.batter")),
            "is_out": F.col("dismissal").isNotNull()
            & scoring.is_team_wicket(F.col("dismissal.kind")),
        }
    )
    score, is_out = F.col("score"), F.col("is_out")
    return batter_innings_df.groupBy("match_type", "batter").agg(
        *career_span_aggregates(),
        F.count("*").alias("innings"),
        F.count_if(~is_out).alias("not_outs"),
        F.sum(score).alias("runs"),
        F.max(score).alias("high_score"),
        scoring.rate(F.sum(score), F.count_if(is_out)).alias("average"),
        F.count_if(score >= 100).alias("hundreds"),
        F.count_if(score.between(50, 99)).alias("fifties"),
        F.count_if(is_out & (score == 0)).alias("ducks"),
    )


def build_bowling_careers(docs_df: DataFrame) -> DataFrame:
    """Aggregate career statistics per match type and bowler; the best innings has most wickets, then fewest runs."""
    sums = {
        name: F.sum(name)
        for name in ("legal_balls", "maidens", "runs_conceded", "wickets")
    }
    by_bowler = compute_bowling_figures(
        get_career_innings(docs_df), "match_type", "season"
    ).groupBy("match_type", "bowler")
    return by_bowler.agg(
        *career_span_aggregates(),
        F.count("*").alias("innings"),
        *(total.alias(name) for name, total in sums.items()),
        F.max("wickets").alias("best_wickets"),
        F.max_by("runs_conceded", F.struct("wickets", -F.col("runs_conceded"))).alias(
            "best_runs"
        ),
        scoring.rate(sums["runs_conceded"], sums["wickets"]).alias("average"),
        scoring.rate(
            sums["runs_conceded"], sums["legal_balls"], per=scoring.BALLS_PER_OVER
        ).alias("economy"),
        F.count_if(F.col("wickets") >= 5).alias("five_wickets"),
    )


def compute_recent_form(docs_df: DataFrame) -> DataFrame:
    """Return each batter's runs per dated match, with form metrics computed from earlier matches only.

    To avoid processing all of a batter's matches in a single task, the five-match mean is derived from the
    difference of two cumulative totals, and the 365-day window runs over daily aggregates.
    """
    dated_df = docs_df.select(
        "match_id", matches.match_date().alias("match_date"), "innings"
    ).dropna(subset="match_date")
    balls_df = dated_df.select(
        "match_id",
        "match_date",
        F.inline(scoring.flatten_match_deliveries(F.col("innings"))),
    )
    scores_df = (
        balls_df.dropna(subset="batter")
        .groupBy("batter", "match_id", "match_date")
        .agg(F.sum(scoring.zero_if_null(F.col("runs.batter"))).alias("runs"))
    )
    cumulative_df = with_running_aggregates(
        scores_df, ["batter"], ["match_date", "match_id"], sums={"career_runs": "runs"}
    )
    cumulative_df = cumulative_df.withColumn(
        "career_runs_before", F.col("career_runs") - F.col("runs")
    )

    past_year_window = (
        Window.partitionBy("batter")
        .orderBy(F.unix_date("match_date"))
        .rangeBetween(-FORM_DAYS, -1)
    )
    daily_df = cumulative_df.groupBy("batter", "match_date").agg(
        F.sum("runs").alias("runs")
    )
    past_year_df = daily_df.select(
        "batter",
        "match_date",
        scoring.zero_if_null(F.sum("runs").over(past_year_window)).alias("past_year"),
    )
    lagged_df = cumulative_df.select(
        "batter",
        (F.col("position") + FORM_MATCHES).alias("position"),
        F.col("career_runs_before").alias("older_runs"),
    )
    recent_runs = F.col("career_runs_before") - scoring.zero_if_null(
        F.col("older_runs")
    )
    return (
        salted_join(cumulative_df, past_year_df, ["batter", "match_date"])
        .join(lagged_df, ["batter", "position"], "left")
        .select(
            "batter",
            "match_id",
            "match_date",
            "runs",
            "career_runs_before",
            scoring.rate(
                recent_runs, F.least(F.col("position") - 1, F.lit(FORM_MATCHES))
            ).alias("mean_last_5"),
            F.col("past_year").alias("runs_last_365_days"),
        )
    )


def matchups(df: DataFrame) -> DataFrame:
    """Aggregate batting statistics per striker-bowler pair; wides do not count as balls faced."""
    runs = F.sum("runs_off_bat")
    balls_faced = F.count_if(F.col("wides") == 0)
    is_dismissed = (
        F.col("player_dismissed") == F.col("striker")
    ) & scoring.is_bowler_wicket(F.col("wicket_type"))
    required_cols = (
        "striker",
        "bowler",
        "match_id",
        "runs_off_bat",
        "wides",
        "wicket_type",
        "player_dismissed",
    )
    return (
        ball_csv.clean_balls(df.dropna(subset=["striker", "bowler"]), *required_cols)
        .groupBy("striker", "bowler")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            balls_faced.alias("balls"),
            runs.alias("runs"),
            F.count_if(is_dismissed).alias("dismissals"),
            scoring.rate(runs, balls_faced, per=100).alias("strike_rate"),
        )
    )


def career_batting_from_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career batting statistics from the deliveries instead of scraping them."""
    return build_batting_careers(tables.match_docs(spark, data_dir, BATTING_FIELDS))


def career_bowling_from_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career bowling statistics from the deliveries instead of scraping them."""
    return build_bowling_careers(tables.match_docs(spark, data_dir, BOWLING_FIELDS))


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batter's form before every match, using earlier matches only."""
    return compute_recent_form(tables.match_docs(spark, data_dir, FORM_FIELDS))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the all-time record of every batter against every bowler they faced."""
    return matchups(tables.ball_rows(spark, data_dir))
