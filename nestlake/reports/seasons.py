"""Season reports from the ball-by-ball CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestlake.functions import scoring
from nestlake.functions.text import parse_double
from nestlake.operators.columns import fill_defaults
from nestlake.sources import ball_csv, tables

# Maps each output column to the dismissal kinds it counts.
DISMISSAL_COLUMNS = {
    "caught": ("caught", "caught and bowled"),
    "bowled": ("bowled",),
    "lbw": ("lbw",),
    "run_out": ("run out",),
    "stumped": ("stumped",),
}


def compute_striker_totals(df: DataFrame) -> DataFrame:
    """Sum each striker's runs per match, sorted by match and team. Rows are not deduplicated.

    Run values that are not decimal numbers are ignored, and the total is null if no valid values remain.
    """
    filled_df = fill_defaults(
        ball_csv.drop_header_rows(df), {"wides": "0"}, missing="error"
    )
    return (
        filled_df.groupBy("match_id", "batting_team", "striker", "season")
        .agg(F.sum(parse_double(F.col("runs_off_bat"))).alias("runs"))
        .orderBy("match_id", "batting_team")
    )


def roll_up_extras(df: DataFrame) -> DataFrame:
    """Roll up extras conceded by season and bowling team; ``level`` marks team, season and grand totals."""
    metric_cols = ("deliveries", *ball_csv.EXTRA_COLUMNS)
    sums = [F.sum(name).alias(name) for name in metric_cols]
    balls_df = ball_csv.clean_balls(
        df, "season", "bowling_team", *ball_csv.EXTRA_COLUMNS
    )
    # Pre-aggregate by team, because a rollup copies each input row for every grouping level.
    team_totals_df = (
        balls_df.withColumn("deliveries", F.lit(1))
        .groupBy("season", "bowling_team")
        .agg(*sums)
    )
    level = (
        F.when(F.grouping("season") == 1, "all")
        .when(F.grouping("bowling_team") == 1, "season")
        .otherwise("team")
    )
    total = sum(map(F.col, ball_csv.EXTRA_COLUMNS))
    rollup_df = team_totals_df.rollup("season", "bowling_team").agg(
        level.alias("level"), *sums
    )
    return rollup_df.select(
        "level", "season", "bowling_team", *metric_cols, total.alias("total")
    )


def tabulate_dismissals(df: DataFrame) -> DataFrame:
    """Count dismissals by kind per batting team and season; two wickets on the same ball both count.

    Only the few rows with a wicket are deduplicated on all columns. The other rows just ensure that
    every team that batted appears in the output.
    """
    kind_cols = [F.col("wicket_type"), F.col("other_wicket_type")]
    category_counts = {
        name: sum(F.count_if(kind.isin(*kinds)) for kind in kind_cols)
        for name, kinds in DISMISSAL_COLUMNS.items()
    }
    total = sum(F.count_if(kind != scoring.RETIRED_HURT) for kind in kind_cols)
    counts = {
        **category_counts,
        "other": total - sum(category_counts.values()),
        "total": total,
    }
    raw_wickets_df = df.filter(kind_cols[0].isNotNull() | kind_cols[1].isNotNull())
    wickets_df = ball_csv.clean_balls(
        raw_wickets_df, "batting_team", "season", "wicket_type", "other_wicket_type"
    )
    batting_teams_df = ball_csv.drop_header_rows(df).select("batting_team", "season")
    by_team = wickets_df.unionByName(
        batting_teams_df, allowMissingColumns=True
    ).groupBy("batting_team", "season")
    return by_team.agg(*(count.alias(name) for name, count in counts.items()))


def build_leaderboards(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each season's top run scorers and wicket takers; tied players share a rank and are all included.

    Both leaderboards are built in one pass over the balls relevant to either, and each task keeps only
    its local top N before the final ranking.
    """

    def build_entry(board: str, player_col: str, amount: Column) -> Column:
        return F.struct(
            F.lit(board).alias("board"),
            F.col(player_col).alias("player"),
            amount.alias("amount"),
        )

    is_wicket = scoring.is_bowler_wicket(F.col("wicket_type"))
    runs_or_wickets_df = df.dropna(subset="season").filter(
        is_wicket | (F.col("runs_off_bat") != "0")
    )
    entries = F.array(
        build_entry("runs", "striker", F.col("runs_off_bat")),
        build_entry("wickets", "bowler", is_wicket.cast("bigint")),
    )
    totals_df = (
        ball_csv.clean_balls(
            runs_or_wickets_df,
            "season",
            "striker",
            "bowler",
            "runs_off_bat",
            "wicket_type",
        )
        .select("season", F.inline(entries))
        .filter(F.col("player").isNotNull() & (F.col("amount") > 0))
        .groupBy("season", "board", "player")
        .agg(F.sum("amount").alias("total"))
    )
    rank = F.rank().over(Window.partitionBy("season", "board").orderBy(F.desc("total")))
    return totals_df.withColumn("rank", rank).filter(F.col("rank") <= top_n)


def batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each striker's runs per match from the ball-by-ball CSV files."""
    return compute_striker_totals(ball_csv.read_exported_ball_csv(spark, data_dir))


def extras_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the extras conceded by each team per season, with subtotals and a grand total."""
    return roll_up_extras(tables.ball_rows(spark, data_dir))


def dismissal_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot dismissal counts by kind for each batting team and season."""
    return tabulate_dismissals(tables.ball_rows(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's top ten run scorers and wicket takers."""
    return build_leaderboards(tables.ball_rows(spark, data_dir))
