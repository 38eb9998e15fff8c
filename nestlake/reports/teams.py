"""Team results and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, dates, matches, scoring
from nestlake.functions.text import parse_bigint, parse_int_or_zero
from nestlake.operators.ordered import with_preceding_count, with_running_aggregates
from nestlake.sources import ball_csv, grains, tables
from nestlake.workspace import stage

POINTS_FOR_WIN = 2
POINTS_FOR_UNDECIDED = 1


def build_points_tables(docs_df: DataFrame) -> DataFrame:
    """Build the points table per competition and season, ranked by points and then wins; ties share a rank."""
    team_matches_df = grains.side_rows(
        docs_df.filter(matches.event_stage() == matches.LEAGUE_STAGE),
        F.col("info.event.name").alias("event_name"),
        matches.season().alias("season"),
        "info.outcome.winner",
    )
    winner = F.col("winner")
    played = F.count("*")
    won = F.count_if(winner == F.col("team"))
    lost = F.count_if(winner == F.col("opponent"))
    undecided = played - won - lost
    points = POINTS_FOR_WIN * won + POINTS_FOR_UNDECIDED * undecided
    standings_df = (
        team_matches_df.dropna(subset=["event_name", "season"])
        .groupBy("event_name", "season", "team")
        .agg(
            played.alias("played"),
            won.alias("won"),
            lost.alias("lost"),
            undecided.alias("undecided"),
            points.alias("points"),
            F.struct((-points).alias("points"), (-won).alias("won")).alias(
                "best_first"
            ),
        )
    )
    ranked_df = with_preceding_count(
        stage(standings_df), ["event_name", "season"], ["best_first"], "ahead"
    )
    return ranked_df.withColumn("rank", (F.col("ahead") + 1).cast("int")).drop(
        "best_first", "ahead"
    )


def compute_head_to_head(docs_df: DataFrame) -> DataFrame:
    """Return the win counts and latest match for every pair of teams."""
    matches_df = grains.two_team_matches(
        docs_df, matches.match_date().alias("date"), "match_id", "info.outcome.winner"
    )
    wins_a, wins_b = (
        F.count_if(F.col("winner") == F.col(team_col))
        for team_col in matches.TEAM_COLUMNS
    )
    latest_match = F.max(F.struct("date", "match_id", "winner"))
    return matches_df.groupBy(*matches.TEAM_COLUMNS).agg(
        F.count("*").alias("matches"),
        wins_a.alias("wins_a"),
        wins_b.alias("wins_b"),
        (F.count("*") - wins_a - wins_b).alias("undecided"),
        *(
            latest_match[field].alias(f"last_{field}")
            for field in ("match_id", "date", "winner")
        ),
    )


def summarize_toss_results(docs_df: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate and the mean first-innings score per ground and toss decision."""
    first_innings_balls = scoring.flatten_over_deliveries(F.get("innings.overs", 0))
    tosses_df = docs_df.select(
        F.trim(F.substring_index("info.venue", ",", 1)).alias("ground"),
        F.col("info.toss.decision").alias("toss_decision"),
        F.col("info.toss.winner").alias("toss_winner"),
        "info.outcome.winner",
        F.when(
            arrays.length(first_innings_balls) > 0,
            scoring.sum_runs(first_innings_balls),
        ).alias("first_innings"),
    ).dropna(subset=["ground", "toss_decision", "toss_winner"])
    decided = F.count("winner")
    toss_winner_won = F.count_if(F.col("winner") == F.col("toss_winner"))
    return tosses_df.groupBy("ground", "toss_decision").agg(
        F.count("*").alias("matches"),
        decided.alias("decided"),
        toss_winner_won.alias("toss_winner_won"),
        scoring.rate(toss_winner_won, decided).alias("win_share"),
        F.avg("first_innings").alias("mean_first_innings"),
    )


def find_winning_streaks(docs_df: DataFrame) -> DataFrame:
    """Find each team's longest and current winning streaks; ties for the longest go to the earliest."""
    dated_df = docs_df.withColumn("date", matches.match_date()).dropna(subset="date")
    team_matches_df = dated_df.select(
        "match_id",
        "date",
        "info.outcome.winner",
        F.explode(matches.teams()).alias("team"),
    )
    results_df = team_matches_df.withColumn(
        "won", F.col("team").eqNullSafe(F.col("winner"))
    ).drop("winner")
    streaks_df = (
        with_running_aggregates(
            results_df, ["team"], ["date", "match_id"], runs_of="won"
        )
        .groupBy("team", "run_no")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("won").alias("wins"),
            F.min(F.when(F.col("won"), F.col("date"))).alias("first_win"),
            F.max(F.when(F.col("won"), F.col("date"))).alias("last_win"),
        )
    )
    longest_then_earliest = F.struct("wins", -F.col("run_no"))
    return streaks_df.groupBy("team").agg(
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        F.max("wins").alias("longest_streak"),
        F.max_by("first_win", longest_then_earliest).alias("streak_start"),
        F.max_by("last_win", longest_then_earliest).alias("streak_end"),
        F.max_by("wins", "run_no").alias("current_streak"),
    )


def find_run_milestones(df: DataFrame, step: int = 1000) -> DataFrame:
    """Find the ball on which each team's cumulative runs reached each multiple of ``step``.

    Rows for the same ball are deduplicated, keeping the highest run value.
    """
    over_no, ball_no = ball_csv.parse_ball_label(F.col("ball"), number="[0-9]+")
    sort_keys = {
        "start_date": dates.parse_iso_date(F.col("start_date")),
        "match_id": F.col("match_id"),
        "innings": parse_bigint(F.col("innings")).try_cast("int"),
        "over_no": over_no,
        "ball_no": ball_no,
    }
    runs = parse_int_or_zero(F.col("runs_off_bat")) + parse_int_or_zero(F.col("extras"))
    typed_df = df.select(
        "batting_team",
        *(expr.alias(name) for name, expr in sort_keys.items()),
        runs.alias("runs"),
    )
    balls_df = (
        typed_df.dropna()
        .groupBy("batting_team", *sort_keys)
        .agg(F.max("runs").alias("runs"))
    )
    cumulative_df = with_running_aggregates(
        balls_df, ["batting_team"], list(sort_keys), sums={"total_runs": "runs"}
    )

    total_after = F.col("total_runs")
    total_before = total_after - F.col("runs")
    next_milestone = total_before - total_before % step + step
    return cumulative_df.filter(next_milestone <= total_after).select(
        "batting_team",
        F.explode(F.sequence(next_milestone, total_after, F.lit(step))).alias(
            "milestone"
        ),
        *sort_keys,
        "total_runs",
        F.col("position").alias("balls_taken"),
    )


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points table of every competition and season from its league-stage matches."""
    return build_points_tables(tables.match_docs(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the all-time record of every pair of teams and their latest match."""
    return compute_head_to_head(tables.match_docs(spark, data_dir))


def venue_toss_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the toss winner won the match, per ground and toss decision."""
    return summarize_toss_results(tables.match_docs(spark, data_dir, ["runs.total"]))


def team_winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest and current winning streaks."""
    return find_winning_streaks(tables.match_docs(spark, data_dir))


def team_run_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivery on which each team's all-time runs reached each multiple of 1,000."""
    return find_run_milestones(tables.ball_rows(spark, data_dir))
