"""Batting and bowling scorecards per innings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, scoring
from nestlake.operators.flatten import explode_with_position
from nestlake.operators.partitioning import with_column_evaluated_once
from nestlake.sources import grains, tables

BATTING_FIELDS = (
    "batter",
    "non_striker",
    "runs.batter",
    "extras.wides",
    "wickets.kind",
    "wickets.player_out",
)
BOWLING_FIELDS = (
    "bowler",
    "runs.batter",
    "extras.wides",
    "extras.noballs",
    "wickets.kind",
)
STREAK_FIELDS = ("bowler", "wickets.kind")


def batter_rows(innings_df: DataFrame) -> DataFrame:
    """Return one row per innings and ``batter`` (striker or non-striker), without a shuffle.

    ``position`` is the order of first appearance, ``received`` holds the deliveries on strike and
    ``dismissal`` is the batter's last wicket entry, if any.
    """
    with_deliveries_df = with_column_evaluated_once(
        innings_df, "played", scoring.flatten_over_deliveries(F.col("overs"))
    )
    with_wickets_df = with_column_evaluated_once(
        with_deliveries_df, "entries", scoring.wicket_entries(F.col("played"))
    )

    def build_batter_innings(name: Column) -> Column:
        dismissals = F.filter("entries", lambda entry: entry["player_out"] == name)
        return F.struct(
            name.alias("batter"),
            F.filter("played", lambda delivery: delivery["batter"] == name).alias(
                "received"
            ),
            F.try_element_at(dismissals, F.lit(-1)).alias("dismissal"),
        )

    batters = F.flatten(
        F.transform(
            "played",
            lambda delivery: F.array(delivery["batter"], delivery["non_striker"]),
        )
    )
    batter_innings_df = explode_with_position(
        with_wickets_df,
        F.transform(arrays.distinct_non_null(batters), build_batter_innings),
        "position",
        "knock",
    )
    return batter_innings_df.select("*", "knock.*").drop(
        "overs", "played", "entries", "knock"
    )


def build_batting_scorecards(docs_df: DataFrame) -> DataFrame:
    """Build the batting scorecard of every innings: position, runs, balls, boundaries and dismissal kind."""
    scores = F.col("received.runs.batter")
    runs = arrays.total(scores)
    balls_faced = arrays.count_where(F.col("received"), scoring.is_faced)
    how_out = F.when(F.col("dismissal").isNull(), "not out").otherwise(
        F.coalesce("dismissal.kind", F.lit("unknown"))
    )
    return batter_rows(grains.innings_rows(docs_df)).select(
        "match_id",
        "innings_no",
        "batter",
        "position",
        runs.alias("runs"),
        balls_faced.alias("balls"),
        arrays.count_where(scores, lambda score: score == 4).alias("fours"),
        arrays.count_where(scores, lambda score: score == 6).alias("sixes"),
        scoring.rate(runs, balls_faced, per=100).alias("strike_rate"),
        how_out.alias("how_out"),
    )


def compute_bowling_figures(innings_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute balls, maidens, runs conceded, wickets and economy per ``extra_group_cols``, innings and bowler.

    Deliveries are aggregated per over within the row, and the overs of an innings are adjacent, so only
    fully aggregated figures are shuffled.
    """
    overs_df = grains.over_rows(innings_df).withColumn(
        "bowler", F.explode(arrays.distinct_non_null(F.col("deliveries.bowler")))
    )
    bowler_overs_df = overs_df.withColumn(
        "bowled",
        F.filter("deliveries", lambda delivery: delivery["bowler"] == F.col("bowler")),
    )
    over_totals_df = bowler_overs_df.withColumns(
        {
            "legal_balls": scoring.count_legal_balls(F.col("bowled")),
            "runs_conceded": arrays.total(F.col("bowled"), scoring.runs_conceded),
            "wickets": scoring.count_bowler_wickets(F.col("bowled")),
        }
    )
    is_maiden = (F.col("legal_balls") >= scoring.BALLS_PER_OVER) & (
        F.col("runs_conceded") == 0
    )
    return over_totals_df.groupBy(
        *extra_group_cols, "match_id", "innings_no", "bowler"
    ).agg(
        F.sum("legal_balls").alias("legal_balls"),
        F.count_if(is_maiden).alias("maidens"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
        scoring.rate(
            F.sum("runs_conceded"), F.sum("legal_balls"), per=scoring.BALLS_PER_OVER
        ).alias("economy"),
    )


def find_wicket_streaks(docs_df: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive wicket-taking deliveries by a bowler.

    Uses gaps and islands: the bowler's running count of wicketless deliveries is constant within a streak,
    so it serves as the grouping key. Only the few wicket-taking deliveries are exploded into rows.
    """

    def flag_wicket(delivery: Column, index: Column) -> Column:
        is_wicket = F.exists(
            delivery["wickets"]["kind"], scoring.is_bowler_wicket
        ).eqNullSafe(True)
        return F.struct(
            delivery["bowler"].alias("bowler"),
            (index + 1).alias("delivery_no"),
            is_wicket.alias("strikes"),
        )

    def with_streak_key(wicket_ball: Column) -> Column:
        balls_so_far = F.slice("balls", 1, wicket_ball["delivery_no"])
        wicketless_count = arrays.count_where(
            balls_so_far,
            lambda ball: ~ball["strikes"] & (ball["bowler"] == wicket_ball["bowler"]),
        )
        return wicket_ball.withField("misses", wicketless_count)

    balls = F.transform(scoring.flatten_over_deliveries(F.col("overs")), flag_wicket)
    innings_df = with_column_evaluated_once(
        grains.innings_rows(docs_df), "balls", balls
    )
    wicket_balls = F.filter(
        "balls", lambda ball: ball["strikes"] & ball["bowler"].isNotNull()
    )
    streaks_df = (
        innings_df.select(
            "match_id",
            "innings_no",
            F.inline(F.transform(wicket_balls, with_streak_key)),
        )
        .groupBy("match_id", "innings_no", "bowler", "misses")
        .agg(
            F.min("delivery_no").alias("first_delivery_no"),
            F.count("*").cast("int").alias("length"),
        )
    )
    return streaks_df.filter(F.col("length") >= 2).select(
        "match_id",
        "innings_no",
        "first_delivery_no",
        "bowler",
        "length",
        (F.col("length") >= 3).alias("hat_trick"),
    )


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the batting scorecard of every innings."""
    return build_batting_scorecards(tables.match_docs(spark, data_dir, BATTING_FIELDS))


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the bowling figures of every innings."""
    return compute_bowling_figures(
        grains.innings_rows(tables.match_docs(spark, data_dir, BOWLING_FIELDS))
    )


def bowler_wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hat-tricks and other streaks of wickets on a bowler's consecutive deliveries."""
    return find_wicket_streaks(tables.match_docs(spark, data_dir, STREAK_FIELDS))
