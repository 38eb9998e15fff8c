-- The balls that are not withdrawn in the end.
-- uses: current_messages
SELECT match_id, innings_no, over_no, ball_no, revision, event_id, batting_team, batter, bowler,
    runs_batter, runs_extras, extra_kind, wicket_kind, player_out
FROM current_messages
WHERE voided IS NOT TRUE
