-- The state of every decided chase from 2016 on, at the start of each over.
-- uses: over_progression, doc_innings, dated_matches
SELECT match_id, over_pos, target.runs - (score - o.runs) AS runs_needed, wickets_down - wickets AS wickets_down,
    team = info.outcome.winner AS won
FROM over_progression o JOIN doc_innings USING (match_id, innings_no) JOIN dated_matches USING (match_id)
WHERE innings_no = 2 AND season >= 2016 AND won IS NOT NULL AND target.runs IS NOT NULL AND target.overs IS NOT NULL
